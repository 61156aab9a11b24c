"""Hand-computed results on an eight-trade ledger with boundary cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import gold, kpi, report, selection, silver
from tests.ledgers import golden_ledger


@pytest.fixture(scope="module")
def trades(spark):
    return silver.silver_trades(golden_ledger(spark)).cache()


@pytest.fixture(scope="module")
def daily(trades):
    return gold.daily_pnl(trades).cache()


def test_classes(trades):
    got = {r.id: (r.trade_duration_hours, r.trade_type, r.trade_outcome) for r in trades.collect()}
    assert got == {
        1: (Decimal("22.2550"), "Intra-Day", "Loss"),
        2: (Decimal("1.0000"), "Scalp", "Loss"),
        3: (Decimal("1.0000"), "Intra-Day", "Win"),
        4: (Decimal("0.4999"), "Scalp", "Win"),
        5: (Decimal("24.0000"), "Intra-Day", "Loss"),
        6: (Decimal("24.0000"), "Swing", "Breakeven"),
        7: (Decimal("0.1000"), "Scalp", "Loss"),
        8: (Decimal("59.0000"), "Swing", "Win"),
    }


def test_times_and_dates(trades):
    r = {x.id: x for x in trades.collect()}
    assert r[1].opening_time == dt.datetime(2026, 3, 12, 14, 21, 9)
    assert r[4].opening_time == dt.datetime(2026, 3, 16, 9, 0, 0, 500000)
    assert r[3].day_of_week_num == 0 and r[3].day_of_week_name == "Sunday   " and r[3].iso_week == 11
    assert r[8].trade_quarter == 2 and r[1].month_name == "March    "


def test_daily_and_curve(daily):
    curve = {r.trade_date: r for r in gold.equity_curve(daily).collect()}
    assert len(curve) == 7
    d = curve[dt.date(2026, 3, 16)]
    assert (d.eod_balance, d.peak_balance, d.cumulative_pnl) == (Decimal("10120.0000"), Decimal("10120.0000"),
                                                                 Decimal("-80.0000"))
    d = curve[dt.date(2026, 3, 17)]
    assert (d.drawdown_abs, d.drawdown_pct) == (Decimal("-190.0000"), Decimal("-1.8775"))
    assert curve[dt.date(2026, 3, 13)].drawdown_pct == Decimal("-0.4976")
    assert curve[dt.date(2026, 4, 1)].drawdown_pct == Decimal("-0.1482")
    day = {r.trade_date: r for r in daily.collect()}[dt.date(2026, 3, 16)]
    assert (day.total_trades, day.wins, day.losses, day.daily_pnl) == (2, 1, 1, Decimal("-80.0000"))


def test_type_table(trades):
    got = {r.trade_type: (r.total_trades, r.total_pnl, r.win_rate_pct, r.avg_pnl, r.profit_factor)
           for r in gold.trade_type_pnl(trades).collect()}
    assert got["Intra-Day"] == (3, Decimal("-150.2400"), Decimal("33.33"), Decimal("-50.0800"), Decimal("0.2497"))
    assert got["Scalp"] == (3, Decimal("70.2400"), Decimal("33.33"), Decimal("23.4133"), Decimal("2.4116"))
    assert got["Swing"] == (2, Decimal("185.0000"), Decimal("50.00"), Decimal("92.5000"), None)


def test_metrics(trades):
    m = gold.performance_metrics(trades).first()
    assert (m.total_trades, m.net_pnl, m.wins, m.losses, m.breakevens) == (8, Decimal("105.0000"), 3, 4, 1)
    assert (m.gross_profit, m.gross_loss, m.win_rate_pct) == (Decimal("355.0000"), Decimal("250.0000"), Decimal("37.50"))
    assert m.profit_factor == Decimal("1.4200") and m.avg_trade_pnl == Decimal("13.1250")
    assert m.expectancy_r == -0.1006 and m.sharpe_ratio == 2.8973 and m.calmar_ratio == 20.1336
    assert m.recovery_factor == Decimal("0.5526")
    assert (m.max_drawdown_pct, m.max_drawdown_abs) == (Decimal("-1.8775"), Decimal("-190.0000"))


def test_selection_measures(spark, trades):
    sels = spark.createDataFrame(
        [(1, 1, None, None, None, None, None, None, "all", dt.datetime(2026, 4, 5)),
         (2, 1, None, None, ["Scalp"], None, None, None, "scalp", dt.datetime(2026, 4, 5)),
         (3, 1, dt.date(2026, 5, 1), dt.date(2026, 4, 1), None, None, None, None, "empty", dt.datetime(2026, 4, 5))],
        schemas.SELECTION_SCHEMA)
    m = {r.selection_id: r for r in selection.selection_measures(sels, selection.trade_cells(trades)).collect()}
    assert (m[1].net_pnl, m[1].win_rate, m[1].expectancy_r, m[1].profit_factor) == (
        Decimal("105.0000"), 0.375, Decimal("0.19"), Decimal("1.42"))
    assert (m[1].avg_trade_r, m[1].sharpe, m[1].calmar, m[1].recovery_factor) == (
        Decimal("0.16"), 2.90, Decimal("20.13"), Decimal("0.55"))
    assert (m[2].net_pnl, m[2].expectancy_r, m[2].profit_factor, m[2].avg_trade_r) == (
        Decimal("70.2400"), Decimal("0.37"), Decimal("2.41"), Decimal("0.28"))
    assert abs(m[2].win_rate - 1 / 3) < 1e-12
    assert (m[2].sharpe, m[2].calmar, m[2].recovery_factor) == (2.90, Decimal("31.58"), Decimal("0.37"))
    assert m[1].title == "Trading Performance: 12 Mar 2026 — 01 Apr 2026"
    assert (m[3].net_pnl, m[3].win_rate, m[3].avg_trade_r, m[3].title) == (
        Decimal("0.0000"), 0.0, Decimal("0.00"), "Trading Performance:  — ")
    card = {r.selection_id: r for r in kpi.report_card(
        selection.selection_measures(sels, selection.trade_cells(trades))).collect()}
    assert (card[1].net_pnl_band, card[1].win_rate_band, card[1].sharpe_band) == ("green", "red", "green")
    text = {r.selection_id: r for r in kpi.format_kpis(card_df(sels, trades)).collect()}
    assert (text[1].net_pnl_text, text[1].win_rate_text, text[1].expectancy_text) == ("$105.00", "37.50%", "0.19R")


def card_df(sels, trades):
    return kpi.report_card(selection.selection_measures(sels, selection.trade_cells(trades)))


def test_risk_units(trades):
    r = selection.risk_unit_report(selection.global_risk_unit(trades)).first()
    assert (r.one_r_outcome, r.one_r_sign) == (Decimal("62.5000"), Decimal("83.3333"))


def test_week_numbers(spark):
    dates = [dt.date(2026, 1, 4), dt.date(2026, 3, 15), dt.date(2027, 1, 1), dt.date(2028, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "trade_date date")
    rows = df.select(F.weekofyear("trade_date").alias("iso"),
                     report.enrichment_columns()["Week_Label"].alias("w")).collect()
    assert [(r.iso, r.w) for r in rows] == [(1, "W02"), (11, "W12"), (53, "W01"), (52, "W54")]
