"""Report columns, joins, summaries, bands and grades against values worked out by hand on the eight-trade ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.bands import COLORS
from ledgerlens.operators import checks, gold, kpi, report, silver
from tests.ledgers import golden_ledger, ledger_row


def number(*values):
    return tuple(None if v is None else Decimal(v) for v in values)


def by(key, df):
    """Rows by one column, each as a tuple of the columns after it; the account is left out."""
    return {r[key]: tuple(v for c, v in r.asDict().items() if c not in (key, "account_id")) for r in df.collect()}


@pytest.fixture(scope="module")
def trades(spark):
    return silver.silver_trades(golden_ledger(spark)).cache()


@pytest.fixture(scope="module")
def daily(trades):
    return gold.daily_pnl(trades).cache()


def test_directions_and_price_moves(spark):
    at = ("12/03/2026 09:00:00", "12/03/2026 10:00:00")
    rows = [ledger_row(1, *at, "1", "1", direction="  Buy ", entry="31.40", close_price="31.15"),
            ledger_row(2, *at, "1", "1", direction="\tsell", entry="1.10000", close_price="1.10001"),
            ledger_row(3, *at, "1", "1", direction=None, entry="5", close_price="5")]
    got = silver.silver_trades(spark.createDataFrame(rows, schemas.LEDGER_SCHEMA)).select("id", "direction", "price_delta", "price_move")
    assert by("id", got) == {1: ("Buy", *number("-0.25", "0.25")), 2: ("\tsell", *number("0.00001", "0.00001")), 3: (None, *number("0", "0"))}


def test_report_columns_of_trades(trades):
    got = by("id", report.enriched_trades(trades))
    assert got[1] == (4, "W11", "Mar 2026", 202603, 22.255, "Intra-Day", "Loss", 0)
    assert got[3] == (7, "W12", "Mar 2026", 202603, pytest.approx(1 + 1 / 3_600_000), "Intra-Day", "Win", 1)
    assert got[2][4:] == (1.0, "Scalp", "Loss", 0)
    assert got[6][4:] == (pytest.approx(24 + 1 / 3_600_000), "Swing", "Breakeven", 0)
    assert got[8][:4] == (3, "W14", "Apr 2026", 202604)
    typed = report.report_types(trades).where("id = 5").first()
    assert (typed.net_pnl, typed.entry_price, typed.trade_year, typed.trade_date) == (-200.0, 31.4, 2026, dt.date(2026, 3, 16))
    assert dict(report.report_types(trades).dtypes)["trade_month"] == "bigint"


def test_stored_classes_are_checked(trades):
    wrong = trades.withColumns({"trade_type": F.when(F.col("id") == 2, "Swing").when(F.col("id") != 4, F.col("trade_type")),
                                "trade_outcome": F.when(F.col("id") == 7, "Win").otherwise(F.col("trade_outcome"))})
    assert report.class_mismatches(trades).count() == 0
    assert sorted(r.id for r in report.class_mismatches(wrong).collect()) == [2, 4, 7]


def test_calendar(spark):
    days = by("Date", report.dim_date(spark, dt.date(2025, 12, 31), dt.date(2026, 1, 4)))
    assert list(sorted(days)) == [dt.date(2025, 12, 31) + dt.timedelta(days=i) for i in range(5)]
    assert days[dt.date(2025, 12, 31)] == (2025, 12, "December", "Dec", "Q4", "Wednesday", 3, 53, 202512)
    assert days[dt.date(2026, 1, 1)] == (2026, 1, "January", "Jan", "Q1", "Thursday", 4, 1, 202601)
    assert days[dt.date(2026, 1, 4)] == (2026, 1, "January", "Jan", "Q1", "Sunday", 7, 2, 202601)
    assert report.date_spine(spark, dt.date(2026, 1, 2), dt.date(2026, 1, 1)).count() == 0


def test_joins_keep_every_trade(spark, trades, daily):
    old = silver.silver_trades(spark.createDataFrame([ledger_row(9, "31/12/2025 09:00:00", None, "1", "1")], schemas.LEDGER_SCHEMA))
    dated = by("id", report.trades_with_calendar(trades.unionByName(old)))
    assert len(dated) == 9 and dated[9] == (dt.date(2025, 12, 31), *[None] * 6)
    assert dated[3] == (dt.date(2026, 3, 15), 2026, "Mar", "Q1", "Sunday", 12, 202603)
    days = by("id", report.trades_with_daily(trades, daily))
    assert len(days) == 8 and days[4][2:] == days[5][2:] == (2, *number("-80", "10120"))
    types = by("id", report.trades_with_type_totals(trades, gold.trade_type_pnl(trades)))
    assert len(types) == 8 and types[1][2:] == (3, *number("-150.24", "33.33")) and types[8][2:] == (2, *number("185", "50"))


def test_summaries(trades, daily):
    months = [tuple(r)[1:] for r in report.monthly_pnl(trades).collect()]
    assert months == [(202603, "Mar 2026", 7, Decimal(-70), 2, 4, 1), (202604, "Apr 2026", 1, Decimal(175), 1, 0, 0)]
    weekdays = by("day_of_week_num", report.pnl_by_weekday(daily))
    assert {day: v[1:] for day, v in weekdays.items()} == {
        0: (50, 1), 1: (-80, 1), 2: (10, 1), 3: (175, 2), 4: (Decimal("-0.24"), 1), 5: (Decimal("-49.76"), 1)}
    summary = tuple(report.account_summary(trades).first())[1:]
    # balances, return, average win to average loss, and the shares of the three trade types
    assert summary == number("10000", "10105", "1.05", "1.07", "66.9", "-143.1", "176.2")
    half = trades.withColumns({"symbol": F.when(F.col("id") <= 4, "A"), "direction": F.when(F.col("id") > 4, "Sell")})
    assert by("symbol", report.symbol_pnl(half)) == {"A": (4, Decimal(120), 2, 2, *number("50", "3.4")),
                                                     None: (4, Decimal(-15), 1, 2, *number("25", "0.925"))}
    assert {k: v[:3] for k, v in by("direction", report.direction_pnl(half)).items()} == {None: (4, 120, 2), "Sell": (4, -15, 1)}


@pytest.mark.parametrize("measure,bands", [
    ("avg_trade_r", {"0.3": "green", "0.29": "amber", "0": "amber", "-0.01": "red"}),
    ("recovery_factor", {"3": "green", "2.99": "amber", "1": "amber", "0.99": "red"}),
    ("weekday_pnl", {"0.01": "green", "0": "amber", "-0.01": "red"})])
def test_bands_at_their_limits(spark, measure, bands):
    rows = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(bands)] + [(9, None)], f"selection_id long, {measure} decimal(22,4)")
    got = {r.selection_id: (r.band, r.color) for r in kpi.band_of(rows, measure).collect()}
    assert got == {**{i: (b, COLORS[b]) for i, b in enumerate(bands.values())}, 9: (None, None)}


def test_ratio_bands(spark):
    rows = spark.createDataFrame([(1, 0.0, 1.5, 2.0, 3.0), (2, 0.01, 1.0, 1.0, 1.0), (3, -1.0, 0.99, 0.99, None)],
                                 "selection_id long, expectancy_r double, profit_factor double, sharpe double, calmar double")
    got = {(r.selection_id, r.metric): r.band for r in kpi.band_ratios(rows).collect()}
    assert [[got[i, m] for m in kpi.RATIO_METRICS] for i in (1, 2, 3)] == [
        ["red", "green", "green", "green"], ["green", "amber", "amber", "amber"], ["red", "red", "red", None]]


def test_grades(trades):
    metrics = gold.performance_metrics(trades).withColumn("avg_trade_r", F.lit(0.3))
    got = {r.metric: (r.value, r.grade) for r in kpi.grade_metrics(metrics).collect()}
    assert got == {"net_pnl": (105.0, "Good"), "win_rate_pct": (37.5, "Below"), "expectancy_r": (-0.1006, "Below"), "profit_factor": (1.42, "Good"),
                   "avg_trade_r": (0.3, "Good"), "sharpe_ratio": (2.8973, "Excellent"), "calmar_ratio": (20.1336, "Excellent"),
                   "recovery_factor": (0.5526, "Below"), "max_drawdown_pct": (-1.8775, "Excellent")}


def test_approximate_orders_are_near(spark):
    orders = spark.range(60_000).select((F.col("id") % 3).alias("account_id"), F.when(F.col("id") % 10 > 0, (F.col("id") % 20_000).cast("string")).alias("order_id"))
    exact = {r.account_id: r for r in orders.groupBy("account_id").agg(F.count_distinct("order_id").alias("n"), F.count("*").alias("rows")).collect()}
    for r in checks.approx_landed_orders(orders).collect():
        assert abs(r.distinct_orders - exact[r.account_id].n) <= 0.05 * exact[r.account_id].n
        assert (r.landed_rows, r.null_order_rows) == (exact[r.account_id].rows, 2000)
