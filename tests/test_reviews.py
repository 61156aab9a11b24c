"""Findings, streaks, risk, restated results and replayed reports on small made-up ledgers worked out by hand."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens import schemas
from ledgerlens.operators import findings, gold, report, risk, selection, silver
from ledgerlens.plans.restatement import restate_results
from tests.ledgers import export_file, export_row, golden_ledger, ledger_row


def trades_of(spark, rows):
    return silver.silver_trades(spark.createDataFrame(rows, schemas.LEDGER_SCHEMA))


def test_findings_by_hand(spark):
    # 10 March 2026 is a Tuesday.
    rows = [ledger_row(1, "10/03/2026 09:10:00", "10/03/2026 09:20:00", "-30", "1000", symbol="A"),
            ledger_row(2, "10/03/2026 10:10:00", "10/03/2026 10:20:00", "-30", "1000", symbol=None),
            ledger_row(3, "11/03/2026 09:10:00", "11/03/2026 09:20:00", "20", "1000", symbol="A", direction="Sell"),
            ledger_row(4, "11/03/2026 09:10:00", "11/03/2026 09:20:00", None, "1000", symbol="B"),
            ledger_row(5, "11/03/2026 09:10:00", "11/03/2026 09:20:00", "5", "1000", account_id=2),
            ledger_row(6, "11/03/2026 09:10:00", "11/03/2026 09:20:00", "-1", "1000", account_id=2, symbol="B")]
    got = {(r.account_id, r.dimensions): tuple(r)[2:] for r in findings.critical_findings(trades_of(spark, rows)).collect()}
    number = lambda *values: tuple(None if v is None else Decimal(v) for v in values)
    assert len([k for k in got if k[0] == 1]) == 15
    assert got[1, "trade_type"] == ("Scalp", None, 4, *number("-40", "25", "100"))
    assert got[1, "direction"] == ("Buy", None, 3, *number("-60", "0", "150"))
    assert got[1, "symbol"] == (None, None, 1, *number("-30", "0", "75"))
    assert got[1, "day_of_week_num"] == ("2", None, 2, *number("-60", "0", "150"))
    # Both hours lost 30 on Tuesday; as text "10" comes before "9", and a known symbol before none.
    assert got[1, "day_of_week_num+opening_hour"] == ("2", "10", 1, *number("-30", "0", "75"))
    assert got[1, "direction+symbol"] == ("Buy", "A", 1, *number("-30", "0", "75"))
    # Account 2 gained, so only its losing symbol is a finding, without a share.
    assert {k[1]: v for k, v in got.items() if k[0] == 2} == {
        d: v for d, v in {"symbol": ("B", None), "trade_type+symbol": ("Scalp", "B"), "direction+symbol": ("Buy", "B"),
                          "symbol+day_of_week_num": ("B", "3"), "symbol+opening_hour": ("B", "9")}.items()
        for v in [(*v, 1, *number("-1", "0", None))]}


def test_streaks_equal_walking_through_the_trades(spark):
    rng, start = random.Random(5), dt.datetime(2026, 3, 10)
    rows = [(i, a, start + dt.timedelta(hours=rng.randrange(24 * days)), rng.choice(outcomes), Decimal(rng.randrange(-9, 9)))
            for a, days, n, outcomes in [(1, 12, 150, ["Win", "Loss", "Loss"]), (2, 60, 40, ["Win", "Loss", "Breakeven"]),
                                         (3, 30, 60, ["Loss"]), (4, 2, 1, ["Breakeven"])] for i in range(n)]
    table = spark.createDataFrame([*rows, (999, 1, None, "Loss", Decimal(1)), (1, 5, None, "Win", Decimal(1))],
                                  "id long, account_id long, closing_time timestamp, trade_outcome string, net_pnl decimal(12,4)")
    want = {}
    for account in (1, 2, 3, 4):
        own = sorted((at, i, outcome, pnl) for i, a, at, outcome, pnl in rows if a == account)
        runs = [(k, list(g)) for k, g in itertools.groupby(own, key=lambda t: t[2])]
        best = {kind: max([g for k, g in runs if k == kind], key=len, default=[]) for kind in ("Win", "Loss")}
        loss = best["Loss"]
        want[account] = (len(best["Win"]), len(loss), *((sum(t[3] for t in loss), loss[0][0], loss[-1][0]) if loss else (None,) * 3),
                         runs[-1][0], len(runs[-1][1]))
    assert {r[0]: tuple(r)[1:] for r in findings.trade_streaks(table).collect()} == want


def exact_risk(days, start, length):
    """The three chances by following every balance and peak that a year of `length` days can reach."""
    def chance(hit):
        states, done = Counter({(start, start): 1.0}), 0.0
        for _ in range(length):
            following = Counter()
            for (balance, peak), p in states.items():
                for d in days:
                    b = balance + d
                    top = max(peak, b)
                    if hit(b, top):
                        done += p / len(days)
                    else:
                        following[b, top] += p / len(days)
            states = following
        return done, sum(p for (b, _), p in states.items() if b < start)
    return chance(lambda b, top: 10 * (top - b) >= top)[0], chance(lambda b, top: 5 * (top - b) >= top)[0], chance(lambda b, top: False)[1]


@pytest.mark.parametrize("days,start", [([-1, 1], 40), ([-3, 1, 1, 2], 60), ([2, 0], 10), ([-10], 100), ([-1, 0, 0, 0, 0, 0], 1000)])
def test_simulated_chances_are_near_the_exact_ones(days, start):
    got = risk.simulate_years(np.array(days, dtype=float), start, length=60)
    want = exact_risk(days, start, 60)
    assert all(math.isclose(g, w, abs_tol=0.025) for g, w in zip(got, want)), (got, want)


def test_risk_of_accounts(spark):
    at = lambda day: (f"{day}/03/2026 09:00:00", f"{day}/03/2026 10:00:00")
    rows = [ledger_row(1, *at(10), "-60", "900"), ledger_row(2, *at(10), "-40", "1000"), ledger_row(3, *at(11), None, "1000"),
            ledger_row(4, *at(10), "5", "100", account_id=2), ledger_row(5, *at(10), "5", "0", account_id=3),
            ledger_row(6, *at(10), None, "50", account_id=4), ledger_row(7, at(10)[0], None, "5", "50", account_id=5)]
    got = {r[0]: tuple(r)[1:] for r in risk.drawdown_risk(trades_of(spark, rows)).collect()}
    # Account 1 loses 100 of 1,000 each day: exactly 10 % on the first.
    assert got == {1: (1, 1000, 1.0, 1.0, 1.0), 2: (1, 100, 0.0, 0.0, 0.0), 3: (1, 0, None, None, None), 4: (0, 50, None, None, None),
                   5: (1, None, None, None, None)}


def test_drawdown_of_months_by_hand(spark):
    equity = gold.equity_curve(gold.daily_pnl(silver.silver_trades(golden_ledger(spark))))
    got = [tuple(r) for r in report.monthly_drawdown(equity).orderBy("Month_Sort").collect()]
    # April's only day lies below the peak of March.
    assert got == [(1, 202603, "Mar 2026", Decimal("-1.8775"), Decimal(-190)), (1, 202604, "Apr 2026", Decimal("-0.1482"), Decimal(-15))]


def test_restated_results_by_hand(spark, tmp_path):
    at = ("12/03/2026 09:00:00", "12/03/2026 10:00:00")
    ledger = [ledger_row(1, *at, "10", "1000", "A"), ledger_row(2, *at, "10", "1000", "A"), ledger_row(3, *at, "-5", "995", "B"),
              ledger_row(4, *at, "7", "1000", "A", account_id=2)]
    files = spark.createDataFrame([export_file("a", 1), export_file("b", 2)], schemas.EXPORT_FILE_SCHEMA)
    rows = spark.createDataFrame([export_row("a", 2, "A", net=3.0, balance=1000.0), export_row("b", 2, "A", net=-8.0, balance=None)],
                                 schemas.EXPORT_ROW_SCHEMA)
    got = restate_results(trades_of(spark, ledger), files, rows, str(tmp_path / "restated")).orderBy("account_id").collect()
    number = lambda *values: tuple(None if v is None else Decimal(v) for v in values)
    # total, restated, repeats, corrected; then P&L, win rate and drawdown before and after
    assert [tuple(r) for r in got] == [(1, 3, 2, 1, 1, *number("15", "-13", "66.67", "0", "0", "0")),
                                       (2, 1, 0, 1, 0, *number("7", None, "100", None, "0", None))]
    trade = spark.read.parquet(str(tmp_path / "restated" / "silver_trades")).where("id = 1").first()
    assert (trade.net_pnl, trade.balance, trade.trade_outcome, trade.price_delta, trade.corrected) == (-8, None, "Loss", Decimal("0.1"), True)
    assert spark.read.parquet(str(tmp_path / "restated" / "equity_curve")).count() == 1


def test_calmar_of_a_selection_without_trades(spark):
    cells = selection.trade_cells(silver.silver_trades(golden_ledger(spark)))
    rows = [(1, 1, None, None, None, None, None, ["NONE"], "days with a drawdown", None),
            (2, 1, None, dt.date(2026, 3, 12), None, None, None, ["NONE"], "a day without", None),
            (3, 1, dt.date(2027, 1, 1), None, None, None, None, None, "no day", None)]
    got = selection.selection_measures(spark.createDataFrame(rows, schemas.SELECTION_SCHEMA), cells).collect()
    assert {r.selection_id: r.calmar for r in got} == {1: Decimal(0), 2: None, 3: None}
