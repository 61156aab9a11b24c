"""Exposure, corrections, reconciliation, selection curves and the report's days on small ledgers worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import audit, exposure, report, selection, silver
from ledgerlens.plans.report_model import store_report_model
from tests.ledgers import export_file, export_row, golden_ledger, ledger_row

DAY = dt.date(2026, 3, 10)


def trades_of(spark, rows):
    return silver.silver_trades(spark.createDataFrame(rows, schemas.LEDGER_SCHEMA))


def exposures(df):
    return {(r.account_id, r.trade_date): (r.peak_open_trades, r.peak_volume_usd) for r in df.collect()}


def test_exposure_by_hand(spark):
    clock = lambda day, time: None if time is None else f"{day}/03/2026 {time}"
    # id, account, opening, closing, volume: three that overlap in pairs, one that ends as the next begins, one without an end.
    rows = [(1, 1, 10, "09:00:00", 10, "10:00:00", 100), (2, 1, 10, "09:30:00", 10, "11:00:00", 50), (3, 1, 10, "10:00:00", 10, "10:30:00", 70),
            (4, 1, 10, "10:00:00", 10, None, None), (5, 1, 10, "23:00:00", 12, "01:00:00", 10), (6, 1, 11, "08:00:00", 11, "07:00:00", 5),
            (7, 1, 11, "08:00:00.001", 11, "09:00:00", 1), (8, 2, 12, "00:00:00", 12, "00:00:00", 3), (9, 2, 12, "00:00:00", 12, "00:00:01", 3)]
    trades = trades_of(spark, [ledger_row(i, clock(d, o), clock(e, c), "1", "1", account_id=a) for i, a, d, o, e, c, _ in rows])
    volumes = F.create_map(*[F.lit(x) for i, *_, usd in rows if usd is not None for x in (i, usd)])
    got = exposures(exposure.open_exposure(trades.withColumn("closing_volume_usd", volumes[F.col("id").cast("int")])))
    assert got == {(1, DAY): (3, Decimal("150.0000")), (1, dt.date(2026, 3, 11)): (2, Decimal("15.0000")),
                   (2, dt.date(2026, 3, 12)): (2, Decimal("6.0000"))}


def test_exposure_equals_counting_at_every_opening(spark):
    rng, start = random.Random(4), dt.datetime(2026, 3, 10)
    trades = [(rng.choice([1, 1, 1, 2]), start + dt.timedelta(minutes=10 * rng.randrange(500)), rng.choice([-10, 0, 10, 60, 2000]), rng.randrange(9))
              for _ in range(300)]
    table = spark.createDataFrame([(a, o, o + dt.timedelta(minutes=m), Decimal(v)) for a, o, m, v in trades],
                                  "account_id long, opening_time timestamp, closing_time timestamp, closing_volume_usd decimal(14,4)")
    want = {}
    for account, at, *_ in trades:
        held = [v for a, o, m, v in trades if a == account and (o == at or o < at < o + dt.timedelta(minutes=m))]
        peak = want.get((account, at.date()), (0, 0))
        want[account, at.date()] = max(peak[0], len(held)), max(peak[1], sum(held))
    assert exposures(exposure.open_exposure(table)) == want


def test_corrections_by_hand(spark):
    files = spark.createDataFrame([export_file("a", 1), export_file("b", 2), export_file("bad", 3, columns=20)], schemas.EXPORT_FILE_SCHEMA)
    good = dict(net=5.0, balance=100.0)
    rows = [export_row("a", 2, "X", **good), export_row("a", 3, "Y", **good), export_row("a", 4, "Z", **good), export_row("a", 5, None, **good),
            # X is corrected twice in one file, Y only in its time's form, Z in a rejected file and by a row that is no trade.
            export_row("b", 2, "X", net=6.0, balance=100.0), export_row("b", 3, "X", net=7.0, balance=None),
            export_row("b", 4, "Y", open_raw="12/03/2026 14:21:09.000", **good), export_row("bad", 2, "Z", net=9.0, balance=1.0),
            export_row("b", 5, "Z", open_raw="30/02/2026 10:00:00", net=9.0, balance=1.0)]
    rows = spark.createDataFrame(rows, schemas.EXPORT_ROW_SCHEMA)
    number = lambda value, name: value.cast(dict(schemas.NUMERIC_COLUMNS)[name])
    # The ledger as the load left it: the rows of file a, and an older double of X that has the lower id.
    stored = rows.where("source_file = 'a'").withColumns(
        {"id": F.col("row_num").cast("long") + 100, "loaded_at": F.current_timestamp(), **{n: number(F.col(n), n) for n, _ in schemas.NUMERIC_COLUMNS}})
    older = stored.where("order_id = 'X'").withColumns({"id": F.lit(7).cast("long"), "net_pnl": number(F.lit(1), "net_pnl")})
    got = audit.resend_corrections(files, rows, stored.unionByName(older).select(*schemas.LEDGER_NAMES)).collect()
    assert [tuple(r) for r in got] == [("X", 7, 1, ["net_pnl", "balance"], Decimal("1.0000"), Decimal("7.0000"), "b", 3)]


def test_reconciliation_by_hand(spark):
    accounts = spark.createDataFrame([(1, Decimal(1000)), (2, None), (3, Decimal(50))], "account_id long, starting_deposit decimal(14,4)")
    at = lambda hour: f"12/03/2026 {hour:02}:00:00"
    ledger = [ledger_row(1, at(9), at(10), "10", "1010", "A"), ledger_row(2, at(9), at(12), "-4", "1006", "B"),
              ledger_row(3, at(9), at(10), "10", "1016", "A"), ledger_row(4, at(9), at(12), "2", "1009", "C"),
              ledger_row(5, at(9), None, "1", "1", "D"), ledger_row(6, at(9), at(11), "3", "500", "A", account_id=2),
              ledger_row(7, at(9), at(11), None, None, "E", account_id=4), ledger_row(8, "30/02/2026 10:00:00", at(11), "3", "5", "F")]
    stored = spark.createDataFrame(ledger, schemas.LEDGER_SCHEMA)
    files = spark.createDataFrame([export_file("a", 1)], schemas.EXPORT_FILE_SCHEMA)
    rows = spark.createDataFrame([export_row("a", 2, "G", open_raw="soon", account_id=3)], schemas.EXPORT_ROW_SCHEMA)
    got = {r[0]: r[1:] for r in map(tuple, audit.reconcile_accounts(accounts, silver.silver_trades(stored), files, rows, stored).collect())}
    # deposit, trades, P&L, repeated P&L, quarantined rows, expected and reported balance, gap
    assert got == {1: (1000, 5, 19, 10, 1, 1009, 1009, 0), 2: (None, 1, 3, 3, 0, None, 500, None), 3: (50, 0, 0, 0, 1, 50, None, None),
                   4: (None, 1, 0, 0, 0, None, None, None)}


@pytest.fixture(scope="module")
def golden(spark):
    return silver.silver_trades(golden_ledger(spark)).cache()


def test_selection_curve_by_hand(spark, golden):
    sels = spark.createDataFrame([(1, 1, None, None, ["Scalp"], None, None, None, "scalp", None), (2, 1, None, None, None, None, None, None, "all", None),
                                  (3, 1, None, None, None, None, None, ["NONE"], "none", None)], schemas.SELECTION_SCHEMA)
    got = selection.selection_equity(sels, selection.trade_cells(golden)).orderBy("selection_id", "trade_date").collect()
    scalp = [(r.trade_date.day, r.trades, r.daily_pnl, r.peak_balance, r.drawdown_abs, r.drawdown_pct, r.cumulative_pnl) for r in got if r.selection_id == 1]
    number = lambda *values: tuple(Decimal(v) for v in values)
    # The peak of 10,000 on 15 March was set by a trade of another type.
    assert scalp == [(13, 1, *number("-49.76", "9950", "0", "0", "-49.76")), (16, 1, *number("120", "10120", "0", "0", "70.24")),
                     (18, 1, *number("0", "10120", "-190", "-1.8775", "70.24"))]
    assert [(r.drawdown_pct, r.cumulative_pnl) for r in got if r.selection_id == 2][-1] == number("-0.1482", "105")
    assert {r.selection_id for r in got} == {1, 2}


def test_report_model_is_stored_in_order(spark, golden, tmp_path):
    model = store_report_model(golden, str(tmp_path / "model"))
    days = report.days_with_calendar(model["daily_pnl"], model["equity_curve"], model["calendar"]).orderBy("trade_date").collect()
    assert len(days) == 7
    assert days[2][1:] == (dt.date(2026, 3, 15), 1, Decimal(50), Decimal(10000), Decimal(0), Decimal(0), 2026, 3, "March", "Mar", "Q1", "Sunday", 7, 12, 202603)
    files = sorted((tmp_path / "model" / "equity_curve").glob("part-*"))
    stored = [r.trade_date for f in files for r in spark.read.parquet(str(f)).collect()]
    assert stored == sorted(stored) and len(stored) == 7
    trade = model["trades"].where("id = 1").first()
    assert (trade.net_pnl, trade.Week_Label, trade.trade_year, type(trade.balance)) == (-0.24, "W11", 2026, float)
    assert [r.trade_type for r in model["trade_type_pnl"].collect()] == ["Intra-Day", "Scalp", "Swing"]
