"""Laws that hold for any ledger, on small random ledgers (made up by Hypothesis)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import gold, silver
from tests.ledgers import ledger_row

START = dt.datetime(2025, 12, 28, 0, 0, 0)

trade = st.tuples(
    st.integers(1, 3),                                  # account
    st.integers(0, 60 * 24 * 20),                       # opening minute offset
    st.one_of(st.none(), st.integers(-90, 60 * 72)),    # duration in minutes, may be negative or missing
    st.one_of(st.none(), st.integers(-50000, 50000)),   # P&L in cents
    st.one_of(st.none(), st.integers(-100000, 2000000)),  # balance in cents
)


def _text(t: dt.datetime) -> str:
    return t.strftime("%d/%m/%Y %H:%M:%S")


def _ledger(spark, trades):
    rows = []
    for i, (acct, start, dur, pnl, bal) in enumerate(trades, start=1):
        opened = START + dt.timedelta(minutes=start)
        closed = None if dur is None else _text(opened + dt.timedelta(minutes=dur))
        rows.append(ledger_row(i, _text(opened), closed, None if pnl is None else str(Decimal(pnl) / 100),
                               None if bal is None else str(Decimal(bal) / 100), account_id=acct))
    return spark.createDataFrame(rows, schemas.LEDGER_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trade, min_size=1, max_size=25))
def test_ledger_laws(spark, trades):
    trades_df = silver.silver_trades(_ledger(spark, trades))
    daily = gold.daily_pnl(trades_df)
    metrics = {r.account_id: r for r in gold.performance_metrics(trades_df).collect()}
    types = gold.trade_type_pnl(trades_df).groupBy("account_id").agg(F.sum("total_pnl").alias("p"),
                                                                   F.sum("total_trades").alias("n")).collect()
    days = daily.groupBy("account_id").agg(F.sum("daily_pnl").alias("p"), F.sum("total_trades").alias("n"),
                                           F.sum(F.col("wins") + F.col("losses") + F.col("breakevens")).alias("o"))
    for r in days.collect():
        m = metrics[r.account_id]
        assert r.n == m.total_trades == r.o
        assert r.p == m.net_pnl
    for r in types:
        assert r.p == metrics[r.account_id].net_pnl and r.n == metrics[r.account_id].total_trades
    for m in metrics.values():
        assert m.wins + m.losses + m.breakevens == m.total_trades
    curve = gold.equity_curve(daily).orderBy("account_id", "trade_date").collect()
    last = {}
    for r in curve:
        if r.peak_balance is not None and last.get(r.account_id) is not None:
            assert r.peak_balance >= last[r.account_id]
        if r.peak_balance is not None:
            last[r.account_id] = r.peak_balance
        assert r.drawdown_abs is None or r.drawdown_abs <= 0
