"""Audits of the ledger: corrections that loads ignored, and accounts whose balance their trades don't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..sources.exports import landed_rows
from .ingest import with_row_check

_NUMBERS = [name for name, _ in schemas.NUMERIC_COLUMNS]


def latest_copies(files: DataFrame, rows: DataFrame) -> DataFrame:
    """(order_id, latest) for every good landed row: where it landed and its numbers as stored.

    The greatest `latest` of an order is its last copy in landing order.
    """
    numbers = [F.col(name).cast(kind).alias(name) for name, kind in schemas.NUMERIC_COLUMNS]
    return with_row_check(landed_rows(files, rows)).where(F.col("reason").isNull()).select(
        "order_id", F.struct("landed_at", "source_file", "row_num", *numbers).alias("latest"))


def resend_corrections(files: DataFrame, rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders whose latest landed copy has other numbers than the stored trade.

    The stored trade is the ledger row with the lowest id, the latest copy the last good row in landing order.
    Both come from one aggregation by order, so a much repeated order is reduced before the shuffle.  Numbers
    are compared as stored; a null differs from any number.
    """
    stored = ledger.select("order_id", F.struct("id", "account_id", *_NUMBERS).alias("stored"))
    both = stored.unionByName(latest_copies(files, rows), allowMissingColumns=True).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("stored").alias("stored"), F.max("latest").alias("latest"))
    differing = [F.when(~F.col(f"stored.{name}").eqNullSafe(F.col(f"latest.{name}")), F.lit(name)) for name in _NUMBERS]
    return (both.where(F.col("stored").isNotNull() & F.col("latest").isNotNull())
            .withColumn("changed", F.array_compact(F.array(*differing))).where(F.size("changed") > 0)
            .select("order_id", "stored.id", "stored.account_id", "changed", F.col("stored.net_pnl").alias("stored_net_pnl"),
                    F.col("latest.net_pnl").alias("latest_net_pnl"), "latest.source_file", "latest.row_num"))


def reconcile_accounts(accounts: DataFrame, silver: DataFrame, files: DataFrame, rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Every account's deposit and booked P&L against the balance that the broker last reported.

    P&L of later repeats of an order is left out of the expected balance and shown on its own, as is the number of
    quarantined rows, since both may explain a gap.  Trades are first reduced to one row for each order and
    account; only those are compared to find an order's first trade.
    """
    trade = F.struct("id", "net_pnl")
    last = F.when(F.col("closing_time").isNotNull(), F.struct("closing_time", "id", "balance"))
    orders = silver.groupBy("account_id", "order_id").agg(
        F.count("*").alias("n"), F.sum("net_pnl").alias("pnl"), F.min(trade).alias("first"), F.max(last).alias("last"))
    # Trades without an order id repeat nothing; the account keeps them from meeting in one group.
    same_order = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("account_id")))
    is_first = F.col("first.id") == F.min("first.id").over(same_order)
    repeats = F.when(F.col("order_id").isNotNull(), F.coalesce("pnl", F.lit(0)) - F.when(
        F.col("is_first"), F.coalesce("first.net_pnl", F.lit(0))).otherwise(0))
    booked = orders.withColumn("is_first", is_first).withColumn("repeated", repeats).groupBy("account_id").agg(
        F.sum("n").alias("trades"), F.sum("pnl").alias("net_pnl"), F.sum("repeated").alias("repeated_pnl"), F.max("last").alias("last"))
    bad = (with_row_check(landed_rows(files, rows)).where(F.col("reason").isNotNull()).select("account_id")
           .unionByName(with_row_check(stored, numeric=False).where(F.col("reason").isNotNull()).select("account_id"))
           .groupBy("account_id").agg(F.count("*").alias("quarantined_rows")))
    money = lambda name: F.coalesce(name, F.lit(0)).cast(schemas.MONEY)
    known = accounts.select("account_id", F.col("starting_deposit").cast(schemas.BALANCE).alias("starting_deposit"))
    joined = known.join(booked, "account_id", "full").join(bad, "account_id", "left").select(
        "account_id", "starting_deposit", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        money("net_pnl").alias("net_pnl"), money("repeated_pnl").alias("repeated_pnl"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.col("last.balance").cast(schemas.BALANCE).alias("reported_balance"))
    expected = (F.col("starting_deposit") + F.col("net_pnl") - F.col("repeated_pnl")).cast(schemas.MONEY)
    return joined.withColumn("expected_balance", expected).select(
        "account_id", "starting_deposit", "trades", "net_pnl", "repeated_pnl", "quarantined_rows", "expected_balance",
        "reported_balance", (F.col("reported_balance") - F.col("expected_balance")).cast(schemas.MONEY).alias("gap"))
