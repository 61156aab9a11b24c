"""Results rebuilt from corrected trades, stored beside the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import gold
from ..operators.restate import restated_trades
from ..session import materialize
from .pipeline import write_gold

COMPARED = ("net_pnl", "win_rate_pct", "max_drawdown_pct")


def restate_results(silver: DataFrame, files: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Write the restated trades and their gold tables into a new `folder`; returns what changes for each account.

    The ledger itself stays as it is.  An account whose trades all repeat those of others keeps its row, with 0 trades.
    """
    spark, trades = silver.sparkSession, materialize(silver, "silver")
    restated_trades(trades, files, rows).write.mode("errorifexists").parquet(f"{folder}/silver_trades")
    restated = spark.read.parquet(f"{folder}/silver_trades")
    write_gold(restated, folder)
    after = spark.read.parquet(f"{folder}/performance_metrics").select(
        "account_id", F.col("total_trades").alias("restated_trades"), *[F.col(c).alias(f"restated_{c}") for c in COMPARED])
    corrected = restated.groupBy("account_id").agg(F.count_if("corrected").alias("corrected_trades"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return (gold.performance_metrics(trades).join(after, "account_id", "left").join(corrected, "account_id", "left").select(
        "account_id", "total_trades", count("restated_trades").alias("restated_trades"),
        (F.col("total_trades") - count("restated_trades")).alias("repeats_removed"), count("corrected_trades").alias("corrected_trades"),
        *[c for name in COMPARED for c in (name, f"restated_{name}")]))
