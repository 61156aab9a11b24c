"""Data checks that replace the stored key constraint and watch for repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(ledger: DataFrame, key: str = "id") -> DataFrame:
    """Key values that are null or appear on more than one row, with their row count.

    A map-side partial count keeps the shuffle to one row per distinct key
    and task, however skewed the key is.
    """
    return (ledger.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col(key).isNull() | (F.col("copies") > 1)))


def stored_order_repeats(ledger: DataFrame) -> DataFrame:
    """Non-null order ids held by two or more ledger rows, with the account of the lowest id."""
    return (ledger.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(
                F.min_by("account_id", "id").alias("account_id"),
                F.count(F.lit(1)).alias("copies"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"))
            .where(F.col("copies") >= 2))


def approx_landed_orders(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per account: exact landed rows, approximate distinct order ids (HyperLogLog++), exact null ids."""
    return landed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("distinct_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_rows"))
