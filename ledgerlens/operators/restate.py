"""Trades with the broker's latest numbers, one for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.classify import trade_outcome
from .audit import latest_copies
from .silver import price_movement

_NUMBERS = [name for name, _ in schemas.NUMERIC_COLUMNS if name in schemas.SILVER_COLUMNS]


def restated_trades(silver: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """The first trade of each order with the numbers of the order's last landed copy; `corrected` tells if any changed.

    Trades without an order id all stay as they are, and so do orders that no export holds.  `silver` is read twice.
    """
    first = silver.select("order_id", F.col("id").alias("first_id"))
    orders = first.unionByName(latest_copies(files, rows), allowMissingColumns=True).where(F.col("order_id").isNotNull()).groupBy(
        "order_id").agg(F.min("first_id").alias("first_id"), F.max("latest").alias("latest"))
    kept = silver.where(F.col("order_id").isNotNull()).join(orders, "order_id").where("id = first_id").drop("first_id")
    both = kept.unionByName(silver.where(F.col("order_id").isNull()), allowMissingColumns=True)
    has_copy = F.col("latest").isNotNull()
    changed = [~F.col(name).eqNullSafe(F.col(f"latest.{name}")) for name in _NUMBERS]
    return (both.withColumn("corrected", has_copy & F.array_contains(F.array(*changed), True))
            .withColumns({name: F.when(has_copy, F.col(f"latest.{name}")).otherwise(F.col(name)) for name in _NUMBERS})
            .withColumns({**price_movement(), "trade_outcome": trade_outcome("net_pnl", "balance")})
            .select(*schemas.SILVER_COLUMNS, "corrected"))
