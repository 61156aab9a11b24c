"""Global order without a single-partition window.

Load order (files by landing time, rows by sheet row) must turn into
consecutive numbers and running totals.  A window with an ORDER BY and no
PARTITION BY would pull every row into one task, so instead:

1. range-partition the rows on the order columns and sort each partition
   (Spark samples the keys, so a hot file or account is split across tasks);
2. store the partition number of every row as a column in a written table
   (under the checkpoint folder), so every later use sees the same split;
3. total each partition, turn the totals into offsets with a window over one
   row per partition (bounded by the partition count) and broadcast them;
4. finish with a running window inside each partition plus its offset.

The order columns must be a unique key, otherwise ties make numbers
depend on the layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_PART = "_ll_part"


def _layout(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    # Without an explicit count, AQE may merge neighbouring ranges of a small input; merged
    # ranges stay in order, so the partition numbers still follow the global order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return materialize(ranged.withColumn(_PART, F.spark_partition_id()), "ordered")


def running_totals(df: DataFrame, order: Sequence[str], values: dict[str, Column],
                   inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add a running total of each value column in the global `order`.

    `values` maps an output name to the per-row amount (for a position, use
    `F.lit(1)`).  With `inclusive=False` a row's own amount is left out.
    """
    amounts = {f"_ll_amt_{i}": expr for i, expr in enumerate(values.values())}
    laid = _layout(df.withColumns(amounts), order, partitions)
    per_part = laid.groupBy(_PART).agg(*[F.sum(a).alias(a) for a in amounts])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(_PART, *[
        F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"{a}_off") for a in amounts])
    end = 0 if inclusive else -1
    local = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = laid.join(F.broadcast(offsets), _PART)
    for (name, a) in zip(values.keys(), amounts):
        out = out.withColumn(name, F.col(f"{a}_off") + F.coalesce(F.sum(a).over(local), F.lit(0)))
    return out.drop(_PART, *amounts, *[f"{a}_off" for a in amounts])
