"""A training mixture of sources in set proportions, by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual finish
time is the number of source words up to its end, divided by the source's target,
so all sources reach their targets at time one.  A source whose target exceeds its
size queues again, up to a set number of times.  The queues are merged by a global
range sort on the finish time, and the merged order ends at the word budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import running_totals
from ..session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Word targets of the sources in `sizes` (source, size), one row for each source.

    The sources, by code point with null last, take the weights in turn.  Together
    they share the sum of all sizes.  No target exceeds `max_repeats` times its
    source's size; what that leaves over is shared among the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # Sources reach their limit in the order of size to weight.  What the others get per weight once
    # the first few are full rises until no more of them fill up, and falls after that.
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_repeats
    rest = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / rest
    limit = F.col("source_size") * max_repeats
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Say how often the mixture takes each document.

    Returns the id, row_key (a hash of id, source and text), size in words,
    source_size, target and copies (0 to `max_repeats`), one row for each row of
    `docs`.

    Null texts and texts without words have size 0 and are taken at most once; a
    null source is a source.  Rows that repeat exactly are queued side by side.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        row_key(id_col, text_col, source_col).alias("row_key"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("shuffle", F.xxhash64(F.lit(seed), "row_key")), "mix")
    targets = source_targets(sized, weights, max_repeats)
    before = Window.orderBy(F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("skipped", F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    queued = (running_totals(sized, ["source", "shuffle", "row"], {"done": F.col("size")})
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("done", F.col("done") - F.col("skipped")))

    # A source's next turn is queued for documents that begin before time one.
    turns = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: (k == 0) | (
        k * F.col("source_size") + F.col("done") - F.col("size") < F.col("target")))
    merged = queued.withColumn("repeat", F.explode(turns)).withColumn("finish", F.coalesce(F.try_divide(
        F.col("repeat") * F.col("source_size") + F.col("done"), F.col("target")), F.lit(0.0)))
    ordered = running_totals(merged.select("id", "row_key", "row", "size", "source_size", "target", "repeat", "finish"),
                             ["finish", "row", "repeat"], {"taken": F.col("size")})
    budget = sized.agg(F.sum("size")).first()[0] or 0
    return (ordered.groupBy("row", "id", "row_key", "size", "source_size", "target")
            .agg(F.count(F.when(F.col("taken") <= budget, 1)).cast("int").alias("copies"))
            .select(F.col("id").alias(id_col), "row_key", "size", "source_size", "target", "copies"))


def row_key(id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Column:
    """A hash that tells rows of different id, source or text apart."""
    return F.xxhash64(id_col, source_col, text_col)


def take_mixture(docs: DataFrame, **columns) -> DataFrame:
    """The rows of `docs` as often as `mix_sources` takes them, with all their columns."""
    plan = mix_sources(docs, **columns).where("copies > 0").groupBy("row_key").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    keyed = docs.select(F.struct("*").alias("row"), row_key(**columns).alias("row_key"))
    # Rows that repeat exactly share the copies that were taken of any of them.
    times = F.ceil(F.col("copies") / F.col("rows")).cast("int")
    return keyed.join(plan, "row_key").select("row", F.explode(F.sequence(F.lit(1), times))).select("row.*")
