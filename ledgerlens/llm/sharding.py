"""Contiguous shards of near equal byte size.

Documents are laid out in the order of a hash of their text, so copies lie side
by side and a shard mixes all sources.  Global prefix sums, made from the totals
of the layout's partitions, give every document its byte offset; the offsets are
cut at equal targets.  A cut that would part copies moves to the edge of their
run when that costs no more than one large document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import running_totals
from ..session import materialize

ROW_OVERHEAD = 8


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to one of `shards` shards.

    Returns the id, size (UTF-8 bytes of the text plus a row overhead), text_crc32,
    shard (from 0) and slot (gapless from 0 in each shard).

    A null text has no bytes, as an empty one.  Repeated rows and null ids keep
    their rows.  An empty table gives an empty result, and fewer rows than shards
    leave some shards empty.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = materialize(running_totals(sized, ["text_hash", "id"], {"offset": F.col("size"), "position": F.lit(1)},
                                        inclusive=False), "shards")
    total, largest = placed.agg(F.sum("size"), F.max("size")).first()
    cuts = _cuts(placed, total or 0, largest or 0, shards)
    shard = sum(((F.col("offset") >= cut).cast("int") for cut in cuts), F.lit(0))
    sharded = placed.withColumn("shard", shard)
    first = sharded.groupBy("shard").agg(F.min("position").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def _cuts(placed: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """Byte offsets at which shards 1, 2, ... begin; at most one run of copies is looked at for each."""
    def share(offset: Column) -> Column:
        return F.floor(offset.cast("decimal(38,0)") * shards / F.lit(max(total, 1)))

    runs = (placed.groupBy("text_hash").agg(F.min("offset").alias("begin"), F.max(F.col("offset") + F.col("size")).alias("end"))
            .where(share(F.col("begin")) < share(F.col("end") - 1)).select("begin", "end").collect())
    cuts = []
    for k in range(1, shards):
        cut = -(-total * k // shards)
        edges = [edge for run in runs if run.begin < cut < run.end for edge in run]
        nearest = min(edges, key=lambda edge: abs(edge - cut), default=cut)
        cuts.append(nearest if abs(nearest - cut) <= largest else cut)
    return cuts
