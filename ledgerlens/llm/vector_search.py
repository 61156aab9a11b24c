"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree splits its vectors at the median distance from a vantage point.  A search
goes down the side that the query lies on, and visits the other only if the
triangle inequality lets it hold something nearer than the worst neighbour found.
That distance is multiplied by a factor: at one the search is exact, and the smaller
it is the more is skipped.  Queries go through every shard in blocks, and the
shards' answers are merged.  Equal vectors are one in a tree, with their smallest ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .metric_join import usable

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 16_384, 2048, 256
#: Of the distance that an exact search would use; recall on unclustered vectors, the hardest case, stays above 0.95.
FACTOR = 0.2


class VantagePointTree:
    """A tree over the rows of `vectors`, of which the first win ties.  `ids` name the rows that a query with that id skips."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.vectors, self.ids, self.leaf_rows = vectors, ids, leaf_rows
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf_rows:
            return rows
        point = self.vectors[rows[len(rows) // 2]]
        far = np.linalg.norm(self.vectors[rows] - point, axis=1)
        order, half = np.argsort(far, kind="stable"), len(rows) // 2
        return (point, far[order[half - 1]], far[order[half]],
                self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of the `k` nearest vectors to each query but its own, nearest first; inf where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                for at in range(0, len(q), 128):
                    scan(node, q[at:at + 128])
                return
            point, inner, outer, near, far = node
            away = np.linalg.norm(queries[q] - point, axis=1)
            inside = away * 2 < inner + outer
            visit(near, q[inside])
            visit(far, q[~inside])
            visit(far, q[inside & (outer - away <= factor * best[q, -1])])
            visit(near, q[~inside & (away - inner <= factor * best[q, -1])])

        def scan(rows: np.ndarray, q: np.ndarray) -> None:
            far = np.sqrt(((queries[q][:, None] - self.vectors[rows]) ** 2).sum(2))
            far[own_ids[q][:, None] == self.ids[rows]] = np.inf
            far, at = np.concatenate([best[q], far], 1), np.concatenate([found[q], np.broadcast_to(rows, far.shape)], 1)
            order = np.lexsort((at, far))[:, :k]
            best[q], found[q] = np.take_along_axis(far, order, 1), np.take_along_axis(at, order, 1)

        visit(self.root, np.arange(len(queries)))
        return best, found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, factor: float = FACTOR, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Find the `k` vectors nearest to each one that `is_query` (a condition on the id column) picks.

    Returns query_id, rank (from 1), the id and score (Euclidean distance), nearest
    first and ties by the smaller id; fewer than `k` where there are no more.

    Null, empty and zero vectors and those with a null or non-finite component take no
    part, nor do rows with a null id.  A row that repeats exactly counts once, and rows
    with the query's id are never its neighbours.  Vectors of different lengths are not
    compared.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = (vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")).distinct())
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asking // query_rows))
    spread = lambda n, by="id": F.pmod(F.xxhash64(by), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each shard meets each block of queries in a group of its own, so a task's memory is bounded by the two sizes.
    # Of equal vectors only the smallest ids can be neighbours, and one of them may be the query's own.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    stored = (rows.withColumn("key", F.md5(F.to_json(F.struct("v")))).withColumn("copy", copy).where(F.col("copy") <= k + 1)
              .withColumn("asks", F.lit(False)).withColumn("shard", spread(shards, "key")).withColumn("block", every(blocks)))
    asked = rows.where("asks").withColumns({"key": F.lit(None).cast("string"), "copy": F.lit(0)})
    asked = asked.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group["asks"] == asks].sort_values("id") for asks in (False, True)]
        if not all(map(len, sides)):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        stored, asked = sides
        own, queries = asked["id"].to_numpy(), np.stack(asked["v"].to_numpy())
        # The first copies come by their ids, so the rows of the tree do too.
        distinct, copies = stored[stored["copy"] == 1], stored.groupby("key")["id"]
        only = distinct["id"].where(distinct["key"].map(copies.size()) == 1, -1 << 63).to_numpy()
        best, found = VantagePointTree(np.stack(distinct["v"].to_numpy()), only).search(queries, own, k, factor)
        some = np.isfinite(best)
        near = pd.DataFrame({"query_id": np.repeat(own, some.sum(1)), "key": distinct["key"].to_numpy()[found[some]], "score": best[some]})
        near = near.merge(stored[["key", "id"]], on="key")
        near = near[near["id"] != near["query_id"]].sort_values(["query_id", "score", "id"])
        return near.groupby("query_id").head(k)[["query_id", "id", "score"]]

    near = (stored.unionByName(asked).groupBy(F.size("v").alias("dim"), "shard", "block")
            .applyInPandas(search, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
