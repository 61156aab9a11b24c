"""Near-duplicate embeddings by an exact metric range join.

Unit vectors at a cosine of t or more lie within a distance of sqrt(2 - 2t).  Pivots
partition the vectors into cells by the nearest pivot, and each cell is stored in
blocks.  By the triangle inequality two blocks can hold such a pair only if their
centres are no farther apart than both radii plus the distance; all these pairs of
blocks are compared.  A block is read where it is needed and never copied, so shuffled
and stored data grow with the vectors, not with their pairs.  Equal vectors are joined
once, with a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components, merge_labels

#: Vectors for each pivot, pivots at most, and vectors in a block, which holds fewer if they are long.
CELL_ROWS, MAX_PIVOTS, BLOCK_ROWS, BLOCK_BYTES = 16_384, 1024, 8192, 1 << 22
#: Blocks are stored in up to so many files, whose pairs are the tasks of the join.
MAX_FILES = 32
_TILE = 2048
_BLOCK = "number long, centre array<double>, radius double, keys array<string>, counts array<long>, units binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null, empty nor zero, and all components finite."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: list | np.ndarray) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def link_neighbours(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                    cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all pairs of vectors with a cosine of `threshold` or more.

    Returns the id, n_links (how many other vectors it is linked to), component_id
    (the smallest id that links lead to, its own included) and kept (it is that id),
    one row for each row of `vectors`.

    Vectors that are null, empty, zero or not finite have no links, and vectors of
    different lengths don't link.  Rows with equal ids are vectors of their own that
    share a component.  A null id has no component.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    rows = rows.withColumn("key", F.when(usable(F.col("v")), F.md5(F.to_json(F.struct("v")))))
    distinct = materialize(rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("v").alias("v")).withColumn("dim", F.size("v")), "vectors")
    joined = [_join_blocks(distinct.where(F.col("dim") == r["dim"]), r["count"], threshold, cell_rows,
                           max(1, min(block_rows, BLOCK_BYTES // (8 * r["dim"]))))
              for r in distinct.groupBy("dim").count().collect()]
    found = distinct.select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("root"))
    for links in joined:
        found = found.unionByName(links)
    found = materialize(found, "links")
    roots = connected_components(found.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    groups = (distinct.select("key", "id", "n").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key")
              .join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "component").select("key", (F.col("links") + F.col("n") - 1).alias("links"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(groups, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _join_blocks(distinct: DataFrame, count: int, threshold: float, cell_rows: int, block_rows: int) -> DataFrame:
    """Counts of linked vectors and a link towards the component's root, from every pair of blocks a vector is in."""
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    n_pivots = min(MAX_PIVOTS, -(-count // cell_rows))
    pivots = _units([r["v"] for r in distinct.orderBy("key").limit(n_pivots).select("v").collect()])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=_distances(_units(batch["v"]), pivots).argmin(1))

    kind = distinct.schema["v"].dataType.simpleString()
    members = distinct.select("key", "n", "v").mapInPandas(assign, f"key string, n long, v {kind}, cell long")
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    number = F.shiftleft("cell", 32) + F.pmod(F.xxhash64("key"), F.col("blocks"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        units = _units(group["v"])
        centre = units.mean(0)
        return pd.DataFrame({"number": group["number"].iloc[:1], "centre": [centre], "radius": np.linalg.norm(units - centre, axis=1).max(),
                             "keys": [group["key"].to_numpy()], "counts": [group["n"].to_numpy()], "units": units.tobytes()})

    packed = members.join(F.broadcast(sizes), "cell").select(number.alias("number"), "key", "n", "v").groupBy("number").applyInPandas(pack, _BLOCK)
    files = max(1, min(MAX_FILES, count // block_rows))
    blocks = materialize(packed.repartition(files, "number"), "blocks")
    one, other = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "xy")
    x, y = F.col("x_number"), F.col("y_number")
    # Of a pair's two orders one is taken, by turns, which spreads the pairs evenly over the tasks.
    once = (x == y) | ((x < y) == (F.pmod(F.xxhash64(F.least(x, y), F.greatest(x, y)), F.lit(2)) == 0))
    apart = F.sqrt(F.aggregate(F.zip_with("x_centre", "y_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    pairs = one.crossJoin(other).where(once & (apart <= F.col("x_radius") + F.col("y_radius") + reach))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
                sides = "x" if pair["x_number"] == pair["y_number"] else "xy"
                keys, n = (np.concatenate([pair[f"{side}_{name}"].values.to_numpy(zero_copy_only=False) for side in sides]) for name in ("keys", "counts"))
                units = [np.frombuffer(pair[f"{side}_units"].as_buffer(), np.float64).reshape(len(pair[f"{side}_keys"]), -1) for side in sides]
                links, labels = _linked(units, n, threshold)
                hit = links > 0
                if hit.any():
                    yield pa.RecordBatch.from_arrays([pa.array(keys[hit], pa.string()), pa.array(links[hit]), pa.array(keys[labels[hit]], pa.string())],
                                                     ["key", "links", "root"])

    needed = [f"{side}_{name}" for side in "xy" for name in ("number", "keys", "counts", "units")]
    return pairs.select(needed).mapInArrow(join, "key string, links long, root string")


def _linked(blocks: list[np.ndarray], n: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Join the unit vectors of one block, or those of two blocks with each other: their links and group labels.

    Vectors are numbered through both blocks, and vector i stands for `n[i]` equal ones.
    """
    left, right, within = blocks[0], blocks[-1], len(blocks) == 1
    coarse_left, coarse_right = left.astype(np.float32), right.astype(np.float32)
    shift = 0 if within else len(left)
    links, labels = np.zeros(len(n), np.int64), np.arange(len(n))
    for i in range(0, len(left), _TILE):
        for j in range(i if within else 0, len(right), _TILE):
            a, b = np.nonzero(coarse_left[i:i + _TILE] @ coarse_right[j:j + _TILE].T >= threshold - 1e-5)
            a, b = a + i, b + j
            if within:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), 1 << 18):
                x, y = a[at:at + (1 << 18)], b[at:at + (1 << 18)]
                near = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
                x, y = x[near], y[near] + shift
                np.add.at(links, x, n[y])
                np.add.at(links, y, n[x])
                labels = merge_labels(labels, x, y)
    return links, labels
