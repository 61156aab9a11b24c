"""Centroid clustering of whole-number vectors with a progressive search in the Walsh-Hadamard domain.

The transform adds and subtracts components, so it is exact in whole numbers, and it
scales every squared distance by the number of components.  Its coefficients are
compared coarse to fine: the differences in the first few already bound a distance from
below, so centroids that are farther by then than the nearest one is in full drop out.
Those left are compared in all coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 64, 16, 3
#: Whole-number components stay below this size, so that no sum of squares passes 64 bits.
LIMIT = 1 << 24
#: After how many coefficients centroids are dropped.
STEPS = (4, 16, 64)
_ROWS_AT_ONCE = 4096


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of whole-number rows, with the coefficients of fewest sign changes first."""
    size = rows.shape[1]
    out, half = rows, 1
    while half < size:
        pairs = out.reshape(len(rows), size // (2 * half), 2, half)
        out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(rows), size)
        half *= 2
    return out[:, _coarse_first(size)]


def _coarse_first(size: int) -> np.ndarray:
    """The order of the coefficients by the sign changes of their basis rows."""
    index = np.arange(size)
    signs = np.bitwise_count(index[:, None] & index) % 2
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(1), kind="stable")


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and the squared distance; both inputs are transforms."""
    size, row = rows.shape[1], np.arange(len(rows))
    far = np.zeros((len(rows), len(centroids)), np.int64)
    first = slice(0, STEPS[0])
    for number, centroid in enumerate(centroids):
        far[:, number] = np.square(rows[:, first] - centroid[first]).sum(1)
    guess = far.argmin(1)
    bound = np.square(rows - centroids[guess]).sum(1)
    # What is left to compare, as pairs of a row and a centroid; ties with the bound stay.
    at, number = np.nonzero(far <= bound[:, None])
    sums = far[at, number]
    for begin, end in zip(STEPS, STEPS[1:]):
        sums = sums + np.square(rows[at, begin:end] - centroids[number, begin:end]).sum(1)
        stays = sums <= bound[at]
        at, number, sums = at[stays], number[stays], sums[stays]
    order = np.lexsort((number, sums, at))
    best = order[np.searchsorted(at[order], row)]
    return number[best], sums[best] // size


def _whole(vectors: pa.Array) -> np.ndarray:
    """The vectors' whole numbers: the floor of each component times the scale."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64).reshape(-1, DIMENSIONS)


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components, all of them there, finite and small enough for exact distances."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LIMIT // SCALE)
    return F.coalesce((F.size(vector) == DIMENSIONS) & F.forall(vector, fits), F.lit(False))


def _totals(rows: DataFrame, centroids: np.ndarray) -> list:
    """The number of vectors nearest to each centroid and the sums of their components."""
    transformed = walsh_hadamard(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, _ROWS_AT_ONCE):
                whole = _whole(batch.column("v").slice(begin, _ROWS_AT_ONCE))
                cluster, _ = nearest(walsh_hadamard(whole), transformed)
                np.add.at(sums, cluster, whole)
                counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array([*sums[some]], pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = rows.select("v").mapInArrow(add, "cluster long, n long, sums array<long>")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[
        F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)]).alias("sums")).collect()


def fit_centroids(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """The centroids of vectors (id, v) after `rounds` rounds, one row of whole numbers each.

    They start as the vectors whose ids come first by a hash.  A round moves each to the floor of its vectors' mean.
    """
    order = [F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), F.col("v")]
    first = rows.orderBy(*order).limit(clusters).select("v").toArrow()
    centroids = _whole(first["v"].combine_chunks())
    for _ in range(rounds if len(centroids) else 0):
        for found in _totals(rows, centroids):
            centroids[found["cluster"]] = [total // found["n"] for total in found["sums"]]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors of 64 components around `clusters` centroids, which move in `rounds` rounds.

    A component x counts as the whole number floor(64 * x), and all distances are exact.
    Returns the id, cluster, distance (squared, to the cluster's centroid), cluster_inertia
    and inertia (the sum of distances in the cluster and in all) and centroid (its whole
    numbers), one row for each vector.  Of equally near centroids the first counts, and
    one without vectors stays where it is.

    Vectors that are null, of another length, with a null or non-finite component, or with
    one of 2**18 or more in size take no part and have no row.  Repeated rows are vectors of
    their own, and rows with a null id take part.  With fewer vectors than `clusters` each is
    a centroid at first.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    centroids = fit_centroids(rows, clusters, rounds)
    transformed = walsh_hadamard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(begin, _ROWS_AT_ONCE)
                cluster, distance = nearest(walsh_hadamard(_whole(part.column("v"))), transformed)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    assigned = materialize(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    # One row for each centroid, however many vectors there are.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    places = vectors.sparkSession.createDataFrame([(i, row.tolist()) for i, row in enumerate(centroids)], "cluster int, centroid array<long>")
    total = assigned.agg(F.sum("distance").alias("inertia"))
    figures = inertia.join(F.broadcast(places), "cluster").crossJoin(F.broadcast(total))
    return assigned.join(F.broadcast(figures), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
