"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Up to so many links are followed in one task, which takes one job instead of several for each step.
FEW_LINKS = 1 << 18


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the items at both ends of the links a-b, and all that share their labels, the smallest label.

    Labels are positions in `labels`.
    """
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of all links in these batches."""
    links = pa.Table.from_batches(batches) if (batches := [*batches]) else None
    if links is not None and len(links):
        ends = np.concatenate([links[side].to_numpy() for side in ("a", "b")])
        nodes, at = np.unique(ends, return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), at[:len(links)], at[len(links):])
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], ["node", "component"])


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """The component of every node that `links` (a, b) names, as node and component (its smallest node).

    No more than `few` links are followed in one task.  For others, two steps alternate until every component is a star around its smallest node: each node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour instead.  Both keep the graph
    connected, and a node with very many links is aggregated in parts.  Nulls, loops and repeated links are
    ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if edges.count() <= few:
        kind = edges.schema["a"].dataType.simpleString()
        return materialize(edges.repartition(1).mapInArrow(_follow, f"node {kind}, component {kind}"), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(smallest).distinct(), "components")
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
        tangled = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least")).where(
            "up > 1 or up = 1 and least = 0")
        if tangled.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
