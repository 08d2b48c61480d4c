"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import save

#: Links that a task joins up at once, about.
AT_ONCE = 1 << 20


def lowest_linked(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and for each the lowest one that these links lead to."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u) :]
    low = np.arange(len(nodes))
    while (low[a] != low[b]).any():
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        while (low[low] != low).any():
            low = low[low]
    return nodes, nodes[low]


def shortened(edges: DataFrame) -> DataFrame:
    """Edges (u, v: lower) that connect the same nodes; those that a task has at hand lead straight to their lowest node."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def joined() -> pa.RecordBatch:
            u, v = lowest_linked(*(np.concatenate([b[name].to_numpy() for b in waiting]) for name in ("u", "v")))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(u[u != v]), pa.array(v[u != v])], ["u", "v"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= AT_ONCE:
                yield joined()
        if waiting:
            yield joined()

    return edges.select("u", "v").mapInArrow(shorten, "u long, v long").distinct()


def settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a lower one, or is the lowest of its component."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up > 1 OR up = 1 AND down = 1"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long); a component is named by its lowest node.

    Alternates two steps until all nodes are settled: each node hands its lowest
    neighbour to its higher neighbours, then to its lower ones. Every step is a
    join on saved tables, so nodes with very many links can be split over tasks.
    Each task first joins up the edges that it has at hand, which spares most steps.
    """
    edges = save(shortened(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "edges")
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = save(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")
        edges = save(shortened(both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))), "edges")
        lowest = save(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        lower = edges.join(lowest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = save(shortened(lower.unionByName(lowest.withColumnRenamed("low", "v"))), "edges")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
