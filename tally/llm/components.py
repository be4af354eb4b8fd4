"""Connected components of links between documents, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.sinks import materialize

#: Links in one partition at the start of a round, and at most as many are joined into stars at once.
PART = 1 << 20


def stars(node: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as those given, each from a node to the smallest one it can reach."""
    nodes, ends = np.unique(np.concatenate([node, other]), return_inverse=True)
    left, right = ends[: len(node)], ends[len(node) :]
    low = np.arange(len(nodes))
    while len(left):
        np.minimum.at(low, np.maximum(left, right), np.minimum(left, right))
        while (low[low] != low).any():
            low = low[low]
        left, right = low[left], low[right]
        apart = left != right
        left, right = left[apart], right[apart]
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def _stars(part: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined() -> pa.RecordBatch:
            ends = (np.concatenate([batch.column(end).to_numpy() for batch in held]) for end in ("node", "other"))
            return pa.RecordBatch.from_arrays([pa.array(end) for end in stars(*ends)], ["node", "other"])

        held, size = [], 0
        for batch in batches:
            if held and size + len(batch) > part:
                yield joined()
                held, size = [], 0
            held.append(batch)
            size += len(batch)
        if held:
            yield joined()

    return run


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node."""
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def _finished(edges: DataFrame) -> bool:
    """Whether each link joins a node that has no other link to the centre of its star."""
    ends = [edges.select(F.col(end).alias("node"), F.lit(up).alias("up")) for end, up in (("node", 1), ("other", 0))]
    nodes = ends[0].unionByName(ends[1]).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return nodes.where("up > 0 and n > 1").isEmpty()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes of ``links`` but those smallest ones.

    Every round first joins the links within each partition, of bounded size,
    into stars; if one partition holds all links, these are the components.
    Otherwise it points each node and its neighbours at the smallest one among
    them, so the rounds grow with the logarithm of the longest path. Rows
    never exceed twice the links; all stay in Spark, and each round is
    checkpointed.
    """
    edges = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
    edges = materialize(edges.where("node > other").distinct())
    while True:
        parts = edges.count() // PART + 1  # few links need few tasks
        edges = materialize(edges.coalesce(parts).mapInArrow(_stars(PART), "node long, other long"))
        if parts == 1 or _finished(edges):
            return edges.withColumnRenamed("other", "component")
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = both.join(_lowest(both), "node").where("other > node")
        large = large.select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
        large = large.repartition("node")  # one shuffle for both sides of the join
        small = large.join(_lowest(large), "node")
        moved = F.explode(F.array(F.struct("node"), F.struct(F.col("other").alias("node"))))
        small = small.select(moved.alias("end"), "low").select("end.node", F.col("low").alias("other"))
        edges = materialize(small.where("node > other").distinct())
