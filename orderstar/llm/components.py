"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.storage import scratch_table


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 joined by links a-b: the smallest node each can reach."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (label != label[label]).any():
            label = label[label]


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_table(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest of the node and its others as ``least``.

    The smallest are stored first: the join then starts from two plain shuffles,
    which Spark can split where one node has very many links.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = _stored(least.select("node", F.least("node", "least").alias("least")))
    return pairs.join(least, "node")


def _joined_up(edges: DataFrame) -> DataFrame:
    """Each task's links (node, other) replaced by fewer: from every node to the
    smallest that it reaches by them."""
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, edge_schema)
        a, b = (np.asarray(rows.column(c)) for c in ("node", "other"))
        nodes, places = np.unique(np.append(a, b), return_inverse=True)
        label = smallest_labels(len(nodes), places[:len(a)], places[len(a):])
        moved = label != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[moved]), pa.array(nodes[label[moved]])], schema=edge_schema)

    edge_schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])
    return edges.select("node", "other").mapInArrow(join_up, "node long, other long")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("other", F.lit(0), F.lit(1)))
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.where("out > 1 OR (out = 1 AND into = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b: long).

    Returns (node, component) for every node with a link to a smaller one; any
    other node is its own component. Tasks first join up the links they hold.
    Then two steps alternate: every node hands its larger neighbours, then its
    smaller ones, to the smallest of its neighbourhood. Links never multiply,
    and the rounds grow with the logarithm of the longest chain. Links to
    itself, repeated links and an empty table are fine.
    """
    edges = _stored(_joined_up(links.where("a <> b").select(
        F.col("a").alias("node"), F.col("b").alias("other"))).distinct())
    while not _is_settled(edges):
        both = edges.union(edges.select("other", "node"))
        larger = _to_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other"))
        near = _to_smallest(_stored(larger.distinct()))
        smaller = near.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            near.select("node", F.col("least").alias("other")))
        edges = _stored(_joined_up(smaller.where("node <> other")).distinct())
    return edges.select("node", F.col("other").alias("component"))
