"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. A node
is named by a hash of its turns, built up along each conversation. Totals are rolled
up in bands of fixed height: within a band, a node adds to each of its ancestors
there; the roots of the bands form a tree of their own, with longer steps, that is
rolled up in the same way. So the number of rounds grows with the logarithm of the
longest conversation, and no node is copied more than a band's height.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.sources.storage import scratch_table

BAND = 8
_ID_CHUNK = 1 << 16


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_table(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _running(rows: DataFrame, totals: dict[str, Column], merge) -> DataFrame:
    """Running totals of each conversation over ``rows`` sorted into parts.

    A conversation may go on over several parts, so that one with very many turns
    is shared out. Each part continues at most one, whose earlier totals are added.
    """
    inside = Window.partitionBy("part", "conv_id").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = rows.groupBy("part", "conv_id").agg(*[t.alias(n) for n, t in totals.items()]).select(
        "part", "conv_id", *[merge(n).over(earlier).alias(f"_{n}") for n in totals])
    carried = carried.where(F.col(f"_{next(iter(totals))}").isNotNull())  # a row for each part
    return rows.select("*", *[t.over(inside).alias(n) for n, t in totals.items()]).join(
        F.broadcast(carried), ["part", "conv_id"], "left")


def conversation_steps(turns: DataFrame) -> DataFrame:
    """Each turn's conv_id, depth (from 1), node, parent and size in bytes.

    ``node`` and ``parent`` name the conversation's turns up to this one and up to
    the one before, by 128 bits. Turns are ordered by turn, null first; equal numbers
    by a hash of role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), role, text).alias(n) for seed, n in enumerate("ab")])
    # stored without the texts first, as sorting reads its input twice
    ordered = _stored(content, "turns").orderBy("conv_id", F.col("turn").asc_nulls_first(), "a", "b")
    placed = _stored(ordered.drop("turn").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")),
        "sorted-turns")
    counted = _running(placed, {"n": F.count(F.lit(1))}, F.sum).select(
        *placed.columns, (F.col("n") + F.coalesce("_n", F.lit(0))).alias("depth"))
    # with its depth in the hash, a turn counts differently at every place
    counted = counted.withColumns({n: F.xxhash64("depth", "a", "b", F.lit(n)) for n in "ab"})
    named = _running(counted, {"x": F.bit_xor("a"), "y": F.bit_xor("b")}, F.bit_xor)
    x, y = (F.col(n).bitwiseXOR(F.coalesce(f"_{n}", F.lit(0))) for n in "xy")
    return _stored(named.select(
        "conv_id", "depth", "bytes", F.struct(x.alias("x"), y.alias("y")).alias("node"),
        F.struct(x.bitwiseXOR(F.col("a")).alias("x"), y.bitwiseXOR(F.col("b")).alias("y"))
        .alias("parent")), "steps")


def _bands(steps: DataFrame) -> list[DataFrame]:
    """For steps of 1, BAND, BAND² ... turns: the nodes at such depths, each with its
    ``path`` (the nodes above it in its band, itself included), the ``top`` that the
    band hangs from, and whether it ends the band."""
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    rows = steps.select("conv_id", "depth", "node", F.col("parent").alias("above"))
    step, bands = 1, []
    while True:
        band = Window.partitionBy("conv_id", F.floor((F.col("depth") / step - 1) / BAND)).orderBy(
            "depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.select("conv_id", "depth", "node",
                           F.collect_list("node").over(band).alias("path"),
                           F.first("above").over(band).alias("top"))
        step *= BAND
        is_end = F.col("depth") % step == 0
        bands.append(_stored(rows.groupBy("node").agg(F.any_value(F.struct(
            "path", "top", is_end.alias("is_end"))).alias("at")).select("node", "at.*"), "bands"))
        if deepest <= step:
            return bands
        rows = rows.where(is_end).select("conv_id", "depth", "node", F.col("top").alias("above"))


def _subtree_totals(bands: list[DataFrame], own: DataFrame, names: list[str]) -> DataFrame:
    """``own`` values of nodes summed over each node's subtree, itself included."""
    sums = [F.sum(n).alias(n) for n in names]
    values = [bands[0].join(own, "node")]
    for band in bands[1:]:
        # what lies between two roots is counted for the upper one
        upper = F.when(F.col("is_end"), F.col("node")).otherwise(F.col("top"))
        cells = values[-1].groupBy(upper.alias("node")).agg(*sums)
        values.append(_stored(band.join(cells, "node"), "band-totals"))
    totals = None
    for held in reversed(values):
        if totals is not None:
            # a node that ends its band stands for all below it
            below = totals.select("node", *[F.col(n).alias(f"_{n}") for n in names])
            held = held.join(below, "node", "left").select(
                "path", *[F.coalesce(f"_{n}", n).alias(n) for n in names])
        totals = _stored(held.select(F.explode("path").alias("node"), *names)
                         .groupBy("node").agg(*sums), "subtree-totals")
    return totals


def _joined_ids(ends: DataFrame) -> DataFrame:
    """sha256 of each node's conversation ids, ascending and joined by commas.

    The ids are sorted over all tasks and joined in pieces there, so the task that
    hashes a node with very many conversations only reads a few long strings.
    """
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, _ID_CHUNK):
                x, y, ids = (np.asarray(c) for c in rows.slice(start, _ID_CHUNK).columns)
                cuts = np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1
                firsts = np.append(0, cuts)
                text = [",".join(map(str, part.tolist())) for part in np.split(ids, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[firsts]), pa.array(y[firsts]), pa.array(ids[firsts]),
                     pa.array(text)], ["x", "y", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for rows in batches:
            found = []
            for x, y, ids in zip(*(rows.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    state.update(b",")
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256()
                state.update(ids.encode())
            yield _digests(found)
        if node:
            yield _digests([(*node, state.hexdigest())])

    def _digests(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(("x", "y", "ends_sha256"), row)) for row in found],
            pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())]))

    return (ends.select("node.x", "node.y", "conv_id").orderBy("x", "y", "conv_id")
            .mapInArrow(join_up, "x long, y long, first long, ids string")
            .repartition("x", "y").sortWithinPartitions("x", "y", "first")
            .mapInArrow(digest, "x long, y long, ends_sha256 string")
            .select(F.struct("x", "y").alias("node"), "ends_sha256"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree that the conversations in ``turns`` (conv_id, turn, role,
    text) form, from the root without turns.

    ``conversations`` names conversations by ``conv_id`` that may have no turns. One
    row per node, for the conversations that begin with its turns:

    - conv_id, the smallest of them; depth, the number of turns; parent_conv_id,
      the parent's conv_id (null for the root); n_convs, how many they are;
    - n_children; n_leaves, the nodes without children in its subtree;
    - saved_tokens: bytes of the last turns in its subtree that need no second
      encoding, as other conversations share them;
    - ends_sha256: SHA-256 of the ids, ascending and joined by commas, of the
      conversations that end here.

    Null roles and texts count as empty, turns without a conv_id are left out, and
    equal rows are turns of their own. Without conversations there are no nodes.
    """
    steps = conversation_steps(turns)
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long")))
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ends = _stored(steps.select("conv_id", "depth", "node").union(
        ids.select("conv_id", F.lit(0).cast("long"), root))
        .groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "conversation-ends")
    nodes = steps.groupBy("node").agg(
        F.any_value(F.struct("depth", "parent", "bytes")).alias("at"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).select(
        "node", "at.*", "conv_id", "n_convs")
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where(
        "n_convs > 0").select(root.alias("node"), F.lit(0).cast("long").alias("depth"),
                              F.lit(None).cast("struct<x:long,y:long>").alias("parent"),
                              F.lit(0).cast("long").alias("bytes"), "conv_id", "n_convs")
    nodes = _stored(nodes.unionByName(top), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = _stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "nodes")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    sums = ["n_leaves", "saved_tokens"]
    totals = _subtree_totals(_bands(steps), own, sums).union(
        own.agg(*[F.sum(n).alias(n) for n in sums]).select(root, *sums))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(parents, "parent", "left")
            .join(_joined_ids(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums,
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
