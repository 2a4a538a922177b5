"""Near-duplicate vectors by navigable small-world graphs, one per shard.

Vectors with the same label are dealt into shards of bounded size. Each shard
gets a hierarchical navigable small-world graph. Every vector is then searched
in every shard of its label: from the nearest vector found, the search spreads
to all neighbours in range and a beam of the next best beyond it. Cosines in double
precision confirm each link. A sample of searches, most of them with links, is audited
by comparing their vectors with the whole shard, and the beam widens until the audit
passes. Only if no width does is the whole pair of shards compared.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

MIN_COSINE = 0.93
SHARD_VECTORS = 8192
_LINKS, _BUILD_BEAM, _FIRST_BEAM = 12, 48, 32
_AUDITED = 512


class SmallWorldGraph:
    """A hierarchical navigable small-world graph over the rows of ``unit`` (unit vectors)."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit.astype(np.float32)
        levels = np.random.default_rng(len(unit)).exponential(1 / np.log(_LINKS), len(unit))
        self.levels = levels.astype(np.int64)
        self.near: list[dict[int, np.ndarray]] = [{} for _ in range(int(levels.max()) + 1)]
        self.entry = 0
        for node in range(len(unit)):
            self._insert(node)
        self._connect()

    def _connect(self) -> None:
        """Link nodes that no search can reach, as others dropped their links to them, to
        the nearest that one can."""
        reached = np.zeros(len(self.unit), bool)

        def spread(front: np.ndarray) -> None:
            while len(front):
                reached[front] = True
                near = np.unique(np.concatenate([self.near[0][i] for i in front.tolist()]))
                front = near[~reached[near]] if len(near) else front[:0]

        spread(np.array([self.entry]))
        while not reached.all():
            node = int(np.flatnonzero(~reached)[0])
            likeness = np.where(reached, self.unit @ self.unit[node], -np.inf)
            nearest = int(likeness.argmax())
            self.near[0][nearest] = np.append(self.near[0][nearest], node)
            spread(np.array([node]))

    def _insert(self, node: int) -> None:
        top, level, at = self.levels[self.entry], self.levels[node], self.entry
        if node:
            for layer in range(top, level, -1):
                at = self.nearest(self.unit[node], at, layer)
        for layer in range(level, -1, -1):
            chosen = np.zeros(0, np.int64)
            if node and layer <= top:
                found = self._beam(self.unit[node], at, layer, _BUILD_BEAM)
                at = found[0]
                chosen = self._spread(found, self.unit[found] @ self.unit[node], _LINKS)
            self.near[layer][node] = chosen
            most = _LINKS * (2 if layer == 0 else 1)
            for other in chosen.tolist():
                linked = np.append(self.near[layer][other], node)
                if len(linked) > most:
                    likeness = self.unit[linked] @ self.unit[other]
                    order = np.argsort(-likeness)
                    linked = self._spread(linked[order], likeness[order], most)
                self.near[layer][other] = linked
        if level > top:
            self.entry = node

    def _spread(self, found: np.ndarray, likeness: np.ndarray, most: int) -> np.ndarray:
        """The nearest first, skipping what is nearer to one already chosen; gaps
        are then filled by the nearest skipped."""
        if len(found) <= most:
            return found
        among = self.unit[found] @ self.unit[found].T
        open_, chosen = np.ones(len(found), bool), []
        for i in range(len(found)):
            if open_[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                open_ &= among[i] <= likeness
        rest = np.setdiff1d(np.arange(len(found)), chosen)[:most - len(chosen)]
        return found[np.append(chosen, rest).astype(np.int64)]

    def nearest(self, query: np.ndarray, at: int, layer: int) -> int:
        best = float(self.unit[at] @ query)
        while len(near := self.near[layer][at]):
            likeness = self.unit[near] @ query
            i = int(likeness.argmax())
            if likeness[i] <= best:
                break
            at, best = int(near[i]), float(likeness[i])
        return at

    def _beam(self, query: np.ndarray, at: int, layer: int, width: int,
              floor: float = 2.0) -> np.ndarray:
        """The ``width`` nearest nodes found and all found at ``floor`` or above, nearest first."""
        seen = np.zeros(len(self.unit), bool)
        seen[at] = True
        first = float(self.unit[at] @ query)
        front, beam = [(-first, at)], [(first, at)]
        within = []
        near_of, unit = self.near[layer], self.unit
        while front:
            likeness, node = heapq.heappop(front)
            if -likeness < floor and len(beam) >= width and -likeness < beam[0][0]:
                break
            near = near_of[node]
            near = near[~seen[near]]
            if not len(near):
                continue
            seen[near] = True
            scores = unit[near] @ query
            if len(beam) >= width:
                good = scores > min(beam[0][0], floor)
                near, scores = near[good], scores[good]
            for score, other in zip(scores.tolist(), near.tolist()):
                heapq.heappush(front, (-score, other))
                if score >= floor:
                    within.append((score, other))
                elif len(beam) < width:
                    heapq.heappush(beam, (score, other))
                else:
                    heapq.heappushpop(beam, (score, other))
        found = sorted(beam + within, reverse=True)
        return np.array([node for _, node in found], np.int64)

    def search(self, query: np.ndarray, width: int, floor: float) -> np.ndarray:
        """Nodes in range of a unit vector, and the beam of those just beyond."""
        at = self.entry
        for layer in range(self.levels[at], 0, -1):
            at = self.nearest(query, at, layer)
        return self._beam(query, at, 0, width, floor)


def links_between(graph: SmallWorldGraph, shard: np.ndarray, queries: np.ndarray,
                  min_cosine: float) -> np.ndarray:
    """Which ``queries`` (rows) link with which vectors of ``shard`` (columns), both
    unit vectors in double precision.

    Half of the audited queries have links, as far as there are so many. The beam
    doubles until the graph finds all their links. If it misses some even with a
    beam as wide as the shard, all queries are compared with the shard, in blocks.
    """
    near, width = queries.astype(np.float32), _FIRST_BEAM

    def search(rows: np.ndarray) -> np.ndarray:
        linked = np.zeros((len(rows), len(shard)), bool)
        for i, row in enumerate(rows.tolist()):
            found = graph.search(near[row], width, min_cosine - 1e-4)
            linked[i, found] = shard[found] @ queries[row] >= min_cosine
        return linked

    everything = np.arange(len(queries))
    linked = search(everything)
    order = np.random.default_rng(0).permutation(len(queries))
    with_links = order[linked[order].sum(axis=1) > 1]  # one may be the vector itself
    audited = np.unique(np.append(with_links[:_AUDITED // 2], order[:_AUDITED // 2]))
    truth = queries[audited] @ shard.T >= min_cosine
    found = linked[audited]
    while (found != truth).any() and width < len(shard):
        width *= 2
        found = search(audited)
    if (found != truth).any():
        for start in range(0, len(queries), _AUDITED):
            block = slice(start, start + _AUDITED)
            linked[block] = queries[block] @ shard.T >= min_cosine
    elif width > _FIRST_BEAM:
        linked = search(everything)
    return linked


def _classes(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Component numbers of the rows and of the columns of a link matrix; -1 without links."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        if rows[start] >= 0:
            continue
        front = np.array([start])
        rows[start] = start
        while len(front):
            reached = np.flatnonzero(linked[front].any(axis=0) & (columns < 0))
            columns[reached] = start
            front = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
            rows[front] = start
    return rows, columns


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row with the graph of a shard, its unit vectors, their ids and numbers of copies."""
    unit = np.stack(rows["vector"].to_list()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps tiny and huge vectors finite
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    held = (SmallWorldGraph(unit), unit, rows["class_id"].to_numpy(), rows["copies"].to_numpy())
    return rows.iloc[:1][["group", "shard", "shards"]].assign(content=[pickle.dumps(held)])


def _link_shards(pair: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link counts within a shard or between two, and for every linked vector the
    smallest one that it reaches by these links."""
    held = [pickle.loads(c) for c in pair["content"]]
    (_, a, ids_a, copies_a), (graph_b, b, ids_b, copies_b) = held[0], held[-1]
    linked = links_between(graph_b, b, a, min_cosine)
    if len(held) == 1:
        linked |= linked.T
        np.fill_diagonal(linked, False)
        ids, counts = ids_a, linked @ copies_a
        np.fill_diagonal(linked, linked.any(axis=1))
        classes = _classes(linked)[0]
    else:
        ids = np.append(ids_a, ids_b)
        counts = np.append(linked @ copies_b, copies_a @ linked)
        classes = np.concatenate(_classes(linked))
    found = pd.DataFrame({"class_id": ids, "n_links": counts, "joined": classes})[classes >= 0]
    found["joined"] = found.groupby("joined")["class_id"].transform("min")
    return found


def embedding_classes(vectors: DataFrame, min_cosine: float = MIN_COSINE,
                      shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Near-duplicate classes of ``vectors`` (vec_id, embedding, label).

    Vectors link if they have the same label and a cosine of at least
    ``min_cosine``. One row per row of ``vectors``: vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id reachable by
    links, itself included) and kept (whether that is the row itself). Vectors
    that are null, empty or zero, or hold a null or non-finite component, and
    those without a label have no links. Equal vectors are searched once and
    counted as often as they occur. Vectors of different lengths never link.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    equal = rows.where(usable).groupBy("label", "vector").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).select(
        F.concat_ws(":", F.size("vector"), "label").alias("group"), "*")
    path = scratch_table(spark, "vectors")
    equal.write.parquet(path)
    equal = spark.read.parquet(path)
    sizes = equal.groupBy("group").agg(
        F.ceil(F.count("*") / F.lit(shard_vectors)).cast("int").alias("shards"))
    dealt = equal.join(sizes, "group").select(
        "group", F.pmod(F.xxhash64("class_id"), "shards").cast("int").alias("shard"),
        "shards", "class_id", "copies", "vector")
    path = scratch_table(spark, "vector-graphs")
    (dealt.groupBy("group", "shard").applyInPandas(
        _build_shard, "group string, shard int, shards int, content binary").write.parquet(path))
    # each pair of shards is one group, and so is each shard with itself
    partner = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    pairs = spark.read.parquet(path).withColumn("partner", partner).select(
        "group", "shard", F.least("shard", "partner").alias("first"),
        F.greatest("shard", "partner").alias("second"), "content")
    path = scratch_table(spark, "vector-links")
    (pairs.groupBy("group", "first", "second").applyInPandas(
        lambda pair: _link_shards(pair, min_cosine), "class_id long, n_links long, joined long")
     .write.parquet(path))
    links = spark.read.parquet(path)
    totals = links.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    reached = connected_components(links.select(F.col("class_id").alias("a"),
                                                F.col("joined").alias("b")))
    classes = (equal.join(totals, "class_id", "left")
               .join(reached, F.col("class_id") == F.col("node"), "left")
               .select("label", "vector",
                       (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "class_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings: the same label and a cosine of 0.93 or more."""
    return embedding_classes(read_table(spark, source_dir, "embeddings"))
