"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are mapped to the number of set bits in each two-bit segment. The
Manhattan distance between two such vectors never exceeds the number of
differing bits. So if a range of r bits is spread over r + 3 blocks of
segments, at least three blocks have distance zero: the two fingerprints share
a cell of the grid over those three blocks. Joining on every choice of three
blocks finds all pairs in range, and the differing bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import text_slices
from orderstar.llm.components import connected_components, smallest_labels
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

SHINGLE_WORDS, MAX_BITS = 4, 4
_SEGMENTS, _EQUAL_BLOCKS = 32, 3
_SHORT_RUN, _LONG_RUN = 24, 4096
_BATCH_HASHES = 1 << 16


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint: a bit is set if over half the shingles' hashes set it.

    A-Z count as a-z; words are runs of anything but ASCII white space, and
    repeated shingles count each time. Fewer words than a shingle make one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    span = min(words_per_shingle, len(words)) - 1
    starts, ends = (ends - sizes)[:len(words) - span].tolist(), ends[span:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BATCH_HASHES):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(
            starts[at:at + _BATCH_HASHES], ends[at:at + _BATCH_HASHES])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each whole text of ``docs``."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            prints = np.array([simhash(t.as_py(), words_per_shingle)
                               for t in rows.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "fingerprint": pa.array(prints.view(np.int64))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(fingerprint, "doc_id long, fingerprint long"))


def _grid_masks(max_bits: int) -> list[int]:
    """The bits of every choice of three blocks of segments, as signed longs."""
    blocks = np.array_split(np.arange(_SEGMENTS), max_bits + _EQUAL_BLOCKS)
    masks = [sum(3 << 2 * int(s) for b in chosen for s in b)
             for chosen in combinations(blocks, _EQUAL_BLOCKS)]
    return [int(np.uint64(m).view(np.int64)) for m in masks]


def _near_in_run(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is in range, directly or by others, in one cell.

    Each fingerprint reached leaves the rest at once, so a cell full of near
    copies takes few comparisons and gives fewer links than members.
    """
    rest, found = np.arange(len(prints)), []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            here = front.pop()
            near = np.bitwise_count(prints[rest] ^ prints[here]) <= max_bits
            if near.any():
                found.append(np.stack([np.full(int(near.sum()), here), rest[near]]))
                front.extend(rest[near])
                rest = rest[~near]
    return tuple(np.concatenate(found, axis=1)) if found else (rest, rest)


def near_links(cells: np.ndarray, prints: np.ndarray, max_bits: int, split: bool = True
               ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that join all those in range within equal, sorted cells.

    With ``split``, a cell with very many fingerprints is searched in parts: of one
    more block of bits than may differ, two in range have at least one in common.
    """
    edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    sizes = np.diff(np.append(edges, len(cells)))
    links = []
    small = np.repeat(sizes <= _SHORT_RUN, sizes)
    for apart in range(1, min(_SHORT_RUN, len(cells))):
        a = np.flatnonzero(small[:-apart] & (cells[:-apart] == cells[apart:]))
        if not len(a):
            break
        near = np.bitwise_count(prints[a] ^ prints[a + apart]) <= max_bits
        links.append((prints[a[near]], prints[a[near] + apart]))
    for start, size in zip(edges[sizes > _SHORT_RUN], sizes[sizes > _SHORT_RUN]):
        run = prints[start:start + size]
        if split and size > _LONG_RUN:
            for block in np.array_split(np.arange(64), max_bits + 1):
                part = run & np.uint64(sum(1 << int(bit) for bit in block))
                order = np.argsort(part)
                links.append(near_links(part[order], run[order], max_bits, split=False))
        else:
            a, b = _near_in_run(run, max_bits)
            links.append((run[a], run[b]))
    if not links:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(side) for side in zip(*links))
    values, places = np.unique(np.append(a, b), return_inverse=True)
    label = smallest_labels(len(values), places[:len(a)], places[len(a):])
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_table(df.sparkSession, "simhash")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those in range."""
    bits, lows = F.col("fingerprint"), F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    # each segment's two bits become its count: 00, 01 or 10
    counts = F.shiftleft(upper.bitwiseAND(bits).bitwiseAND(lows), 1).bitwiseOR(
        upper.bitwiseXOR(bits).bitwiseAND(lows))
    masks = F.array(*map(F.lit, _grid_masks(max_bits)))
    cells = (prints.select("fingerprint", counts.alias("counts"),
                           F.posexplode(masks).alias("grid", "mask"))
             .select(F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"),
                     "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for rows in _with_end(batches):
            if rows is not None:
                new = [np.asarray(rows.column("cell")),
                       np.asarray(rows.column("fingerprint")).view(np.uint64)]
                held = [np.append(h, x) for h, x in zip(held, new)]
                # the last cell may go on in the next batch
                whole = int(np.searchsorted(held[0], held[0][-1], "left"))
            else:
                whole = len(held[0])
            if whole:
                a, b = near_links(held[0][:whole], held[1][:whole], max_bits)
                held = [h[whole:] for h in held]
                yield pa.RecordBatch.from_pydict(
                    {"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def simhash_classes(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Classes of ``docs`` (doc_id, text) linked by fingerprints ``max_bits`` apart or less.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable by links. Null, empty and blank
    texts share fingerprint 0, which links like any other. Rows with a null
    doc_id never name a class unless it has no other row. An empty table gives no rows.
    """
    prints = _stored(simhash_fingerprints(docs, words_per_shingle))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(_fingerprint_links(first.select("fingerprint"), max_bits))
    # stored, so that Spark can split the join where one class has very many fingerprints
    classes = _stored(first.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    names = _stored(classes.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_simhash_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash classes of all documents: four-word shingles, at most four bits apart."""
    return simhash_classes(read_table(spark, source_dir, "documents"))
