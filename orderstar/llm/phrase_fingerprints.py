"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing gives every symbol a small label that depends on a
few symbols before it only, with neighbours always different. Phrases begin at
local maxima of the labels and are named by their content; the names are parsed
again, level by level. Equal substrings therefore get the same phrases inside,
whatever their offset and surroundings. A fingerprint keeps the smallest hashed
phrase names of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import text_bytes, text_slices
from orderstar.llm.ranges import range_bounds
from orderstar.sources.readers import read_table

KEPT_NAMES = 64
_LEVELS, _FIRST_KEPT_LEVEL = 3, 2
_TOSSES = 3  # after which labels of any symbols are below 8
_SLICE_BYTES = 2 << 20

_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LOWEST = np.array([0] + [(d & -d).bit_length() - 1 for d in range(1, 256)], np.uint8)
_PLACES = np.random.default_rng(4).integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def _mixed(names: np.ndarray) -> np.ndarray:
    names = names * _MIX
    names ^= names >> np.uint64(32)
    names *= _STEP
    return names ^ (names >> np.uint64(29))


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before it, plus
    that bit's value. ``first`` marks where texts begin."""
    before = np.append(symbols[:1], symbols[:-1])
    before[first] = symbols[first] ^ symbols.dtype.type(1)
    differ = symbols ^ before
    if symbols.dtype == np.uint8:
        lowest = _LOWEST[differ]
    else:
        lowest = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
    return (2 * lowest + (symbols >> lowest & 1).astype(np.uint8)).astype(np.uint8)


def parse_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of several sequences joined in ``symbols``, and where each begins.

    ``starts`` has one more entry than sequences. A run of one symbol counts as
    a single symbol named by its length too.
    """
    if not len(symbols):
        return np.zeros(0, np.uint64), starts
    text_start = np.zeros(len(symbols), bool)
    text_start[starts[:-1][starts[:-1] < starts[1:]]] = True
    new = text_start.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(new)
    lengths = np.diff(np.append(at, len(symbols)))
    symbols, text_start = symbols[at], np.flatnonzero(text_start[at])
    labels = symbols
    for _ in range(_TOSSES):
        labels = _toss(labels, text_start)
    peak = np.ones(len(labels), bool)
    peak[1:] = labels[1:] > labels[:-1]
    falls = labels[:-1] > labels[1:]
    falls[text_start[1:] - 1] = True  # nothing follows a text's last symbol
    peak[:-1] &= falls
    peak[text_start] = True
    begins = np.flatnonzero(peak)
    place = np.arange(len(labels)) - np.repeat(begins, np.diff(np.append(begins, len(labels))))
    names = _mixed(symbols.astype(np.uint64) + lengths.astype(np.uint64) * _STEP)
    names = _mixed(np.add.reduceat(names * _PLACES[place & 63], begins))
    return names, np.searchsorted(at[begins], starts)


def fingerprints(texts: pa.Array, kept: int = KEPT_NAMES) -> list[np.ndarray]:
    """The ``kept`` smallest phrase names of each text, as sorted 32-bit numbers.
    A null or empty text has none."""
    symbols, starts = text_bytes(texts)
    doc, found = [], []
    for level in range(1, _LEVELS + 1):
        symbols, starts = parse_level(symbols, starts)
        if level >= _FIRST_KEPT_LEVEL:
            doc.append(np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts)))
            found.append(symbols >> np.uint64(32))
    keyed = np.sort((np.concatenate(doc) << np.uint64(32)) | np.concatenate(found))
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]]
    edges = np.searchsorted(keyed, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    names = (keyed & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return [names[a:min(b, a + kept)] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def likeness(a: np.ndarray, b: np.ndarray, kept: int = KEPT_NAMES) -> float:
    """The estimated share of common phrases among all of two texts, 0 to 1."""
    both = np.union1d(a, b)[:kept]
    if not len(both):
        return 1.0
    return float(np.isin(both, a).astype(int) @ np.isin(both, b)) / len(both)


def _hex(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hex digits, eight for each phrase name kept) of each
    whole text of ``docs`` (doc_id, text). Null and empty texts have an empty one."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "fingerprint": pa.array([_hex(f) for f in fingerprints(rows.column("text"))],
                                        pa.string())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(compute, "doc_id long, fingerprint string"))


def with_following_text(docs: DataFrame, schema: str, handle) -> DataFrame:
    """Apply ``handle(doc_ids, texts)`` to runs of rows in descending doc_id order.

    Each call gets one more text than ids: the one that follows. After the last
    document comes the first. Texts move once: ranges of ids are tasks, and the
    first text of each range also goes to the range before it. Rows that repeat
    a doc_id follow each other in order of their text; a null doc_id is last.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"),
                       F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bounds = np.array(range_bounds(docs, "key"), np.int64)

    def part_of(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, keys, "right")

    def heads_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = np.full(len(bounds) + 1, -(1 << 63))
        filled = np.zeros(len(bounds) + 1, bool)
        for batch in batches:
            keys = np.asarray(batch.column("key"))
            np.maximum.at(heads, part_of(keys), keys)
            filled[part_of(keys)] = True
        used = np.flatnonzero(filled)
        yield pa.RecordBatch.from_pydict({"part": pa.array(used), "head": pa.array(heads[used])})

    # one row per range: its largest id
    heads = (docs.select("key").mapInArrow(heads_of, "part long, head long")
             .groupBy("part").agg(F.max("head").alias("head")).orderBy("part").toPandas())
    parts, firsts = heads["part"].to_numpy(np.int64), heads["head"].to_numpy(np.int64)
    follows = np.roll(parts, -1)  # the range that ends where this one begins

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("key"))
            head = np.searchsorted(firsts, keys)
            guests = np.flatnonzero(firsts[np.minimum(head, len(firsts) - 1)] == keys)
            for rows, part, guest in ((batch, part_of(keys), 0),
                                      (batch.take(pa.array(guests)), follows[head[guests]], 1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), pa.array(np.full(len(part), guest, np.int32)),
                     *rows.columns], ["part", "guest", *rows.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, False
        for rows in text_slices(batches, "text", _SLICE_BYTES):
            if done:
                continue  # further rows with the id of the guest
            guests = np.flatnonzero(np.asarray(rows.column("guest")))
            if len(guests):
                rows, done = rows.slice(0, int(guests[0]) + 1), True
            ids, texts = rows.column("doc_id"), rows.column("text")
            if held is not None:
                ids, texts = pa.concat_arrays([held[0], ids]), pa.concat_arrays([held[1], texts])
            held = ids[-1:], texts[-1:]
            if len(ids) > 1:
                yield handle(ids[:-1], texts)

    return (docs.mapInArrow(place, "part int, guest int, key long, doc_id long, text string")
            .repartitionById(len(bounds) + 1, F.col("part"))
            .sortWithinPartitions("guest", F.desc("key"), "text").mapInArrow(walk, schema))


def _edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited copy of it.

    The copy's last third of characters is replaced by as many from the start of
    the next document in descending doc_id order. Returns doc_id, n_chars,
    edited (the copy), both fingerprints, and near_edited and near_next: how
    like the text's fingerprint is to the copy's and to the next document's.
    Null texts count as empty; two empty texts are alike.
    """
    def compare(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        plain = [t or "" for t in texts.to_pylist()]
        edited = [_edited(a, b) for a, b in zip(plain, plain[1:])]
        own = fingerprints(texts)
        other = fingerprints(pa.array(edited, pa.string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "n_chars": pa.array([len(t) for t in plain[:-1]], pa.int64()),
            "edited": pa.array(edited, pa.string()),
            "fingerprint": pa.array(map(_hex, own[:-1]), pa.string()),
            "edited_fingerprint": pa.array(map(_hex, other), pa.string()),
            "near_edited": pa.array(map(likeness, own, other), pa.float64()),
            "near_next": pa.array(map(likeness, own, own[1:]), pa.float64())})

    return with_following_text(
        docs, "doc_id long, n_chars long, edited string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double", compare)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and how alike they are."""
    return edit_likeness(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")
