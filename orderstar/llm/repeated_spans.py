"""Removal of long byte strings that occur earlier in the corpus.

A rolling hash picks trigger positions, so that every window of ``length`` bytes
has a trigger that depends on the window alone. Triggers cut texts into phrases;
windows that share a trigger form a run. Three passes find every window that
starts earlier as well:

1. Runs meet by what surrounds their trigger. Of runs with equal content all but
   the first repeat. This settles long repeats with one entry per phrase.
2. Runs that agree around the trigger but differ further out, as at the edges of
   a repeat, are compared window by window.
3. Bytes covered by repeating windows are removed from the texts.

Entries travel as packed arrays, a row for each batch and target task. Each
batch first drops what repeats within itself, so a passage that most documents
share reaches a task once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import byte_strings, run_positions, text_bytes, text_slices
from orderstar.llm.numbering import numbered_documents
from orderstar.llm.phrases import TRIGGER_BYTES, BytePieces, first_smallest, joined_names
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

REPEAT_BYTES = 100
_SLICE_BYTES = 2 << 20
_REPEATS, _OPEN = 0, 1  # kinds of runs: all windows repeat, or each is to be compared

# runs and windows: the row they lie in, the first window's start, and how many
_RUN = np.dtype([("row", "<i8"), ("start", "<i4"), ("windows", "<u4")])
_ENTRY = np.dtype([("key", "<u4"), ("name", "<u8"), *_RUN.descr])


def _packed(part: np.ndarray, entries: np.ndarray, kind: int) -> pa.RecordBatch:
    """A row for each part with its entries."""
    order = np.argsort(part, kind="stable")
    part, entries = part[order], entries[order]
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part[:0]
    return pa.RecordBatch.from_pydict({
        "part": pa.array(part[edges].astype(np.int32)),
        "kind": pa.array(np.full(len(edges), kind, np.int32)),
        "entries": byte_strings(entries.view(np.uint8), np.append(edges, len(part))
                                * entries.itemsize).cast(pa.binary())})


_PACKED = "part int, kind int, entries binary"


def _unpacked(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(text_bytes(column)[0].tobytes(), dtype)


def _first_of_equal(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ordered by key, name and place, and which are the first of their name."""
    order = np.lexsort((entries["start"], entries["row"], entries["name"], entries["key"]))
    entries = entries[order]
    first = np.ones(len(entries), bool)
    first[1:] = (entries["key"][1:] != entries["key"][:-1]) | (
        entries["name"][1:] != entries["name"][:-1])
    return entries, first


def _runs(entries: np.ndarray) -> np.ndarray:
    out = np.empty(len(entries), _RUN)
    for field in _RUN.names:
        out[field] = entries[field]
    return out


def _row_part(rows: np.ndarray, parts: int) -> np.ndarray:
    mixed = rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    return (mixed % np.uint64(parts)).astype(np.int64)


def _phrase_runs(rows: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of windows of a batch of texts as entries, with 64-bit keys.

    ``key`` names about half a window's bytes on one side of the trigger, which
    every window of the run contains; ``name`` stands for all bytes of the run.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, _ENTRY)
    pieces = BytePieces(data)
    trigger = first_smallest(pieces.triggers, length - TRIGGER_BYTES + 1)
    change = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= length
    change[offsets[:-1][long]] += 1
    change[offsets[1:][long] - length + 1] -= 1
    inside = np.cumsum(change[:len(trigger)], dtype=np.int8) > 0
    half = (length - TRIGGER_BYTES) // 2
    before = trigger - np.arange(len(trigger)) > half  # the trigger lies in the latter half
    new = inside.copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | (before[1:] != before[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    stop = inside & np.append(new[1:] | ~inside[1:], True)
    ends = np.flatnonzero(stop) + length
    at = trigger[starts]
    late = before[starts]
    key = np.empty(len(starts), np.uint64)
    key[late] = pieces.short_names(at[late] - half - 1, half + 1 + TRIGGER_BYTES)
    key[~late] = pieces.short_names(at[~late], length - half) + np.uint64(1)
    doc = np.searchsorted(offsets, starts, "right") - 1
    entries = np.empty(len(starts), _ENTRY)
    entries["key"] = (key >> np.uint64(32)).astype(np.uint32)
    entries["name"] = joined_names(pieces.names(starts, ends), (at - starts).astype(np.uint64))
    entries["row"], entries["start"] = rows[doc], starts - offsets[doc]
    entries["windows"] = ends - length + 1 - starts
    return key, entries


def _window_entries(runs: np.ndarray, rows: np.ndarray, data: np.ndarray, offsets: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window of ``runs`` as an entry named by its bytes, with 64-bit keys."""
    order = np.argsort(rows)
    doc = order[np.searchsorted(rows[order], runs["row"])]
    counts = runs["windows"].astype(np.int64)
    starts = run_positions(counts, offsets[doc] + runs["start"])
    entries = np.empty(len(starts), _ENTRY)
    if len(starts):
        pieces = BytePieces(data)
        entries["name"] = pieces.names(starts, starts + length)
        # a second, independent name from other pieces of the window
        key = joined_names(pieces.names32[starts + length - 32], joined_names(
            pieces.names64[starts + (length - 64) // 3], pieces.names32[starts]))
    else:
        key = np.zeros(0, np.uint64)
    entries["key"] = (key >> np.uint64(32)).astype(np.uint32)
    entries["row"] = np.repeat(runs["row"], counts)
    entries["start"] = starts - np.repeat(offsets[doc], counts)
    entries["windows"] = 1
    return key, entries


def _joined_runs(runs: np.ndarray) -> np.ndarray:
    """Runs in order of place, those that touch or overlap joined into one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["start"], runs["row"]))]
    ends = runs["start"].astype(np.int64) + runs["windows"]
    base = np.cumsum(np.append(0, runs["row"][1:] != runs["row"][:-1])) << 33
    reach = np.maximum.accumulate(base + ends)
    new = np.append(True, (base + runs["start"])[1:] > reach[:-1])
    firsts = np.flatnonzero(new)
    out = runs[firsts]
    out["windows"] = (reach - base)[np.append(firsts[1:], len(runs)) - 1] - out["start"]
    return out


def _send(key: np.ndarray, entries: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What a batch sends on: the first of equal entries to the task of their key,
    the others as repeats to the task of their row."""
    part = (key & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    order = np.lexsort((entries["start"], entries["row"], entries["name"], part))
    part, entries = part[order], entries[order]
    first = np.ones(len(entries), bool)
    first[1:] = ((part[1:] != part[:-1]) | (entries["name"][1:] != entries["name"][:-1])
                 | (entries["key"][1:] != entries["key"][:-1]))
    repeats = _joined_runs(_runs(entries[~first]))
    yield _packed(part[first], entries[first], _OPEN)
    yield _packed(_row_part(repeats["row"], parts), repeats, _REPEATS)


def _compare(parts: int, whole: bool) -> Callable:
    """A task that settles entries by key. With ``whole``, names stand for runs: runs
    that share a key but not their name stay open."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = []
        for batch in batches:
            passing = np.asarray(batch.column("kind")) == _REPEATS
            yield batch.filter(pa.array(passing))
            entries.append(_unpacked(batch.column("entries").filter(pa.array(~passing)), _ENTRY))
        found = np.concatenate(entries) if entries else np.zeros(0, _ENTRY)
        keys = np.sort(found["key"])
        shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
        found, first = _first_of_equal(found[np.isin(found["key"], shared)])
        repeats = _joined_runs(_runs(found[~first]))
        yield _packed(_row_part(repeats["row"], parts), repeats, _REPEATS)
        if whole:
            found = found[first]
            same = found["key"][1:] == found["key"][:-1]
            open_ = _runs(found[np.append(False, same) | np.append(same, False)[:len(found)]])
            yield _packed(_row_part(open_["row"], parts), open_, _OPEN)

    return compare


def _runs_in(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ``runs``, sorted by row, that lie in ``rows``; the others are not looked at."""
    first = np.searchsorted(runs["row"], rows)
    return runs[run_positions(np.searchsorted(runs["row"], rows, "right") - first, first)]


def _with_runs(texts: DataFrame, runs: DataFrame, parts: int, schema: str,
               handle: Callable[..., Iterator[pa.RecordBatch]]) -> DataFrame:
    """Bring each text and the runs that lie in it to one task, in one shuffle.

    ``handle`` gets the task's runs, then the rows, bytes and offsets of a
    batch of texts.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("row"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_row_part(rows, parts).astype(np.int32)),
                 pa.array(np.ones(len(rows), np.int32)), pa.nulls(len(rows), pa.binary()),
                 *batch.columns], ["part", "after", "entries", "row", "text"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs = [np.zeros(0, _RUN)], None
        for batch in batches:
            is_text = pa.array(np.asarray(batch.column("after")) == 1)
            held.append(_unpacked(batch.column("entries").drop_null(), _RUN))
            for rows in text_slices([batch.filter(is_text)], "text", _SLICE_BYTES):
                if runs is None:  # runs come first
                    runs = np.concatenate(held)
                    runs = runs[np.argsort(runs["row"], kind="stable")]
                ids = np.asarray(rows.column("row"))
                yield from handle(_runs_in(runs, ids), ids, *text_bytes(rows.column("text")))

    placed = texts.mapInArrow(place, "part int, after int, entries binary, row long, text string")
    sent = runs.select("part", F.lit(0).alias("after"), "entries",
                       F.lit(None).cast("long").alias("row"),
                       F.lit(None).cast("string").alias("text"))
    return (placed.union(sent).repartitionById(parts, F.col("part"))
            .sortWithinPartitions("after").mapInArrow(meet, schema))


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``gone`` with every byte of the UTF-8 characters that it touches."""
    character = np.cumsum((data & 0xC0) != 0x80)
    touched = np.zeros(len(data) + 1, bool)
    touched[character[gone]] = True
    return touched[character]


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES,
                   whole_characters: bool = False) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) that lies in a string of ``length``
    bytes which also starts earlier: in a smaller doc_id, or before in the text.

    One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the remaining UTF-8 bytes joined. A removed run may
    begin or end inside a character; with ``whole_characters``, that character goes
    as a whole. Null texts count as empty; a null doc_id comes first, and rows that
    repeat a doc_id follow each other in order of their text. An empty table gives
    no rows. ``length`` is 72 to 100.
    """
    if not 72 <= length <= 100:
        raise ValueError("length must be 72 to 100")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered, by_id = numbered_documents(
        docs.select("doc_id", F.col("text").cast("string").alias("text")))
    texts = numbered.select("row", "doc.text")

    def phrase_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", _SLICE_BYTES):
            yield from _send(*_phrase_runs(np.asarray(rows.column("row")),
                                           *text_bytes(rows.column("text")), length), parts)

    def windows(runs: np.ndarray, rows: np.ndarray, data: np.ndarray, offsets: np.ndarray
                ) -> Iterator[pa.RecordBatch]:
        yield from _send(*_window_entries(runs, rows, data, offsets, length), parts)

    def cut(runs: np.ndarray, rows: np.ndarray, data: np.ndarray, offsets: np.ndarray
            ) -> Iterator[pa.RecordBatch]:
        order = np.argsort(rows)
        starts = offsets[order[np.searchsorted(rows[order], runs["row"])]] + runs["start"]
        change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(
            starts + runs["windows"] + length - 1, minlength=len(data) + 1)
        gone = np.cumsum(change[:len(data)]) > 0
        if whole_characters:
            gone = _whole_characters(gone, data)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        filled = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[filled] = gone[filled]
        removed = np.append(0, np.cumsum(gone))[offsets]
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(rows), "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(removed)),
            "n_spans": pa.array(np.diff(np.append(0, np.cumsum(begins))[offsets])),
            "kept": byte_strings(data[~gone], offsets - removed).cast(pa.binary())})

    def settled(sent: DataFrame, whole: bool) -> DataFrame:
        path = scratch_table(spark, "repeats")
        (sent.repartitionById(parts, F.col("part"))
         .mapInArrow(_compare(parts, whole), _PACKED).write.parquet(path))
        return spark.read.parquet(path)

    runs = settled(texts.mapInArrow(phrase_runs, _PACKED), whole=True)
    open_runs = runs.where(F.col("kind") == _OPEN)
    single = settled(_with_runs(texts, open_runs, parts, _PACKED, windows), whole=False)
    found = runs.where(F.col("kind") == _REPEATS).union(single)
    result = _with_runs(texts, found, parts, "row long, n_bytes long, n_removed long, "
                                             "n_spans long, kept binary", cut)
    if by_id:
        result = result.withColumn("doc_id", F.col("row"))
    else:
        ids = numbered.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"))
        result = result.join(ids, "row")
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes seen earlier are removed."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
