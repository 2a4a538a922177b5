"""Arrow helpers for operators that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in pieces of about ``limit`` bytes of text.

    A batch has a fixed number of rows, so its size follows the texts. Pieces
    bound the memory of a task; one longer text is a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts
    (one more entry than texts). A null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def byte_strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The pieces ``data[starts[i]:starts[i + 1]]`` as a binary array, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)),
         pa.py_buffer(np.ascontiguousarray(data))])


def run_positions(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], ..., starts[i] + lengths[i] - 1`` for every i, joined."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
