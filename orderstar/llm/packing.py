"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a signed, normalised vector, which a
fixed random projection maps to a few dimensions. A Hilbert curve through that
space gives every document a key, so that documents with near keys have similar
wording. Sorting by the key and cutting the joined ids at the sequence length
packs neighbours together without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import text_slices
from orderstar.llm.subwords import tokenizer_file
from orderstar.llm.token_files import column_ids, id_column, token_ids
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

SEQUENCE_TOKENS = 2048
_FEATURES, _AXES, _AXIS_BITS = 256, 3, 12
_SPREAD = 1.5  # how far projected unit vectors are pulled apart over the grid
_SEQUENCE_BITS = 33


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of grid cells (rows of coordinates below 2**bits).

    Works from the highest bit of the coordinates down. At each level the axes
    are reflected or swapped so that neighbouring cells of the curve touch.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(axes):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> b & 1)
    return key


def curve_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document, from its ids. Equal ids have equal keys."""
    rng = np.random.default_rng(20)
    projection = rng.standard_normal((_FEATURES, _AXES))
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    feature = (mixed >> np.uint64(56)).astype(np.int64)
    sign = np.where(mixed >> np.uint64(40) & np.uint64(1), 1.0, -1.0)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    vectors = np.bincount(doc * _FEATURES + feature, sign, (len(starts) - 1) * _FEATURES)
    vectors = vectors.reshape(-1, _FEATURES)
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    near = (np.tanh(vectors @ projection / norms / _SPREAD) + 1) / 2
    return hilbert_keys(np.minimum(near * (1 << _AXIS_BITS), (1 << _AXIS_BITS) - 1), _AXIS_BITS)


class _Packer:
    """Cuts a stream of documents into sequences; holds less than one sequence back."""

    def __init__(self, length: int, first_sequence: int):
        self.length = length
        self.sequence = first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs = pa.array([], pa.int64())
        self.starts = np.zeros(0, np.int64)  # may be negative: where a held document began
        self.sizes = np.zeros(0, np.int64)

    def add(self, docs: pa.Array, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        self.starts = np.append(self.starts, starts[:-1] + len(self.ids))
        self.sizes = np.append(self.sizes, np.diff(starts))
        self.docs = pa.concat_arrays([self.docs, docs])
        self.ids = np.append(self.ids, ids)
        return self._cut(np.arange(0, len(self.ids) + 1, self.length))

    def finish(self) -> pa.RecordBatch:
        """The rest as sequences whose lengths are powers of two, which need no padding."""
        rest = len(self.ids)
        powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        return self._cut(np.append(0, np.cumsum(powers, dtype=np.int64)))

    def _cut(self, edges: np.ndarray) -> pa.RecordBatch:
        end = edges[-1]
        starts = np.union1d(edges, self.starts[(self.starts > 0) & (self.starts < end)])
        at, lengths = starts[:-1].astype(np.int64), np.diff(starts)
        doc = np.searchsorted(self.starts, at, "right") - 1
        sequence = np.searchsorted(edges, at, "right") - 1
        pieces = pa.RecordBatch.from_pydict({
            "doc_id": self.docs.take(pa.array(doc)),
            "start": pa.array(at - self.starts[doc], pa.int64()),
            "length": pa.array(lengths, pa.int64()),
            "doc_tokens": pa.array(self.sizes[doc], pa.int64()),
            "sequence_id": pa.array(self.sequence + sequence, pa.int64()),
            "offset": pa.array(at - edges[sequence], pa.int64()),
            "ids": id_column(self.ids[:end], starts.astype(np.int64)),
        })
        kept = self.starts + self.sizes > end
        self.docs = self.docs.filter(pa.array(kept))
        self.starts, self.sizes = self.starts[kept] - end, self.sizes[kept]
        self.ids = self.ids[end:]
        self.sequence += len(edges) - 1
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences of ``length`` ids.

    One row per piece of a document: doc_id, start (the document's ids before
    the piece), length, doc_tokens (ids of the document, with ``end_id``),
    sequence_id, offset in the sequence, and the piece's ids as little-endian
    unsigned 32-bit integers. A null or empty text is its ``end_id`` alone.
    Equal texts lie side by side; a repeated doc_id is packed once per row.
    Every task fills its sequences and splits its last, shorter one into
    powers of two. An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_table(spark, "curve-keys")
    token_ids(docs, tokenizer, end_id, curve_keys).write.option(
        "compression", "zstd").parquet(path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << _SEQUENCE_BITS)
        for rows in text_slices(batches, "ids"):
            yield packer.add(rows.column("doc_id"), *column_ids(rows.column("ids")))
        yield packer.finish()

    # the id breaks ties, so a large group of copies can span several ranges
    return (spark.read.parquet(path).select("key", "doc_id", "ids")
            .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, "
                              "sequence_id long, offset long, ids binary"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with each piece's CRC-32."""
    return packed_pieces(read_table(spark, source_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in sequences of 2048 ids, their ids replaced by a CRC-32."""
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
