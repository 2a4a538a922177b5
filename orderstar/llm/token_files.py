"""Token-id files: documents as compact, independently decodable id streams.

Files hold the documents in ascending id order, one row each, in ranges. A row
has the canonical Huffman code of its ids and the bit offset of every 1024th
id, so any block can be decoded alone. The code comes from the counts of all
ids in the corpus, with codes of at most 16 bits; a small codebook table beside
the files has the code length of each id, which defines the code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import byte_strings, text_bytes, text_slices
from orderstar.llm.huffman import BLOCK_IDS, Codebook, code_lengths
from orderstar.llm.ranges import range_bounds
from orderstar.llm.subwords import subword_encoder, tokenizer_file
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

_FILE_FIELDS = "n_tokens long, block_bits array<long>, code binary"


def append_id(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with ``end_id`` after each list, and the new starts of the lists."""
    return (np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts)))


def _list_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int64()))


def token_ids(docs: DataFrame, tokenizer: str, end_id: int,
              key: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """doc_id, n_tokens and the ids of each whole text with ``end_id`` appended,
    as little-endian unsigned 32-bit integers. A null text has only ``end_id``.

    ``key`` adds a long column ``key``, computed for a batch of documents from
    all their ids and where each document's ids start.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer)
        for rows in text_slices(batches, "text"):
            ids, starts = append_id(*encoder.encode(rows.column("text")), end_id)
            found = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(starts)),
                     "ids": id_column(ids, starts)}
            if key:
                found["key"] = pa.array(key(ids, starts), pa.int64())
            yield pa.RecordBatch.from_pydict(found)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, n_tokens long, ids binary"
                                + ", key long" * bool(key)))


def id_column(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Lists of ids as binary values of little-endian unsigned 32-bit integers."""
    return byte_strings(ids.astype("<u4").view(np.uint8), starts * 4).cast(pa.binary())


def column_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of such a column in one array, and where each list starts."""
    data, starts = text_bytes(column)
    return np.frombuffer(data.tobytes(), "<u4"), starts // 4


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents. Tasks count first, so the
    result has one entry per id of the vocabulary, whatever the corpus size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for rows in text_slices(batches, "ids"):
            found = np.bincount(column_ids(rows.column("ids"))[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = (tokens.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) into new token files in ``folder``.

    Documents lie in ascending doc_id order, a null id first. Rows that repeat
    a doc_id are kept, side by side. An empty table gives empty files.
    """
    spark = docs.sparkSession
    path = scratch_table(spark, "token-ids")
    token_ids(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    lengths = code_lengths(id_counts(tokens))
    bounds = np.array(range_bounds(tokens, "doc_id"), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for rows in text_slices(batches, "ids"):
            ids, starts = column_ids(rows.column("ids"))
            packed, byte_starts, block_bits, block_starts = book.encode(ids, starts)
            keys = np.asarray(rows.column("doc_id").fill_null(np.iinfo(np.int64).min))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(bounds, keys, "right").astype(np.int32)),
                 rows.column("doc_id"), pa.array(np.diff(starts)),
                 _list_column(block_bits, block_starts),
                 byte_strings(packed, byte_starts).cast(pa.binary())],
                ["part", "doc_id", "n_tokens", "block_bits", "code"])

    def add_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for rows in batches:
            ends = before + np.cumsum(np.asarray(rows.column("n_tokens")))
            start = pa.array(ends - np.asarray(rows.column("n_tokens")), pa.int64())
            before = int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, start], [*rows.schema.names, "start_in_part"])

    coded = tokens.mapInArrow(encode, f"part int, doc_id long, {_FILE_FIELDS}")
    (coded.repartitionById(len(bounds) + 1, F.col("part"))
     .sortWithinPartitions("doc_id")
     .mapInArrow(add_start, f"part int, doc_id long, {_FILE_FIELDS}, start_in_part long")
     .write.option("compression", "none").parquet(f"{folder}/documents"))
    (spark.createDataFrame([(bytearray(lengths.tobytes()),)], "code_lengths binary")
     .write.parquet(f"{folder}/codebook"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (the ids of all documents before
    it), n_tokens, and its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(f"{folder}/documents")
    lengths = np.frombuffer(
        spark.read.parquet(f"{folder}/codebook").first()["code_lengths"], np.uint8)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for rows in text_slices(batches, "code"):
            packed, byte_starts = text_bytes(rows.column("code"))
            blocks = rows.column("block_bits")
            counts = np.asarray(rows.column("n_tokens"))
            n_blocks = (counts + BLOCK_IDS - 1) // BLOCK_IDS
            ids = book.decode(packed, byte_starts, np.asarray(blocks.flatten()),
                              np.append(0, np.cumsum(n_blocks)), counts)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("part", "doc_id", "start_in_part", "n_tokens")),
                 id_column(ids, np.append(0, np.cumsum(counts)))],
                ["part", "doc_id", "start_in_part", "n_tokens", "ids"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row per range
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (files.mapInArrow(decode, "part int, doc_id long, start_in_part long, "
                                     "n_tokens long, ids binary")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
                    "n_tokens", "ids"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, id 0 ending each, and report per
    document what the files give back: start, n_tokens and the CRC-32 of its ids."""
    folder = scratch_table(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), folder,
                      tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
