"""The best documents for each of many searches, scored together in one pass.

Searches share terms. Terms that occur in exactly the same searches form a set, whose
part of a document's score is added up once. The sets of every search, the most shared
first, form a tree of common beginnings: each node adds one set to its parent's
partial score, and every search below it starts from there. So work that several
searches have in common is done once for each document.

Documents are reduced to their counts of searched terms first. Each task then keeps
its best few documents for every search, and only those are shuffled.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import text_slices
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

BEST = 10
BLOCK_BYTES = 1 << 20  # text of the searches that are evaluated together
_PIECE_BYTES = 1 << 20
_HELD_SCORES = 1 << 22

_TERM_BYTES = (string.digits + string.ascii_letters).encode()
_TO_TERMS = bytes(b if b >= 128 or b in _TERM_BYTES else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size: runs of letters and
    digits, where anything beyond ASCII is a letter and only A-Z are lowered."""
    data = (text or "").encode().translate(_TO_TERMS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass
class SharedSearches:
    """What searches have in common: the tree that scores are combined along.

    Node i adds the score of term set ``sets[i]`` to that of node ``parents[i]``, which
    comes before it (-1: none). Search k ends at node ``ends[k]``, -1 without terms.
    """
    vocabulary: dict[bytes, int]
    set_of_term: np.ndarray
    sets: list[int]
    parents: list[int]
    ends: list[int]


def shared_searches(searches: list[set[bytes]]) -> SharedSearches:
    """Find the term sets and common beginnings of ``searches``."""
    users = defaultdict(list)
    for k, terms in enumerate(searches):
        for term in terms:
            users[term].append(k)
    vocabulary = {term: i for i, term in enumerate(sorted(users))}
    numbers: dict[tuple[int, ...], int] = {}
    set_of_term = np.array([numbers.setdefault(tuple(users[t]), len(numbers)) for t in vocabulary],
                           np.int64)
    of_search = defaultdict(list)
    for using, number in sorted(numbers.items(), key=lambda s: (-len(s[0]), s[1])):
        for k in using:
            of_search[k].append(number)
    nodes: dict[tuple[int, int], int] = {}
    ends = []
    for k in range(len(searches)):
        at = -1
        for number in of_search[k]:
            at = nodes.setdefault((at, number), len(nodes))
        ends.append(at)
    return SharedSearches(vocabulary, set_of_term, [s for _, s in nodes], [p for p, _ in nodes],
                          ends)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all terms of the text), and the numbers and counts of those in
    ``vocabulary``, for each of ``docs`` (doc_id, text) with a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            totals, found = [], []
            for text in rows.column("text"):
                total, counts = 0, Counter()
                for terms in terms_of(text.as_py()):
                    total += len(terms)
                    counts.update(map(vocabulary.get, terms))
                counts.pop(None, None)
                totals.append(total)
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(totals, pa.int64()),
                 pa.array([list(c.keys()) for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")
            .where("n_terms > 0"))


def search_scores(searches: SharedSearches, weights: np.ndarray, lengths: np.ndarray,
                  rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scores of each search (rows) for each document (columns).

    ``lengths`` holds a length measure for every document; ``rows``, ``terms`` and
    ``counts`` say how often a document has a term.
    """
    parts = weights[terms] * ((10 ** 9 * counts) // (1000 * counts + 8 * lengths[rows]))
    of_sets = np.zeros((int(searches.set_of_term.max(initial=-1)) + 1, len(lengths)), np.int64)
    np.add.at(of_sets, (searches.set_of_term[terms], rows), parts)
    scores = np.zeros((len(searches.sets) + 1, len(lengths)), np.int64)  # the last stays zero
    for node, (number, parent) in enumerate(zip(searches.sets, searches.parents)):
        np.add(scores[parent], of_sets[number], out=scores[node])
    return scores[searches.ends]


def _best_in_task(searches: SharedSearches, weights: np.ndarray, n_docs: int, n_terms: int,
                  best: int):
    """Score documents in batches and keep the ``best`` of a task for each search."""
    step = max(16, _HELD_SCORES // (len(searches.sets) + len(searches.ends) + 1))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # columns: search, score, whether the id is missing, id
        held = np.zeros((4, 0), np.int64)
        least = np.ones(len(searches.ends), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                docs = batch.slice(start, step)
                # in Python's integers, which have no upper limit
                lengths = np.array([10 + 90 * n * n_docs // n_terms
                                    for n in docs.column("n_terms").to_pylist()], np.int64)
                terms = docs.column("terms")
                rows = np.repeat(np.arange(len(docs)), np.asarray(terms.value_lengths()))
                scores = search_scores(searches, weights, lengths, rows,
                                       np.asarray(terms.flatten()),
                                       np.asarray(docs.column("counts").flatten()))
                search, doc = np.nonzero(scores >= least[:, None])
                ids = docs.column("doc_id")
                new = np.stack([search, scores[search, doc],
                                np.asarray(ids.is_null()).astype(np.int64)[doc],
                                np.asarray(ids.fill_null(0))[doc]])
                held = np.concatenate([held, new], axis=1)
                held = held[:, np.lexsort((held[3], held[2], -held[1], held[0]))]
                firsts = np.searchsorted(held[0], held[0])
                place = np.arange(held.shape[1]) - firsts
                full = place == best - 1
                least[held[0, full]] = held[1, full]
                held = held[:, place < best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(held[0]), pa.array(held[3], mask=held[2].astype(bool)), pa.array(held[1])],
            ["search", "doc_id", "score"])

    return keep


def _search_block(docs: DataFrame, searches: list[set[bytes]], best: int) -> DataFrame:
    """search (the place in ``searches``), doc_id and score of each search's best documents."""
    spark, shared = docs.sparkSession, shared_searches(searches)
    path = scratch_table(spark, "term-counts")
    term_counts(docs, shared.vocabulary).write.parquet(path)
    counts = spark.read.parquet(path)
    n_docs, n_terms = counts.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = np.zeros(len(shared.vocabulary), np.int64)
    # at most one row for each term of these searches
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
                        for n in holders.tolist()], np.int64)
    return counts.mapInArrow(_best_in_task(shared, weights, n_docs, n_terms, best),
                             "search long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    One row per item and document: item_id, rank (from 1), doc_id and score, by
    falling score and then rising doc_id, missing ids last. Scores weigh how often a
    document has the item's terms against its length and against how many documents
    have them; only those above 0 count. An item's terms count once, and rows with
    the same item_id are one item. Null texts have no terms. Items without a match,
    an empty table of documents or of items give no rows.

    Items are evaluated in blocks of about ``block_bytes`` of text; each block reads
    the documents once.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = None
    for block in range(blocks):
        terms = defaultdict(set)
        for item_id, text in items.where(
                F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            for piece in terms_of(text):
                terms[item_id].update(piece)
        scored = _search_block(docs, list(terms.values()), best)
        names = spark.createDataFrame(
            [(k, item_id) for k, item_id in enumerate(terms)],
            f"search long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = scored.join(names, "search").select("search", "item_id", "doc_id", "score",
                                                   F.lit(block).alias("block"))
        found = part if found is None else found.union(part)
    order = Window.partitionBy("block", "search").orderBy(
        F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, source_dir, "documents"),
                         read_table(spark, source_dir, "benchmark"))
