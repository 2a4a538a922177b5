"""Token counts of whole texts by greedy longest match, in linear time.

The vocabulary becomes a trie whose nodes have failure links: where the longest
match that a node stands for has been taken, the link names the node for what is
left over. Each link knows how many pieces are taken on the way. With the links
folded into one transition table, every byte of a word costs one step, and a
word's length in pieces is the sum of the counts, without building any piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import text_bytes, text_slices
from orderstar.llm.subwords import byte_level_vocabulary, tokenizer_file
from orderstar.sources.readers import read_table


class LongestMatchCounter:
    """Counts the pieces of words; every single byte must be a piece."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = {p for p in pieces if p}
        if any(bytes([b]) not in pieces for b in range(256)):
            raise ValueError("the vocabulary lacks some single bytes")
        children: dict[bytes, list[int]] = {b"": []}
        for piece in pieces:
            while piece not in children:
                children[piece] = []
                piece = piece[:-1]
        for node in [n for n in children if n]:
            children[node[:-1]].append(node[-1])
        # nodes without children end their match at once, so they need no state
        inner = sorted((n for n, below in children.items() if below), key=len)
        state = {node: i for i, node in enumerate(inner)}
        self.next = np.zeros((len(inner), 256), np.int32)
        self.taken = np.zeros((len(inner), 256), np.uint8)
        self.at_end = np.zeros(len(inner), np.int64)
        link, pops = {b"": 0}, {b"": 0}
        for i, node in enumerate(inner):
            if node:
                self.next[i] = self.next[link[node]]
                self.taken[i] = self.taken[link[node]] + pops[node]
                self.at_end[i] = self.at_end[link[node]] + pops[node]
            below = []
            for byte in children[node]:
                child = node + bytes([byte])
                if child in pieces:
                    link[child], pops[child] = 0, 1
                else:
                    link[child] = int(self.next[link[node], byte])
                    pops[child] = pops[node] + int(self.taken[link[node], byte])
                below.append((byte, child))
            for byte, child in below:
                self.next[i, byte] = state.get(child, link[child])
                self.taken[i, byte] = 0 if child in state else pops[child]

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:start + length]`` with a blank before it."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state = np.full(len(starts), self.next[0, ord(" ")], np.int32)
        total = np.full(len(starts), self.taken[0, ord(" ")], np.int64)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -step, "left"))  # words longer than step
            byte = data[starts[:n] + step]
            total[:n] += self.taken[state[:n], byte]
            state[:n] = self.next[state[:n], byte]
        counts = np.empty(len(starts), np.int64)
        counts[order] = total + self.at_end[state]
        return counts


@lru_cache(maxsize=2)
def _counter(path: str) -> LongestMatchCounter:
    with open(path, encoding="utf-8") as file:
        return LongestMatchCounter(byte_level_vocabulary(json.load(file)["model"]["vocab"]))


_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_words and n_tokens of each whole text of ``docs`` (doc_id, text).

    Words are runs of bytes other than ASCII white space. Each is split, with
    a blank before it, into the longest vocabulary pieces from left to right.
    ``tokenizer`` is a byte-level tokenizer file on every executor. A null,
    empty or blank text has no words; repeated rows keep a row each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for rows in text_slices(batches, "text"):
            data, offsets = text_bytes(rows.column("text"))
            edge = np.ones(len(data) + 1, bool)  # white space, or the start of a text
            edge[1:] = _SPACE[data]
            word = ~edge[1:]
            first = word & edge[:-1]
            begins = offsets[:-1][offsets[:-1] < offsets[1:]]
            first[begins] = word[begins]
            last = word & np.append(~word[1:], True)
            ends_text = offsets[1:][offsets[:-1] < offsets[1:]] - 1
            last[ends_text] = word[ends_text]
            starts = np.flatnonzero(first)
            pieces = np.append(0, np.cumsum(
                counter.count(data, starts, np.flatnonzero(last) + 1 - starts)))
            words = np.searchsorted(starts, offsets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words)),
                "n_tokens": pa.array(np.diff(pieces[words]))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n_words long, n_tokens long"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest-match token counts of all documents."""
    return count_tokens(read_table(spark, source_dir, "documents"),
                        tokenizer_file("byte_bpe_50k.json"))
