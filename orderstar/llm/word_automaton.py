"""BPE encoding by an automaton compiled from the merges, and decoding.

The automaton reads tokens; its state is the last token read. It starts with an
arc for every single symbol from every state. Merges are then compiled in order,
each as a gadget: an arc for the merged token is added, and its second part may
no longer follow its first. States made later inherit a block through their last
part, and arcs through their first part, for as long as that part was still
exposed when the merge came up. So each block is stored once, with its rank, and
not for all pairs of tokens that inherit it. What is left accepts exactly one
path for each word, its BPE encoding.

Words are read symbol by symbol, all distinct words of a batch at once. A trie
with failure links names the tokens that end at each symbol. The longest of them
that may follow the state where it begins is the last arc of the path so far.
Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.arrow_text import byte_strings, run_positions, text_slices
from orderstar.llm.subwords import SubwordEncoder, printable_bytes, tokenizer_file
from orderstar.llm.token_files import id_column
from orderstar.sources.readers import read_table

_END = 256  # added to the last byte of a word
_NEVER = np.int32(2**31 - 1)
_SLICE_BYTES = 4 << 20
_DECODED_AT_ONCE = 1 << 20


class MergeAutomaton:
    """Encodes words by a vocabulary (token: id) and merges whose last symbols end
    in ``end_mark``."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 end_mark: str = "</w>"):
        size = max(vocabulary.values()) + 1
        byte_of = {c: b for b, c in printable_bytes().items()}
        self.first = np.full(size, -1, np.int32)   # the part at a token's start, and at its end
        self.last = np.full(size, -1, np.int32)
        self.rank = np.full(size, -1, np.int32)    # the merge that makes the token
        ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            a, b, made = vocabulary[left], vocabulary[right], vocabulary[left + right]
            ranks.setdefault((a, b), rank)
            if self.rank[made] < 0:
                self.first[made], self.last[made], self.rank[made] = a, b, rank
        self._store_blocks(ranks)

        spelled = {}
        for token, number in vocabulary.items():
            ends = token.endswith(end_mark)
            text = token[:-len(end_mark)] if ends else token
            if text and all(c in byte_of for c in text):
                symbols = [byte_of[c] for c in text]
                symbols[-1] += _END * ends
                if len(symbols) == 1 or self.rank[number] >= 0:
                    spelled[tuple(symbols)] = number
        self._build_trie(spelled)

    def _store_blocks(self, ranks: dict[tuple[int, int], int]) -> None:
        """Blocks (first part, second part: rank) as a table of short rows by hash."""
        pairs = np.array(list(ranks), np.int64).reshape(-1, 2)
        slot = self._slot(pairs[:, 0], pairs[:, 1])
        order = np.argsort(slot, kind="stable")
        begin = np.searchsorted(slot[order], slot[order], "left")
        column = np.arange(len(order)) - begin
        shape = (1 << 18, int(column.max()) + 1 if len(order) else 1)
        self.blocked = np.full(shape, -1, np.int64)
        self.blocked_rank = np.full(shape, _NEVER, np.int32)
        self.blocked[slot[order], column] = (pairs[order, 0] << 32) | pairs[order, 1]
        self.blocked_rank[slot[order], column] = np.array(list(ranks.values()), np.int32)[order]

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
        return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)

    def _block_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slot, pair = self._slot(a, b), a.astype(np.int64) << 32 | b
        found = np.full(len(a), _NEVER)
        for column in range(self.blocked.shape[1]):
            same = self.blocked[slot, column] == pair
            found[same] = self.blocked_rank[slot[same], column]
        return found

    def may_follow(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token has an arc from each state.

        A merge blocks the pair if both its parts were exposed when it came up:
        the state's part not yet merged, and the token's part merged no earlier
        than by this same merge, since merges go from left to right.
        """
        allowed = np.ones(len(state), bool)
        pair, end, until = np.arange(len(state)), state, np.full(len(state), _NEVER)
        while len(pair):
            inner, begin, since = np.arange(len(pair)), token[pair], np.full(len(pair), _NEVER)
            while len(inner):
                rank = self._block_rank(end[inner], begin)
                blocked = (rank < until[inner]) & (rank <= since) & (rank < _NEVER)
                allowed[pair[inner[blocked]]] = False
                on = ~blocked & (self.first[begin] >= 0)
                inner, begin, since = inner[on], self.first[begin[on]], self.rank[begin[on]]
            on = allowed[pair] & (self.last[end] >= 0)
            pair, end, until = pair[on], self.last[end[on]], self.rank[end[on]]
        return allowed

    def _build_trie(self, spelled: dict[tuple[int, ...], int]) -> None:
        nodes: dict[tuple[int, ...], int] = {(): 0}
        for symbols in spelled:
            for end in range(1, len(symbols) + 1):
                nodes.setdefault(symbols[:end], len(nodes))
        order = sorted(nodes, key=len)
        number = {node: i for i, node in enumerate(order)}
        # only nodes with children need a row; others go on from their failure link
        inner = {node[:-1] for node in order if node}
        row = {node: i for i, node in enumerate(n for n in order if n in inner)}
        self.step = np.zeros((len(row), 2 * _END), np.int32)   # the next node
        self.row = np.zeros(len(order), np.int32)              # the row to go on from
        self.ending = np.full(len(order), -1, np.int32)        # the longest token ending here
        self.shorter = np.full(len(self.rank), -1, np.int32)   # the next one ending there
        self.length = np.zeros(len(self.rank), np.int32)
        below: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
        for node in order[1:]:
            below.setdefault(node[:-1], []).append(node)
        link = np.zeros(len(order), np.int32)
        for node in order:
            at = number[node]
            token = spelled.get(node, -1)
            self.ending[at] = token if token >= 0 else self.ending[link[at]] if node else -1
            if token >= 0:
                self.shorter[token] = self.ending[link[at]] if len(node) > 1 else -1
                self.length[token] = len(node)
            if node not in row:
                self.row[at] = self.row[link[at]]
                continue
            self.row[at] = row[node]
            steps = self.step[row[node]]
            if node:
                steps[:] = self.step[self.row[link[at]]]
            for child in below[node]:
                link[number[child]] = steps[child[-1]] if node else 0
                steps[child[-1]] = number[child]

    def encode(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``symbols[starts[i]:starts[i + 1]]``, joined, and where each
        word's ids begin. The last symbol of each word is its byte + 256."""
        sizes = np.diff(starts)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = starts[:-1][order], sizes[order]
        row = np.zeros(len(sizes), np.int32)
        arc = np.zeros(len(symbols), np.int32)  # the last token of the path up to each symbol
        for at in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -at, "left"))
            node = self.step[row[:n], symbols[begin[:n] + at]]
            row[:n] = self.row[node]
            token, open_ = self.ending[node], np.arange(n)
            chosen = token.copy()
            while len(open_):
                from_ = at - self.length[token]
                inside = from_ >= 0
                good = ~inside
                good[inside] = self.may_follow(
                    arc[begin[open_[inside]] + from_[inside]], token[inside])
                chosen[open_[good]] = token[good]
                open_, token = open_[~good], self.shorter[token[~good]]
            arc[begin[:n] + at] = chosen
        # walk each path back from the end of its word
        left, word = starts[1:] - 1, np.arange(len(starts) - 1)
        left, word = left[np.diff(starts) > 0], word[np.diff(starts) > 0]
        found = []
        while len(word):
            found.append((word, left, arc[left]))
            left = left - self.length[arc[left]]
            on = left >= starts[word]
            left, word = left[on], word[on]
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        words, places, ids = (np.concatenate(x) for x in zip(*found))
        return (ids[np.argsort(places)],
                np.append(0, np.cumsum(np.bincount(words, minlength=len(starts) - 1))))


_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder(SubwordEncoder):
    """Encodes texts by a lower-casing tokenizer file whose tokens mark word ends."""

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.byte_of = {c: b for b, c in printable_bytes().items()}
        labels = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            labels[number] = token.encode() + b" "
        self.labels = np.frombuffer(b"".join(labels), np.uint8)
        self.label_sizes = np.fromiter(map(len, labels), np.int64, len(labels))
        self.label_starts = np.cumsum(self.label_sizes) - self.label_sizes

    def _words(self, piece: str) -> list[bytes]:
        """The words of a piece of text, in lower case."""
        if max(piece) < "İ":  # these letters are in composed form and have simple cases
            lower = piece.lower()
            bare = lower.strip(" ")
            words = [bare] if bare.isalpha() else _SPLIT.findall(lower)
            return [w.encode() for w in words]
        normal = self.tokenizer.normalizer.normalize_str(piece)
        return [bytes(self.byte_of[c] for c in word)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        parts: list[bytes] = []
        special: dict[int, int] = {}
        counts = []
        for piece in words:
            before = len(parts)
            if "<" in piece and self.split_special.search(piece):
                for text in self.split_special.split(piece):
                    if text in self.special:
                        special[len(parts)] = self.special[text]
                        parts.append(b"")
                    elif text:
                        parts += self._words(text)
            else:
                parts += self._words(piece)
            counts.append(len(parts) - before)
        starts = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))))
        symbols = np.frombuffer(b"".join(parts), np.uint8).astype(np.int32)
        symbols[starts[1:][np.diff(starts) > 0] - 1] += _END
        ids, begins = self.automaton.encode(symbols, starts)
        ids, edges = ids.tolist(), begins[np.append(0, np.cumsum(counts, dtype=np.int64))].tolist()
        out = [ids[a:b] for a, b in zip(edges, edges[1:])]
        if special:
            owner = np.repeat(np.arange(len(words)), counts)
            for piece in sorted({int(owner[p]) for p in special}):
                out[piece] = []
                for part in np.flatnonzero(owner == piece).tolist():
                    out[piece] += [special[part]] if part in special else ids[
                        begins[part]:begins[part + 1]]
        return out

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The labels of each list of ids, joined by blanks."""
        sizes = self.label_sizes[ids]
        text = [np.zeros(0, np.uint8)]
        for at in range(0, len(ids), _DECODED_AT_ONCE):
            here = slice(at, at + _DECODED_AT_ONCE)
            text.append(self.labels[run_positions(sizes[here], self.label_starts[ids[here]])])
        joined, ends = np.concatenate(text), np.append(0, np.cumsum(sizes))[starts]
        final = ends[1:][np.diff(ends) > 0] - 1  # no blank after the last label
        kept = np.ones(len(joined), bool)
        kept[final] = False
        return byte_strings(joined[kept], ends - np.append(
            0, np.cumsum(np.diff(ends) > 0))).cast(pa.binary()).cast(pa.string())


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text), and decode them again.

    Returns doc_id, n_tokens, ids (as little-endian unsigned 32-bit integers) and
    decoded. Special tokens are added nowhere, but found where a text spells
    them. Null and empty texts have no ids; repeated rows keep a row each.
    ``tokenizer`` is a tokenizer file on every executor.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for rows in text_slices(batches, "text", _SLICE_BYTES):
            ids, starts = encoder.encode(rows.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(starts)),
                "ids": id_column(ids, starts), "decoded": encoder.decode(ids, starts)})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(convert, "doc_id long, n_tokens long, ids binary, decoded string"))


def document_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all documents' word-level BPE ids and of the texts these decode to."""
    found = encode_and_decode(read_table(spark, source_dir, "documents"),
                              tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
