"""Byte-level subword ids of whole texts, computed once per distinct word.

A byte-level BPE tokenizer splits a text into short pieces and never merges
across them. Texts are cut only where such a split always lies, each distinct
piece is encoded once by the tokenizers library, and the ids are gathered back.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderstar.llm.arrow_text import run_positions, text_bytes

KEPT_WORDS = 1_000_000

_OTHER_SPACE, _BLANK, _LETTER, _MARK, _MAYBE_SPACE = 1, 2, 3, 4, 5


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[list(b"\t\n\x0b\x0c\r")] = _OTHER_SPACE
    kinds[ord(" ")] = _BLANK
    kinds[[c for c in range(128) if chr(c).isalpha()]] = _LETTER
    # the apostrophe is left out: it may start a contraction such as 's
    kinds[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = _MARK
    # first bytes of the characters that include white space beyond ASCII
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
    return kinds


_KINDS = _byte_kinds()


def printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_PRINTABLE = printable_bytes()


def _cut_points(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Starts of pieces: before a space that precedes a word, after such a space
    if it isn't a blank, between a letter and a mark, and at each text's start.
    Texts marked in ``whole`` are one piece each."""
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _KINDS[data]
    following = np.append(kind[1:], np.uint8(_BLANK))
    following[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = _BLANK  # a text's end is no word
    space = (kind == _OTHER_SPACE) | (kind == _BLANK)
    last_space = space & ((following == _LETTER) | (following == _MARK) | (following == 0))
    cut = last_space.copy()
    cut[1:] |= (last_space & (kind == _OTHER_SPACE))[:-1]
    cut[1:] |= (kind[:-1] == _LETTER) & (kind[1:] == _MARK)
    for i in np.flatnonzero(whole):
        cut[offsets[i]:offsets[i + 1]] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class SubwordEncoder:
    """Encodes batches of texts as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``path`` names the tokenizer's JSON file on every executor. Up to about
    ``KEPT_WORDS`` words are remembered between batches. Subclasses may encode
    the distinct words in their own way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids start (one more entry
        than texts). A null is an empty text and has no ids."""
        data, offsets = text_bytes(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= np.asarray(pc.fill_null(pc.match_substring(texts, token), False))
        cuts = _cut_points(data, offsets, whole)
        if not len(cuts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts),
            [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        slots = self._slots(coded.dictionary)[np.asarray(coded.indices)]
        starts = self.starts[slots]
        lengths = self.starts[slots + 1] - starts
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[run_positions(lengths, starts)]
        return ids, ends[np.searchsorted(cuts, offsets)]

    def _slots(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the remembered ones."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        new = np.asarray(pc.is_null(known))
        slots = np.asarray(pc.fill_null(known, 0)).astype(np.int64)
        if new.any():
            added = words.filter(pa.array(new))
            slots[new] = len(self.words) + np.arange(len(added))
            lists = self._encode_words([w.decode() for w in added.to_pylist()])
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(lengths.sum()))
            self.words = pa.concat_arrays([self.words, added])
            self.ids = np.append(self.ids, flat)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
        return slots

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Plain words of Latin letters go straight to the library's merge model;
        all others pass through its whole chain."""
        out: list[list[int] | None] = []
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            letters = word[1:] if word[0] == " " else word
            if letters.isalpha() and (word.isascii() or max(letters) < "ɐ"):
                shown = word.encode().decode("latin-1").translate(_PRINTABLE)
                out.append([t.id for t in tokenize(shown)])
            else:
                rest.append(word)
                out.append(None)
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(encoded).ids if ids is None else ids for ids in out]


@lru_cache(maxsize=2)
def subword_encoder(path: str) -> SubwordEncoder:
    """One encoder per Python worker, so later tasks find earlier words."""
    return SubwordEncoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_vocabulary(vocabulary: dict[str, int]) -> list[bytes]:
    """The byte strings that a byte-level vocabulary's printable pieces stand for."""
    byte_of = {c: b for b, c in _PRINTABLE.items()}
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary
            if all(c in byte_of for c in piece)]
