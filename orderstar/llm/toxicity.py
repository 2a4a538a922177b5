"""Toxicity scores of whole texts by a recurrent network over overlapping windows.

The network reads each word as a vector of the word itself beside the mean vector
of its runs of three characters, so that it also knows words by their spelling.
These vectors are learned with the network. It reads windows of words in both
directions; a text's score is that of its most toxic window. It is trained on the
driver from a bounded sample of labelled texts, and applied to every window of
every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.llm.arrow_text import run_positions, text_bytes, text_slices
from orderstar.llm.recurrent import Adam, AttentiveRecurrentNetwork
from orderstar.sources.readers import read_table

TRAINING_ROWS = 4000
TRAINING_CHARACTERS = 20_000  # longer texts are not learned from
WINDOW_WORDS, STEP_WORDS = 32, 16
_WORD_BITS, _CHARACTER_BITS = 20, 18
_VECTOR = 8
_KNOWN_FROM = 10  # texts that hold a word or run of characters with a vector of its own
_FORGOTTEN = 0.3  # share of words read by their spelling alone while learning
_ROUNDS, _UPDATES, _BATCH = 3, 100, 128
_TEXTS_AT_ONCE = 500
_WINDOWS_AT_ONCE = 4096
_SLICE_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_PLACES = np.random.default_rng(3).integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


class _Words:
    """The words of a batch of texts, as places in tables of words and characters."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        letter = np.append(_LETTER[data], False)
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[begins] = letter[begins]
        starts = np.flatnonzero(first)
        at = np.flatnonzero(letter)
        where = np.searchsorted(at, starts)  # each word's first letter among all letters
        place = np.arange(len(at)) - np.repeat(where, np.diff(np.append(where, len(at))))
        symbols = data[at].astype(np.uint64) + np.uint64(1)
        self.starts = np.searchsorted(starts, offsets)
        self.letters = where
        if len(at):
            names = np.add.reduceat(symbols * _PLACES[place & 63], where) * _MIX
            self.words = (names >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
        else:
            self.words = np.zeros(0, np.int64)
        # three characters up to each letter, 0 standing for the start of the word
        triple = symbols.copy()
        triple[1:] += np.where(place[1:] > 0, symbols[:-1] << np.uint64(9), np.uint64(0))
        triple[2:] += np.where(place[2:] > 1, symbols[:-2] << np.uint64(18), np.uint64(0))
        self.characters = (triple * _MIX >> np.uint64(64 - _CHARACTER_BITS)).astype(np.int64)


def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end of text and text number of each window; every text has one or more."""
    sizes = np.diff(starts)
    counts = np.maximum(1, -(-(sizes - WINDOW_WORDS) // STEP_WORDS) + 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[:-1][text] + number * STEP_WORDS, starts[1:][text], text


def _window_inputs(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Inputs by step, window and feature; zero beyond the end of a text."""
    at = first + np.arange(WINDOW_WORDS)[:, None]
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return padded[np.where(at < end, at, len(inputs))]


def _window_logits(network: AttentiveRecurrentNetwork, inputs: np.ndarray, first: np.ndarray,
                   end: np.ndarray) -> np.ndarray:
    parts = [network.logits(_window_inputs(inputs, first[i:i + _WINDOWS_AT_ONCE],
                                           end[i:i + _WINDOWS_AT_ONCE]))
             for i in range(0, len(first), _WINDOWS_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def _texts_holding(text: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
    """For each hashed name, the number of texts that hold it."""
    return np.bincount(np.unique(text << bits | places) & ((1 << bits) - 1), minlength=1 << bits)


def _own_places(texts_holding: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the hashed names found in enough texts, 0 for all others."""
    known = texts_holding >= _KNOWN_FROM
    return np.where(known, np.cumsum(known), 0).astype(np.int32)


class ToxicityModel:
    """Fitted on texts and whether each is toxic."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        toxic = toxic.astype(bool)
        self.network = AttentiveRecurrentNetwork(2 * _VECTOR)
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        self.network.weights["bias"][:] = np.log(rate / (1 - rate))
        words, characters, sizes, lengths = [], [], [], []
        in_texts = [np.zeros(1 << _WORD_BITS, int), np.zeros(1 << _CHARACTER_BITS, int)]
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            found = _Words(texts[start:start + _TEXTS_AT_ONCE])
            words.append(found.words.astype(np.int32))
            characters.append(found.characters.astype(np.int32))
            sizes.append(np.diff(found.starts))
            lengths.append(np.diff(np.append(found.letters, len(found.characters))))
            text = np.repeat(np.arange(len(sizes[-1])), sizes[-1])
            in_texts[0] += _texts_holding(text, found.words, _WORD_BITS)
            in_texts[1] += _texts_holding(np.repeat(text, lengths[-1]), found.characters,
                                          _CHARACTER_BITS)
        self.word_places, self.character_places = map(_own_places, in_texts)
        rng = np.random.default_rng(4)
        weights = self.network.weights
        for name, places in (("words", self.word_places), ("characters", self.character_places)):
            weights[name] = rng.normal(0, 0.1, (places.max() + 1, _VECTOR)).astype(np.float32)
        if toxic.all() or not toxic.any():  # nothing to tell apart: the share of toxic texts
            weights["out"][:] = 0
            return
        self._train(self.word_places[np.concatenate(words)],
                    self.character_places[np.concatenate(characters)], np.concatenate(lengths),
                    np.append(0, np.cumsum(np.concatenate(sizes))), toxic)

    def _inputs(self, words: np.ndarray, characters: np.ndarray, lengths: np.ndarray
                ) -> np.ndarray:
        """A row for each word, from the places of words and of their characters."""
        if not len(words):
            return np.zeros((0, 2 * _VECTOR), np.float32)
        spelled = np.add.reduceat(self.network.weights["characters"][characters],
                                  np.cumsum(lengths) - lengths)
        return np.concatenate([self.network.weights["words"][words],
                               spelled / lengths[:, None].astype(np.float32)], axis=1)

    def _train(self, words: np.ndarray, characters: np.ndarray, lengths: np.ndarray,
               starts: np.ndarray, toxic: np.ndarray) -> None:
        """Learn from a random window of each text, then from the most toxic one so far."""
        first, end, text = _windows(starts)
        letters = np.cumsum(lengths) - lengths
        begins = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
        counts = np.diff(np.append(begins, len(text)))
        optimizer, rng = Adam(self.network.weights), np.random.default_rng(6)
        for round_ in range(_ROUNDS):
            if round_:
                scores = self._training_scores(words, characters, lengths, starts)
                top = np.lexsort((scores, text))[begins + counts - 1]
            optimizer.rate = 0.01 / (1 + round_)
            for _ in range(_UPDATES):
                chosen = rng.choice(len(begins), min(_BATCH, len(begins)), replace=False)
                rows = top[chosen] if round_ else begins[chosen] + rng.integers(counts[chosen])
                at = first[rows] + np.arange(WINDOW_WORDS)[:, None]
                inside = at < end[rows]
                read = at[inside]
                spelling = characters[run_positions(lengths[read], letters[read])]
                x = np.zeros((*at.shape, 2 * _VECTOR), np.float32)
                known = words[read] * (rng.random(len(read)) >= _FORGOTTEN)
                x[inside] = self._inputs(known, spelling, lengths[read])
                gradients, to_x = self.network.gradients(x, toxic[text[rows]].astype(np.float32))
                to_word = to_x[inside]
                to_spelling = np.repeat(to_word[:, _VECTOR:] / lengths[read][:, None],
                                        lengths[read], axis=0)
                gradients["words"] = self._summed("words", known, to_word[:, :_VECTOR])
                gradients["characters"] = self._summed("characters", spelling, to_spelling)
                optimizer.update(gradients)

    def _training_scores(self, words: np.ndarray, characters: np.ndarray, lengths: np.ndarray,
                         starts: np.ndarray) -> np.ndarray:
        """The logit of every window, from the vectors of some texts at a time."""
        letters, found = np.append(0, np.cumsum(lengths)), []
        for at in range(0, len(starts) - 1, _TEXTS_AT_ONCE):
            here = starts[at:at + _TEXTS_AT_ONCE + 1]
            a, b = here[0], here[-1]
            first, end, _ = _windows(here - a)
            found.append(_window_logits(self.network, self._inputs(
                words[a:b], characters[letters[a]:letters[b]], lengths[a:b]), first, end))
        return np.concatenate(found)

    def _summed(self, name: str, places: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        size = len(self.network.weights[name])
        return np.stack([np.bincount(places, g, size) for g in gradients.T], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; a text without words has that of an empty window."""
        words = _Words(texts)
        first, end, _ = _windows(words.starts)
        logits = _window_logits(self.network, self._inputs(
            self.word_places[words.words], self.character_places[words.characters],
            np.diff(np.append(words.letters, len(words.characters)))), first, end)
        counts = np.maximum(1, -(-(np.diff(words.starts) - WINDOW_WORDS) // STEP_WORDS) + 1)
        top = np.maximum.reduceat(logits, np.cumsum(counts) - counts) if len(counts) else logits
        return 1 / (1 + np.exp(-top.astype(np.float64)))


def _is_held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the whole texts of at most ``rows`` labelled documents that aren't held out,
    leaving out texts of over ``TRAINING_CHARACTERS``, so that all of them fit in memory.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out. Which
    rows are taken depends on a hash of their ids only.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~_is_held_out())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    found = (docs.select("doc_id", F.col("text").cast("string"))
             .where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARACTERS)
             .join(F.broadcast(chosen), "doc_id")  # at most ``rows`` pairs of numbers
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic", "text").toArrow())
    return ToxicityModel(found.column("text").combine_chunks(),
                         np.asarray(found.column("toxic")) == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, from the whole ``text`` alone.

    Null texts count as empty. Other columns pass unchanged; one that is named
    ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", _SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(model.scores(rows.column("text")))],
                [*rows.schema.names, "toxicity"])

    fields = [*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]
    return docs.mapInArrow(score, T.StructType(fields))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labelled ones that aren't held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
