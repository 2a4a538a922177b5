"""Operators on whole texts against the tokenizers library and plain Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderstar.llm import (packing, phrase_fingerprints, repeated_spans, simhash_classes,
                           token_counts, token_files, toxicity, word_automaton)
from orderstar.llm.huffman import Codebook, code_lengths
from orderstar.llm.packing import hilbert_keys
from orderstar.llm.recurrent import AttentiveRecurrentNetwork
from orderstar.llm.subwords import SubwordEncoder, tokenizer_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
TEXTS = ["", None, " ", "\n", "a  b\n\n c", "x<|endoftext|>y <|endoftext|> z", "a\n ",
         "   w x 　 a  b", "Don't it's 'S  \t\n x 's foo's", "ab,cd 12ab é ǅ İ ΑΣ ΑΣ.",
         "日本 語 \u0085 x", "%%% athe*** a|b ' s", "mississippi aaaaaaaaaaaaaaa", "word " * 3000,
         "end.\n\n", "next", "end. \t", "", "(next)"]
SCHEMA = "doc_id long, text string, ids string, row long, start string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with extra columns named like the operators' own, a repeated row
    and a null id."""
    rows = [(i, t, "x", None, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "x", 1, "y")], SCHEMA)


def _ids(file, text):
    return Tokenizer.from_file(tokenizer_file(file)).encode(
        text or "", add_special_tokens=False).ids


def test_subword_ids_equal_the_library():
    ids, starts = SubwordEncoder(tokenizer_file(BYTES)).encode(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert ids[starts[i]:starts[i + 1]].tolist() == _ids(BYTES, text), text


def test_huffman_round_trip_and_limit():
    rng = np.random.default_rng(1)
    for used in (1, 2, 3, 5000):
        counts = np.zeros(6000, np.int64)
        counts[:used] = 2 ** np.minimum(np.arange(used), 40)
        lengths = code_lengths(counts)
        assert lengths.max() <= 16 and (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
        ids = rng.integers(0, used, 5000).astype(np.int32)
        starts = np.array([0, 0, 1, 2500, 5000])
        book = Codebook(lengths)
        assert (book.decode(*book.encode(ids, starts), np.diff(starts)) == ids).all()


def test_token_files_give_back_all_ids(spark, docs, scratch):
    folder = os.path.join(scratch, "files")
    token_files.write_token_files(docs, folder, tokenizer_file(BYTES), end_id=0)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for row, doc in zip(got, order, strict=True):
        want = np.array(_ids(BYTES, doc.text) + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, start, len(want))
        assert bytes(row.ids) == want.tobytes()
        start += len(want)
    token_files.write_token_files(docs.limit(0), f"{folder}-none", tokenizer_file(BYTES))
    assert token_files.read_token_files(spark, f"{folder}-none").count() == 0


def test_neighbours_on_the_curve_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert (np.sort(keys) == np.arange(512)).all()
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_places_every_id_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id <> 5"), tokenizer_file(BYTES)).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert (sequence["offset"] == ends - sequence["length"]).all()
        assert ends.iloc[-1] == 2048 or ends.iloc[-1].bit_count() == 1
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == _ids(BYTES, TEXTS[int(doc_id)]) + [1]
    assert packing.pack_documents(docs.limit(0), tokenizer_file(BYTES)).count() == 0


def test_word_ids_and_decoded_text_equal_the_library():
    encoder = word_automaton.WordEncoder(tokenizer_file(WORDS))
    rng = np.random.default_rng(0)
    parts = [t.removesuffix("</w>") for t in encoder.tokenizer.get_vocab() if t.isascii()]
    texts = TEXTS + ["".join(rng.choice(parts, 3)) for _ in range(3000)]
    ids, starts = encoder.encode(pa.array(texts))
    decoded = encoder.decode(ids, starts).to_pylist()
    for i, text in enumerate(texts):
        want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[starts[i]:starts[i + 1]].tolist() == want, text
        assert decoded[i] == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_longest_match_counts_equal_a_greedy_search():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"bcd", b"bcde", b"aaaa"]
    counter = token_counts.LongestMatchCounter(pieces)
    words = [b"abcde", b"aaaaaaa", b"bcdbcd", b"a", b"xabcx", b"ababcde"]

    def greedy(word: bytes) -> int:
        return 1 + greedy(word[max(n for n in range(1, 6) if word[:n] in pieces
                                   and n <= len(word)):]) if word else 0

    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    found = counter.count(data, np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [greedy(b" " + w) for w in words]


def test_token_counts_of_odd_texts(docs):
    rows = token_counts.count_tokens(docs, tokenizer_file(BYTES)).collect()
    words = sorted((r.doc_id if r.doc_id is not None else -1, r.n_words) for r in rows)
    assert words == sorted((r.doc_id if r.doc_id is not None else -1,
                            len((r.text or "").encode().split())) for r in docs.collect())


def _without_repeats(rows, length=100):
    seen, out = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            piece = data[at:at + length]
            gone[at:at + length] |= piece in seen
            seen.add(piece)
        begins = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        out.append((doc_id, len(data), int(gone.sum()), begins,
                    bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out, key=str)


@pytest.mark.parametrize("repeated_ids", [False, True])
def test_repeats_are_removed_exactly(spark, repeated_ids):
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("ab é"), 500)) for _ in range(5)]
    rows = [(i, "".join(base[rng.integers(5)][a:a + rng.integers(0, 300)]
                        for a in rng.integers(0, 400, rng.integers(0, 6)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "a" * 700), (203, "ab" * 300), (204, "a" * 99)]
    if repeated_ids:
        rows += [*rows[:20], (None, base[0])]
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in found.collect()), key=str) == _without_repeats(order)


def test_fingerprints_follow_shared_text(spark, docs):
    rng = np.random.default_rng(2)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400))
             for _ in range(20)]
    rows = phrase_fingerprints.edit_likeness(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == 20
    for r in rows:
        following = texts[r.doc_id - 1]  # after the last comes the first
        third = len(texts[r.doc_id]) // 3
        assert r.edited == texts[r.doc_id][:-third] + following[:third]
        assert 0.3 < r.near_edited < 0.8 and r.near_next < 0.1
    assert phrase_fingerprints.edit_likeness(docs).count() == docs.count()
    assert phrase_fingerprints.edit_likeness(docs.limit(0)).count() == 0


def test_fingerprints_ignore_other_texts_of_the_batch():
    rng = np.random.default_rng(8)
    texts = ["ba", "b", "ba", "a", "", *("".join(rng.choice(list("abcd "), n))
                                         for n in rng.integers(1, 60, 500))]
    together = phrase_fingerprints.fingerprints(pa.array(texts))
    for text, found in zip(texts, together):
        assert found.tolist() == phrase_fingerprints.fingerprints(pa.array([text]))[0].tolist()


def test_simhash_classes_equal_brute_force(spark, docs):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, 300)) for _ in range(30)]
    texts += [t.rsplit(" ", int(n))[0] for t in texts for n in rng.integers(1, 12, 3)] + ["", None]
    prints = np.array([simhash_classes.simhash(t) for t in texts], np.uint64)
    label = np.arange(len(texts))
    for _ in texts:
        near = np.bitwise_count(prints[:, None] ^ prints) <= 4
        label = np.where(near, label, len(texts)).min(axis=1)
    found = simhash_classes.simhash_classes(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label.tolist()))
    assert simhash_classes.simhash_classes(docs).count() == docs.count()
    assert simhash_classes.simhash_classes(docs.limit(0)).count() == 0


def test_network_gradients_match_differences():
    network, rng = AttentiveRecurrentNetwork(2), np.random.default_rng(0)
    network.weights = {k: w.astype(float) + 0.1 for k, w in network.weights.items()}
    x, target = rng.normal(size=(5, 7, 2)), (rng.random(7) > 0.5).astype(float)

    def loss():
        logits = network.logits(x)
        return np.mean(np.log1p(np.exp(logits)) - target * logits)

    gradients, to_x = network.gradients(x, target)
    for weight, gradient in [(x, to_x), *((network.weights[k], g) for k, g in gradients.items())]:
        at = (0,) * weight.ndim
        weight[at] += 1e-2
        above = loss()
        weight[at] -= 2e-2
        assert gradient[at] == pytest.approx((above - loss()) / 2e-2, abs=2e-4)
        weight[at] += 1e-2


def test_toxicity_on_held_out_texts(spark, docs):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(500)]
    toxic = rng.random(900) < 0.3
    texts = [" ".join([*rng.choice(plain, 60), *["zork", "blarg"][:2 * t], *rng.choice(plain, 60)])
             for t in toxic]
    model = toxicity.ToxicityModel(pa.array(texts[:600]), toxic[:600])
    assert ((model.scores(pa.array(texts[600:])) >= 0.5) == toxic[600:]).mean() > 0.97
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == [*docs.columns, "toxicity"]
    assert scored.where("toxicity BETWEEN 0 AND 1").count() == docs.count()
    labels = spark.createDataFrame([(1, 0, None)], "doc_id long, toxic int, text string")
    only_one_kind = toxicity.fit_toxicity(docs, labels)
    assert 0 < only_one_kind.scores(pa.array(["a", None]))[0] < 0.5


@pytest.mark.parametrize("kind", ["order", "spelling"])
def test_toxicity_reads_order_and_spelling(kind):
    """Single words tell nothing here: both kinds of text hold the same two words, or the
    telling words are all different and new."""
    rng = np.random.default_rng(8)
    plain = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(300)]
    toxic, texts = rng.random(1600) < 0.5, []
    for t in toxic:
        words = rng.choice(plain, 24).tolist()
        if kind == "order":
            words[9:9] = ["zork", "blarg"] if t else ["blarg", "zork"]
        else:
            ending = "".join(rng.choice(list("mnopqrst"), 6))
            words.insert(9, ("zorky" if t else "kyzor") + ending)
        texts.append(" ".join(words))
    model = toxicity.ToxicityModel(pa.array(texts[:1200]), toxic[:1200])
    assert ((model.scores(pa.array(texts[1200:])) >= 0.5) == toxic[1200:]).mean() > 0.9


def test_toxicity_of_an_empty_table(spark, docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.score_toxicity(docs, model).where("toxicity BETWEEN 0 AND 1").count() > 0


def test_crc_of_packed_pieces(docs, monkeypatch):
    row = packing.packed_pieces(docs.where("doc_id = 0")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_runs_of_a_few_texts_are_found_without_reading_all():
    rows = np.arange(0, 600_000, 3)
    runs = np.zeros(20 * len(rows), repeated_spans._RUN)
    runs["row"] = np.repeat(rows, 20)
    runs["start"] = np.tile(np.arange(20), len(rows))
    began = time.process_time()
    for wanted in np.array_split(np.random.default_rng(1).permutation(rows), 400):
        found = repeated_spans._runs_in(runs, wanted)
        assert (found["row"] == np.repeat(wanted, 20)).all()
        assert found["start"].sum() == 190 * len(wanted)
    assert time.process_time() - began < 5
    assert len(repeated_spans._runs_in(runs, np.array([1, 2]))) == 0
