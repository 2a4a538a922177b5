"""Mixing sources to target weights, against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderstar.llm import source_mix


def plain_targets(sizes: list[int], weights: list[int], share: float, most: int) -> list[float]:
    """Share by weight, take back what is above the limits, and share that again."""
    targets, capped = [0.0] * len(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = share * sum(sizes) - sum(most * sizes[i] for i in capped)
        for i in free:
            targets[i] = left * weights[i] / sum(weights[j] for j in free)
        above = {i for i in free if targets[i] > most * sizes[i]}
        for i in above:
            targets[i] = float(most * sizes[i])
        if not above:
            return targets
        capped |= above


def _text(i: int, words: int) -> str:
    return " \t".join(f"w{i}é\x0b" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(i, 3 + i % 50), "hot", 1) for i in range(600)]
    rows += [(1000 + i, _text(i, 40), f"s{i % 7}", 2) for i in range(280)]
    rows += [(2000, None, "empty", 3), (2001, " \n ", "empty", 3), (2002, "a\x1cb c\xa0d", None, 4),
             (2003, "x " * 100_000, None, 4), (None, "no id here", "s1", 5),
             (7, _text(7, 10), "hot", 5), (7, _text(7, 10), "hot", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_targets_sizes_and_taken_words(docs):
    found = source_mix.mix_counts(docs).collect()
    own = Counter()
    for row in docs.collect():
        own[row.source] += len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
    assert len(found) == docs.count() and sum(r["size"] for r in found) == sum(own.values())
    sources = sorted(own, key=lambda s: (s is None, s))
    wanted = dict(zip(sources, plain_targets(
        [own[s] for s in sources], [(5, 2, 1)[i % 3] for i in range(len(sources))], 1.5, 2)))
    of_doc = {r.doc_id: r.source for r in docs.collect()}
    taken = Counter()
    for row in found:
        source = of_doc[row.doc_id]
        assert row.source_size == own[source]
        assert row.target == pytest.approx(wanted[source])
        assert 0 <= row.copies <= 2
        taken[source] += row.copies * row["size"]
    for source in ("hot", *(f"s{i}" for i in range(7))):
        assert taken[source] == pytest.approx(wanted[source], rel=0.03)
    assert sorted(found, key=str) == sorted(source_mix.mix_counts(docs.repartition(5)).collect(),
                                            key=str)


def test_the_mix_repeats_whole_rows(docs):
    counts = Counter()
    for row in source_mix.mix_counts(docs).collect():
        counts[row.doc_id] += row.copies
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +counts


def test_empty_and_wordless_tables(docs):
    assert source_mix.mix_counts(docs.limit(0)).count() == 0
    silent = source_mix.mix_counts(docs.withColumn("text", F.lit(None).cast("string"))).collect()
    assert {(r["size"], r.target, r.copies) for r in silent} == {(0, 0.0, 0)}
