"""Ranked search against a plain Python version that scores every pair."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict

import numpy as np

from orderstar.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs: list[tuple], items: list[tuple], best: int = 10) -> list[tuple]:
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, c.total()) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(n for _, _, n in counts)
    holders = Counter(term for _, c, _ in counts for term in c)
    wanted, found = defaultdict(set), []
    for item_id, text in items:
        wanted[item_id].update(plain_terms(text))
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, c, n in counts:
            length = 100 - 90 + 90 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, place, doc_id, -score)
                  for place, (score, _, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


def test_equals_a_plain_version(spark):
    rng = np.random.default_rng(3)
    words = [f"W{i}" for i in range(300)] + ["Éa", "éA", "x1", "日本", "zz"]
    odds = 1 / np.arange(1, len(words) + 1)

    def text(n: int) -> str:
        return " ,_\n"[rng.integers(4)].join(rng.choice(words, n, p=odds / odds.sum()))

    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (3, docs[7][1])]
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w250 " * 300_000), (2004, "q" * 99)]
    items = [(i, text(30)) for i in range(40)] + [(i, items_text) for i, items_text in enumerate(
        [None, "", "nowhere", docs[5][1], "W0 w0 W1"], 100)]
    items += [(5, "also part of item five: w77"), (None, "w3 w4"), (7, docs[9][1])]
    tables = (spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int"),
              spark.createDataFrame(items, "item_id int, text string"))
    want = plain_search(docs, items)
    for block_bytes in (1 << 20, 1500):
        found = ranked_search.ranked_search(tables[0].repartition(5), tables[1],
                                            block_bytes=block_bytes)
        assert sorted(map(tuple, found.collect()), key=str) == want
    for empty in ((tables[0].limit(0), tables[1]), (tables[0], tables[1].limit(0))):
        assert ranked_search.ranked_search(*empty).count() == 0


def test_shared_parts_are_scored_once():
    common = {b"%d" % i for i in range(20)}
    shared = ranked_search.shared_searches(
        [common | {b"a", b"b"}, common | {b"a", b"c"}, common, set()])
    # the common terms, a, b and c: four sets and as many nodes for 64 terms in searches
    assert len(shared.sets) == 4 and len(set(shared.set_of_term)) == 4
    assert shared.ends[2] == 0 and shared.ends[3] == -1
