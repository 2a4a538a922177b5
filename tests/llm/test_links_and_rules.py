"""Vector classes, connected components, page rules and the whole corpus pipeline."""

from __future__ import annotations

import re
import string

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderstar.llm import components, embedding_classes, simhash_classes, url_rules


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)]
    links += [(7, 7), (1, 2), (2, 1), (2, 1)]
    found = components.connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(7))
    want = {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)} | {2: 1}
    assert {r.node: r.component for r in found.collect()} == want


def test_vector_classes_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(40, 16))
    vectors = np.concatenate([centers + rng.normal(0, s, (40, 16)) for s in (0.05, 0.2, 0.3)])
    vectors = np.concatenate([vectors, vectors[:5], 3 * vectors[:5]])
    rows = [(i, [float(x) for x in v], int(i % 40 % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    least = np.arange(len(vectors))
    for _ in range(len(vectors)):
        least = np.where(linked, least, len(vectors)).min(axis=1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for shard_vectors in (8192, 20):
        found = {r.vec_id: r for r in embedding_classes.embedding_classes(
            table, shard_vectors=shard_vectors).collect()}
        assert len(found) == len(rows)
        for i in range(len(vectors)):
            assert (found[i].n_links, found[i].component_id) == (linked[i].sum() - 1, least[i])
        assert all(found[r[0]][1:] == (0, r[0], True) for r in rows[len(vectors):])
    assert embedding_classes.embedding_classes(table.limit(0)).count() == 0


def test_links_are_whole_where_the_graph_has_no_path():
    rng = np.random.default_rng(7)
    dense = rng.normal(size=16) + rng.normal(0, 0.01, (60, 16))
    shard = np.concatenate([dense, rng.normal(size=(240, 16))])
    shard /= np.linalg.norm(shard, axis=1, keepdims=True)
    graph = embedding_classes.SmallWorldGraph(shard)
    lost = [100, 200, 299]
    for layer in graph.near:
        for node, near in layer.items():
            layer[node] = near[~np.isin(near, lost)]
    queries = np.concatenate([shard[60:], shard[:10]])
    found = embedding_classes.links_between(graph, shard, queries, 0.93)
    assert (found == (queries @ shard.T >= 0.93)).all()


def test_page_rules(spark):
    cases = {
        "https://a.EXAMPLE.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.com/de": ("x.com", "/de", None, "allow"),
        "http://x.org?q=/a": ("x.org", "", None, "allow"),
        "x.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"),
        None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate([*cases, None])],
                                  "page_id long, url string, host string")
    rules = spark.sql(url_rules.DEFAULT_RULES)
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), cases[None]]))
    assert url_rules.judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def plain_verdict(url: str | None, rules: list[tuple]) -> tuple:
    """Host, path, rule and verdict of one address, by trying every rule."""
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    fitting = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
               if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    return host, path, *(max(fitting)[3:] if fitting else (None, "allow"))


def test_page_rules_equal_trying_every_rule(spark, monkeypatch):
    rng = np.random.default_rng(4)

    def some(parts: list[str], most: int, joint: str) -> str:
        return joint.join(rng.choice(parts, int(rng.integers(1, most + 1))))

    rules = list({(h, p): (h, p, v) for h, p, v in (
        (some(["a", "b", "co", "é"], 3, "."), "/" + some(["x", "y/", "xy"], 2, ""),
         str(rng.choice(["allow", "block"]))) for _ in range(80))}.values())
    urls = [f"http{rng.choice(['', 's'])}://{some(['A', 'b', 'co', 'É', 'é'], 4, '.')}"
            f"{rng.choice(['/', '?', '#', ''])}{some(['x', 'y/', 'xy', '?q', '#'], 4, '')}"
            for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for digits in (8, 1):  # with one digit, most that meet are different expressions
        monkeypatch.setattr(url_rules, "PREFIX_DIGITS", digits)
        judged = url_rules.judge_urls(pages, table)
        assert {r.page_id: tuple(r)[1:] for r in judged.collect()} == {
            i: plain_verdict(url, rules) for i, url in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_graphs_find_the_links_of_full_shards():
    """Recall of the graph alone, with one dense group and many isolated pairs."""
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(900, 24))
    shards = []
    for noise in (0.05, 0.15):
        dense = centers[0] + rng.normal(0, 0.15, (150, 24))
        shard = np.concatenate([centers + rng.normal(0, noise, centers.shape), dense])
        shards.append(shard / np.linalg.norm(shard, axis=1, keepdims=True))
    graph = embedding_classes.SmallWorldGraph(shards[1])
    truth = shards[0] @ shards[1].T >= 0.93
    found = np.zeros_like(truth)
    for i, query in enumerate(shards[0]):
        near = graph.search(query.astype(np.float32), 32, 0.93 - 1e-4)
        found[i, near] = shards[1][near] @ query >= 0.93
    assert truth.sum() > 5000 and not (found & ~truth).any()
    assert found.sum() >= 0.99 * truth.sum()
    assert (embedding_classes.links_between(graph, shards[1], shards[0], 0.93) == truth).all()


def test_pipeline_keeps_columns_and_drops_copies(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before
            docs = kept
    packed = kept.groupBy("doc_id").sum("length").count()
    assert packed == docs.count()


def test_pipeline_keeps_documents_with_missing_or_repeated_ids(spark, sf001):
    rng = np.random.default_rng(6)
    a, b, c, d = (" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(60))
                  for _ in range(4))
    docs = spark.createDataFrame(
        [(1, a, 0.9, "x"), (1, b, None, None), (None, c, 0.9, "y"), (None, f"{d} {a}", 0.9, "z"),
         (2, a, 0.9, "copy")], "doc_id long, text string, toxicity double, row string")
    silent = docs.withColumn("text", F.lit(None).cast("string"))
    assert sorted(corpus_pipeline.drop_toxic(spark, silent, sf001).collect(), key=str) == sorted(
        silent.collect(), key=str)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c, f"{d} {a}"])
    assert {r.row for r in kept} == {"x", None, "y", "z"}
    # the rows without an id come first, so the text that all share stays there
    cut = corpus_pipeline.cut_repeated_text(spark, docs, sf001)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(
        [(1, b, None, None), (None, c, 0.9, "y"), (None, f"{d} {a}", 0.9, "z")], key=str)


def test_cuts_keep_whole_characters(spark, sf001):
    shared = "".join(map(str, range(60)))
    docs = spark.createDataFrame(
        [(1, f"\N{REPLACEMENT CHARACTER}é{shared}é"), (2, f"a\N{REPLACEMENT CHARACTER}è{shared}èz"),
         (3, f"x©{shared}ãy"), (4, None), (5, "")], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, sf001).collect()}
    # é begins like è and ã and ends like ©: the repeat takes in a byte of its neighbours
    assert cut == {1: f"\N{REPLACEMENT CHARACTER}é{shared}é", 2: "a\N{REPLACEMENT CHARACTER}èz",
                   3: "xy", 4: None, 5: ""}
    assert corpus_pipeline.cut_repeated_text(spark, docs.limit(0), sf001).count() == 0


def test_crowded_cells_lose_no_link():
    rng = np.random.default_rng(9)
    centers = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n, replace=False))
                      for n in rng.integers(1, 8, 3000)], np.uint64)
    prints = np.unique(np.append(centers, centers ^ flips))
    a, b = simhash_classes.near_links(np.zeros(len(prints), np.int64), prints, 4)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    rows, columns = np.nonzero(near)
    want = components.smallest_labels(len(prints), rows, columns)
    found = components.smallest_labels(len(prints), np.searchsorted(prints, a),
                                       np.searchsorted(prints, b))
    assert (want != np.arange(len(prints))).sum() > 1000 and (found == want).all()
