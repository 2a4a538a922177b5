"""The prefix tree of conversations against a plain Python version."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderstar.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        shared = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += shared
    return sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n],
         saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items())


def found_tree(*tables) -> list[tuple]:
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs,
         r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in prefix_tree.prefix_tree(*tables).collect())


def test_equals_a_plain_version(spark):
    # made-up turns: long shared beginnings, one very long conversation, and many equal ones
    conversations = {i: [("user", f"q{i % 3}é"), ("bot", f"a{i % 4}")]
                     + [("user", "go on")] * (i % 23) + [("bot", str(i % 2))] for i in range(120)}
    conversations[500] = [("user", "q0é")] + [("bot", f"line {i % 5}") for i in range(150)]
    conversations[501] = conversations[500][:140] + [("", "")]
    conversations |= {i: [("user", "hello"), ("bot", "")] for i in range(600, 900)}
    conversations |= {-3: [("", ""), ("", "")], 1000: [], 1001: []}
    rows = [(c, 2 * i if i else None, r or None, t or None, "x")
            for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in (*conversations, None, 5)], "conv_id long")
    assert found_tree(turns.repartition(7), ids) == plain_tree(conversations)


def test_repeated_rows_are_turns_and_no_turns_make_a_root(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "x")] * 3 + [(2, 0, "user", "a", "x")], SCHEMA)
    assert found_tree(turns) == plain_tree({1: [("user", "a")] * 3, 2: [("user", "a")]})
    assert found_tree(turns.limit(0)) == []
    assert found_tree(turns.limit(0), spark.range(4).select(F.col("id").alias("conv_id"))) == (
        plain_tree({i: [] for i in range(4)}))
