"""Differences between stored versions of a table."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from orderstar.operators import changes

SCHEMA = "number string, line int, amount double, note string, other string"


def test_changes_copies_and_nulls(spark, scratch):
    before = [("a", 1, 1.0, None, "x"), ("b", 1, 1.0, None, None), ("b", 1, 1.0, None, None),
              ("c", 1, 1.0, "x", None), ("d", 1, 5.0, None, None), ("e", 1, 1.0, None, None),
              ("e", 1, 1.0, None, None), (None, None, None, None, None), ("f", 2, 1.0, "p", "q")]
    after = [("a", 1, 1.0, None, "x"), ("b", 1, 1.0, None, None), ("c", 1, 1.0, None, "x"),
             ("e", 1, 2.0, None, None), ("e", 1, 2.0, None, None), (None, None, None, None, None),
             ("f", 1, 1.0, "p", "q"), ("f", 2, 1.0, "p", "q")]
    want = {("b", 1, "changed", 2, 1), ("c", 1, "changed", 1, 1), ("d", 1, "deleted", 1, 0),
            ("e", 1, "changed", 2, 2), ("f", 1, "inserted", 0, 1)}
    for name, rows in (("old", before), ("new", after[::-1])):
        changes.store_version(spark.createDataFrame(rows, SCHEMA), f"{scratch}/{name}", "t",
                              ["number", "line"])

    def found(first, second):
        return {tuple(r) for r in changes.changed_keys(
            spark, f"{scratch}/{first}", f"{scratch}/{second}", "t", ["number", "line"]).collect()}

    assert found("old", "new") == want
    swap = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert found("new", "old") == {(*k, swap[c], b, a) for *k, c, a, b in want}
    assert found("old", "old") == set()


def test_unchanged_parts_are_not_read(spark, scratch):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).alias("value"))
    changed = rows.withColumn("value", F.when(F.col("id") == 77, -1).otherwise(F.col("value")))
    changes.store_version(rows, f"{scratch}/old", "t", ["id"])
    changes.store_version(changed, f"{scratch}/new", "t", ["id"])
    (branch, _), = changes.changed_leaves(spark, f"{scratch}/old", f"{scratch}/new", "t")
    found = changes.changed_keys(spark, f"{scratch}/old", f"{scratch}/new", "t", ["id"])
    for path in glob.glob(f"{scratch}/*/t.parquet/branch=*/*.parquet"):
        if f"/branch={branch}/" not in path:
            with open(path, "r+b") as file:  # reading this made-up damage would fail
                file.write(b"damaged")
                file.truncate()
    assert [tuple(r) for r in found.collect()] == [(77, "changed", 1, 1)]


def test_versions_are_compared_in_one_shuffle(spark, scratch):
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("value"))
    changes.store_version(rows, f"{scratch}/old", "t", ["id"])
    changes.store_version(rows.where("id > 3"), f"{scratch}/new", "t", ["id"])
    found = changes.changed_keys(spark, f"{scratch}/old", f"{scratch}/new", "t", ["id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert found.count() == 4
