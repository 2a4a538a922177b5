"""The clustered fact: right rows from a small part of its files."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from orderstar.operators import lookup
from orderstar.plans import publishing
from tests.oracle import assert_same_rows


def test_lookups_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(publishing.clustered_fact_lookup(spark, folder), folder,
                         publishing.CLUSTERED_FACT_LOOKUP_SQL)


@pytest.mark.parametrize("name,values", [
    ("day", (dt.date(2012, 1, 5),)), ("product", (7,)), ("buyer", ("Reseller", 3)), ("day", (None,)),
    ("product", (10 ** 12,))])
def test_most_files_are_skipped(spark, scratch, name, values):
    fact = spark.range(30_000).select(
        "id", F.when(F.col("id") % 90 > 0, F.date_add(
            F.lit("2012-01-01"), F.col("id").cast("int") % 90)).alias("order_date"), (F.col("id") % 101).alias("product_key"),
        F.when(F.col("id") % 2 == 0, "Internet").otherwise("Reseller").alias("channel"),
        (F.col("id") % 67).alias("party_key"))
    condition = F.lit(True)
    for column, value in zip(lookup.LOOKUPS[name], values):
        condition = condition & F.col(column).eqNullSafe(F.lit(value))
    want = {r.id for r in fact.where(condition).collect()}
    lookup.store_clustered(fact, scratch, "t")
    found = lookup.find_lines(spark, scratch, "t", name, *values)
    assert found.columns == fact.columns
    typed = [F.lit(v).cast(fact.schema[c].dataType) for v, c in zip(values, lookup.LOOKUPS[name])]
    cells = lookup.cells_to_read(spark, 6, name, typed)
    files = glob.glob(f"{scratch}/t.parquet/cell=*/*.parquet")
    skipped = [f for f in files if int(f.split("/cell=")[1].split("/")[0]) not in cells]
    assert len(files) >= 60 and len(skipped) >= 0.7 * len(files)
    for path in skipped:
        with open(path, "r+b") as file:  # reading this made-up damage would fail
            file.write(b"damaged")
            file.truncate()
    assert {r.id for r in found.collect()} == want
