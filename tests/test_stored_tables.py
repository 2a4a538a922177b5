"""Stored tables: missing and padded columns, failed replacements, empty facts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from orderstar.operators import analytics, quality
from orderstar.plans import landing, reports
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers, schemas, sinks
from orderstar.streaming import sources as streams


def _sources_with(spark, sf001, scratch, change):
    """A copy of the source tables whose consumer lines went through ``change``."""
    folder = os.path.join(scratch, "src")
    os.makedirs(folder)
    for name in schemas.SOURCE_TABLES:
        if name != "fact_internet_sales":
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    lines = spark.read.parquet(os.path.join(sf001, "fact_internet_sales.parquet"))
    change(lines).write.parquet(os.path.join(folder, "fact_internet_sales.parquet"))
    return folder


def test_padded_column_keeps_its_values(spark, sf001, scratch):
    folder = _sources_with(spark, sf001, scratch,
                           lambda d: d.withColumnRenamed("sales_amount", "sales_amount "))
    landing.run_raw_landing(spark, folder, f"{scratch}/raw")
    landed = spark.read.parquet(f"{scratch}/raw/fact_internet_sales.parquet")
    total = F.sum("sales_amount")
    want = spark.read.parquet(f"{sf001}/fact_internet_sales.parquet").agg(total).first()[0]
    assert want and landed.agg(total).first()[0] == want
    assert (reports.channel_summary(spark, folder).collect()
            and streams.read_source_stream(spark, folder, "fact_internet_sales").columns
            == schemas.source_schema("fact_internet_sales").names)


def test_missing_column_is_an_error(spark, sf001, scratch):
    folder = _sources_with(spark, sf001, scratch, lambda d: d.drop("sales_amount"))
    with pytest.raises(landing.LandingError):
        landing.run_raw_landing(spark, folder, f"{scratch}/raw")
    for read in (lambda: reports.channel_summary(spark, folder),
                 lambda: streams.read_source_stream(spark, folder, "fact_internet_sales")):
        with pytest.raises(readers.MissingColumnError, match="fact_internet_sales.*sales_amount"):
            read()


def test_failed_replacement_leaves_the_stored_rows(spark, scratch):
    sinks.publish(spark.range(1000), scratch, "t")
    broken = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error(F.lit("made up for the test")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        sinks.publish(broken, scratch, "t")
    assert readers.read_table(spark, scratch, "t").count() == 1000
    sinks.publish(readers.read_table(spark, scratch, "t").where("id < 10"), scratch, "t")
    assert readers.read_table(spark, scratch, "t").count() == 10


def test_total_rows_of_an_empty_fact(spark, sf001):
    w = SalesWarehouse(spark, sf001)
    empty = w.star_lines.limit(0)
    assert [tuple(r) for r in analytics.channel_row_counts(empty).collect()] == [(None, 0)]
    for df in (analytics.weighted_margin(empty), analytics.order_value(empty)):
        rows = df.collect()
        assert len(rows) == 1 and rows[0]["channel"] is None
    rolled = analytics.territory_revenue_rollup(empty, w.territory_dim).collect()
    assert [(r["level"], r["line_count"]) for r in rolled] == [("total", 0)]


def test_join_of_a_hot_buyer_is_split(spark, scratch):
    """A third of these made-up lines have one buyer; Spark splits that buyer's join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        buyer = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000)
        lines = spark.range(0, 300_000, 1, 16).select(
            F.when(F.col("id") % 50 == 1, "Reseller").otherwise("Internet").alias("channel"),
            F.lit(20130101).alias("order_date_key"),
            (F.col("id") % 900).alias("product_key"), buyer.cast("long").alias("party_key"),
            F.lit(1).alias("order_quantity"))
        checked = quality.validate_lines(
            lines, spark.range(20130101, 20130102).toDF("date_key"),
            spark.range(900).toDF("product_key"), spark.range(5000).toDF("customer_key"),
            spark.range(10).toDF("reseller_key"))
        checked.collect()
        plan = checked._jdf.queryExecution().executedPlan().toString()
        final = plan.split("Initial Plan")[0]
        joins = [x for x in final.splitlines() if "Join" in x and "party_key" in x]
        assert any("skew=true" in x for x in joins), joins
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rows_that_a_small_batch_leaves_alone_are_not_shuffled(spark):
    from orderstar.operators import merge
    schema = "id string, line int, revision_number int, amount int"
    target = spark.createDataFrame([("a", 1, 1, 10), ("a", 2, 1, 20), (None, 1, 1, 30),
                                    ("b", None, 3, 40)], schema)
    batch = spark.createDataFrame([("a", 2, 2, 21), (None, 1, 2, 31), ("b", None, 2, 41),
                                   ("c", 1, 1, 50)], schema)
    met, others = merge.split_by_keys(target, batch, ["id", "line"])
    assert {r.amount for r in met.collect()} == {20, 30, 40}
    assert [r.amount for r in others.collect()] == [10]
    assert "hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()
    merged = merge.merge_into_unique(target, batch, ["id", "line"], "line")
    assert sorted(r.amount for r in merged.collect()) == [10, 21, 31, 40, 50]
