"""Streaming jobs and the revision merge: results, restarts and idempotence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderstar.operators import conform
from orderstar.plans import merging
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers
from orderstar.streaming import ingest, seasonality
from tests.oracle import assert_same_rows


def _split_sources(spark, src: str, folder: str, parts: int = 4) -> None:
    """Copy both facts as several files each, as if they arrived one by one."""
    for name in ("fact_internet_sales", "fact_reseller_sales"):
        (spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(parts)
         .write.parquet(os.path.join(folder, f"{name}.parquet")))


def test_merge_matches_sql_and_is_idempotent(spark, sf001, odd, scratch):
    for folder in (sf001, odd):
        assert_same_rows(merging.incremental_fact_merge(spark, folder), folder,
                         merging.INCREMENTAL_FACT_MERGE_SQL)
    lines = merging.revision_lines(SalesWarehouse(spark, odd))
    merging.store_fact(lines.where(F.col("revision_number") == 1), scratch)
    batch = lines.where(F.col("revision_number") > 1)
    once = merging.merge_into(spark, scratch, batch).collect()
    twice = merging.merge_into(spark, scratch, batch).collect()
    assert sorted(once, key=str) == sorted(twice, key=str)
    keys = {(r.channel, r.sales_order_number, r.sales_order_line_number) for r in once}
    assert len(keys) == len(once)
    assert set(conform.UNIFIED_LINE_COLUMNS) < set(once[0].asDict())


def test_merge_rewrites_only_the_buckets_of_changed_orders(spark, sf001, scratch):
    lines = merging.revision_lines(SalesWarehouse(spark, sf001))
    merging.store_fact(lines.where(F.col("revision_number") == 1), scratch)
    stored = os.path.join(scratch, f"{merging.FACT_TABLE}.parquet")

    def files():
        return {d: sorted(os.listdir(os.path.join(stored, d)))
                for d in os.listdir(stored) if d.startswith("bucket=")}

    before = files()
    order = lines.where(F.col("revision_number") == 1).first()["sales_order_number"]
    change = lines.where((F.col("sales_order_number") == order)).withColumns({
        "revision_number": F.lit(9), "order_quantity": F.lit(77)})
    merged = merging.merge_into(spark, scratch, change)
    assert {r.order_quantity for r in merged.where(
        F.col("sales_order_number") == order).collect()} == {77}
    after = files()
    assert len(before) > 1 and sum(before[d] != after[d] for d in before) == 1


def test_streaming_quarters_survive_restart(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split_sources(spark, odd, src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = seasonality.run_quarterly_revenue(spark, src, out, ck, files_per_trigger=3)
    assert_same_rows(first, odd, seasonality.STREAMING_QUARTERLY_REVENUE_SQL)
    again = seasonality.run_quarterly_revenue(spark, src, out, ck, files_per_trigger=3)
    assert_same_rows(again, odd, seasonality.STREAMING_QUARTERLY_REVENUE_SQL)


def test_streaming_ingest_quarantines_and_restarts(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split_sources(spark, odd, src, parts=3)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    got = ingest.run_ingest(spark, src, odd, out, ck, files_per_trigger=2)
    assert_same_rows(got, odd, ingest.STREAMING_SALES_INGEST_SQL)
    # a later file arrives; a restart ingests only it
    extra = readers.read_source(spark, odd, "fact_internet_sales").limit(50)
    extra.write.mode("append").parquet(os.path.join(src, "fact_internet_sales.parquet"))
    before = got.count()
    after = ingest.run_ingest(spark, src, odd, out, ck, files_per_trigger=2)
    rejected = ingest.quarantined_lines(spark, out)
    total = spark.read.parquet(os.path.join(src, "fact_internet_sales.parquet")).count() + \
        spark.read.parquet(os.path.join(src, "fact_reseller_sales.parquet")).count()
    assert after.count() + rejected.count() == total
    assert after.count() >= before
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "bad_order_date", "unknown_product", "unknown_party", "negative_quantity"}


def test_merge_keeps_the_highest_revision_whatever_the_arrival_order(spark, scratch):
    from decimal import Decimal
    import datetime as dt
    from orderstar.operators import merge as merge_ops
    schema = ("channel string, sales_order_number string, sales_order_line_number int, "
              "revision_number int, order_quantity int, sales_amount decimal(19,4), "
              "profit decimal(19,4), ship_date date")
    day = dt.date(2013, 1, 2)
    target = spark.createDataFrame([
        ("Internet", "SO1", 1, 2, 5, Decimal("50"), Decimal("5"), day),
        ("Internet", "SO1", 2, 1, 1, Decimal("10"), Decimal("1"), day),
        ("Internet", "SO1", 2, 1, 1, Decimal("10"), Decimal("1"), day),
    ], schema)
    late = spark.createDataFrame([
        ("Internet", "SO1", 1, 1, 4, Decimal("40"), Decimal("4"), day),   # older than stored
        ("Reseller", "SO1", 1, 3, 2, Decimal("20"), Decimal("2"), day),   # new line, same number
    ], schema)
    got = {(r.channel, r.sales_order_number, r.sales_order_line_number): r.revision_number
           for r in merge_ops.merge_revisions(target, late, merging.LINE_KEYS).collect()}
    assert got == {("Internet", "SO1", 1): 2, ("Internet", "SO1", 2): 1,
                   ("Reseller", "SO1", 1): 3}


def test_streaming_quarters_count_late_lines_of_old_quarters(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    internet = spark.read.parquet(os.path.join(odd, "fact_internet_sales.parquet"))
    reseller = spark.read.parquet(os.path.join(odd, "fact_reseller_sales.parquet"))
    recent = F.col("order_date_key") >= 20130101
    internet.where(recent).write.parquet(os.path.join(src, "fact_internet_sales.parquet"))
    reseller.write.parquet(os.path.join(src, "fact_reseller_sales.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = seasonality.run_quarterly_revenue(spark, src, out, ck)
    assert first.where((F.col("channel") == "Internet") & (F.col("year") < 2013)).count() == 0
    # lines of old quarters arrive later, in a new file
    internet.where(~recent | F.col("order_date_key").isNull()).write.mode("append").parquet(
        os.path.join(src, "fact_internet_sales.parquet"))
    final = seasonality.run_quarterly_revenue(spark, src, out, ck)
    assert_same_rows(final, odd, seasonality.STREAMING_QUARTERLY_REVENUE_SQL)
