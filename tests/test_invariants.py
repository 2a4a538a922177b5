"""Whole-table laws that hold whatever the data: totals carry over and
partitioning changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderstar.operators import analytics, conform
from orderstar.plans.model import SalesWarehouse


def test_abc_revenue_equals_fact_revenue(spark, odd):
    w = SalesWarehouse(spark, odd)
    fact_total = w.star_lines.where(F.col("product_key").isNotNull()).agg(
        F.sum("revenue")).first()[0]
    abc = w.abc
    assert abc.agg(F.sum("revenue")).first()[0] == fact_total
    assert abc.count() == w.star_lines.where(F.col("product_key").isNotNull()).select(
        "product_key").distinct().count()
    ranks = [r[0] for r in abc.select("rank").orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_seasonality_counts_every_dated_line(spark, odd):
    w = SalesWarehouse(spark, odd)
    dated = w.star_lines.where(F.col("order_date").isNotNull()).count()
    assert w.seasonality.agg(F.sum("line_count")).first()[0] == dated


def test_repartitioning_changes_nothing(spark, odd):
    w = SalesWarehouse(spark, odd)
    again = w.star_lines.repartition(17, "party_key")
    a = analytics.abc_curve(w.star_lines, w.product_dim)
    b = analytics.abc_curve(again, w.product_dim)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    k1 = conform.with_sale_key(w.unified_lines)
    k2 = conform.with_sale_key(w.unified_lines.repartition(11))
    assert k1.exceptAll(k2).count() == 0 and k2.exceptAll(k1).count() == 0


def test_union_keeps_every_line(spark, odd):
    w = SalesWarehouse(spark, odd)
    n = w.sources["fact_internet_sales"].count() + w.sources["fact_reseller_sales"].count()
    keys = w.unified.agg(F.count(F.lit(1)), F.min("sale_key"), F.max("sale_key"),
                         F.count_distinct("sale_key")).first()
    assert tuple(keys) == (n, 1, n, n)
