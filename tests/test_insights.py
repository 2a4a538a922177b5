"""Growth, basket, buyer, cube and forecast reports: their SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.operators import insights as ops
from orderstar.plans import audits, insights
from orderstar.plans.model import SalesWarehouse
from tests.oracle import assert_same_rows

CASES = [
    ("reseller_order_frequency_check", insights.RESELLER_ORDER_FREQUENCY_CHECK_SQL),
    ("product_affinity", insights.PRODUCT_AFFINITY_SQL),
    ("growth_drivers", insights.GROWTH_DRIVERS_SQL),
    ("dashboard_sales_cube", insights.DASHBOARD_SALES_CUBE_SQL),
    ("buyer_rfm_scores", insights.BUYER_RFM_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_insight_matches_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same_rows(getattr(insights, name)(spark, folder), folder, sql)


def test_reconciliation_matches_sql(spark, odd):
    assert_same_rows(audits.layer_reconciliation(spark, odd), odd, audits.LAYER_RECONCILIATION_SQL)


def _calendar(spark):
    return spark.sql("SELECT explode(sequence(DATE'2010-01-01', DATE'2014-12-31')) AS date")


def test_stale_order_frequencies(spark):
    day = dt.date(2012, 1, 1)
    orders = [(1, 0), (1, 0), (1, 90), (1, 182),  # about quarterly, with a repeated line
              (2, 0), (2, 30), (2, 60),           # monthly
              (3, 0), (5, 0), (5, 100)]
    lines = spark.createDataFrame([(k, day + dt.timedelta(d)) for k, d in orders] + [(1, None)],
                                  "reseller_key long, order_date date")
    resellers = spark.createDataFrame([(1, "Q"), (2, "A"), (3, "Q"), (4, "S"), (5, "q")],
                                      "reseller_key long, order_frequency string")
    got = {r[0]: tuple(r[2:]) for r in
           ops.reseller_order_frequency(lines, resellers, _calendar(spark)).collect()}
    assert got == {1: (3, 91.0, 91, False), 2: (3, 30.0, 365, True), 3: (1, None, 91, None),
                   4: (0, None, 182, None), 5: (2, 100.0, None, None)}


def test_pairs_of_products_in_one_order(spark):
    rows = [("Internet", "a", 1), ("Internet", "a", 2), ("Internet", "a", 2), ("Internet", "b", 1),
            ("Internet", "b", 2), ("Internet", "b", 3), ("Internet", "c", 1), ("Internet", "d", None),
            ("Reseller", "a", 3)]
    lines = spark.createDataFrame(rows, "channel string, sales_order_number string, product_key long")
    got = {tuple(r[1:6]): (round(r.support_pct, 3), round(r.lift, 3))
           for r in ops.product_affinity(lines).collect()}
    assert got == {(1, 2, 2, 3, 2): (66.667, 1.0), (1, 3, 1, 3, 1): (33.333, 1.0),
                   (2, 3, 1, 2, 1): (33.333, 1.5)}


def test_cube_of_no_lines_has_a_grand_total(spark, sf001):
    w = SalesWarehouse(spark, sf001)
    rows = ops.sales_cube(w.star_lines.limit(0), w.product_dim, w.territory_dim).collect()
    assert [(r.grouped_by, r.line_count, r.order_count, r.revenue, r.weighted_margin_pct)
            for r in rows] == [("", 0, 0, Decimal(0), None)]


def test_forecast_is_the_least_squares_fit(spark, sf001):
    def forecast(lines):
        return {(r.year, r.month): r.forecast_revenue for r in
                ops.revenue_forecast(lines, _calendar(spark)).collect()}

    rng = np.random.default_rng(1)
    months = [i for i in range(29) if i != 7]  # from March 2011; one month has no lines
    amounts = {i: round(float(rng.uniform(10, 900)), 2) for i in months}
    rows = [("Internet", dt.date(2011 + (2 + i) // 12, (2 + i) % 12 + 1, 5), Decimal(str(a)))
            for i, a in amounts.items()] + [("Reseller", dt.date(2012, 1, 1), Decimal(5))]
    lines = spark.createDataFrame(rows, "channel string, order_date date, sales_amount decimal(19,4)")
    lines = lines.withColumns({"year": F.year("order_date"), "month": F.month("order_date")})

    def design(t):
        return np.column_stack([np.eye(12)[(t + 2) % 12], t])

    history = np.arange(29)
    fit = np.linalg.lstsq(design(history), [amounts.get(i, 0.0) for i in history], rcond=None)[0]
    ahead = np.arange(29, 41)
    want = {(2011 + (2 + i) // 12, (2 + i) % 12 + 1): v for i, v in
            zip(ahead.tolist(), design(ahead) @ fit)}
    got = forecast(lines)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
    w = SalesWarehouse(spark, sf001)
    per_channel = ops.revenue_forecast(w.unified_lines, w.time_dim).groupBy("channel").count()
    assert {r["count"] for r in per_channel.collect()} == {12}
