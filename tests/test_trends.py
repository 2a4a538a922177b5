"""Revenue levels, second orders and reach, against exhaustive or exact versions."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from orderstar.operators import trends as ops
from orderstar.plans import trends
from orderstar.plans.model import SalesWarehouse
from tests.oracle import assert_same_rows


def day(n: int) -> dt.date:
    return dt.date(2012, 1, 1) + dt.timedelta(n)  # a Sunday


def test_survival_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(trends.repeat_purchase_survival(spark, folder), folder,
                         trends.REPEAT_PURCHASE_SURVIVAL_SQL)


def test_waits_for_a_second_order(spark):
    orders = [(1, 0), (1, 0), (1, 10), (1, 20), (2, 5), (2, 15), (3, 0), (3, 30), (4, 20), (5, 100),
              (6, 95), (None, 1)]
    lines = spark.createDataFrame([(k, day(d)) for k, d in orders] + [(7, None)],
                                  "party_key long, order_date date")
    customers = spark.createDataFrame([(k, "low") for k in range(1, 6)],
                                      "customer_key long, income_band string")
    found = sorted(map(tuple, ops.repeat_purchase_survival(lines, customers).collect()))
    # buyers 1 and 2 wait 10 days, 3 waits 30, 4 has waited 80 and 5 none; 6 is unknown
    assert found == [("low", 10, 4, 2, 0.5), ("low", 30, 2, 1, 0.25)]


def exhaustive_starts(values: list[float]) -> list[int]:
    n, best = len(values), None
    charge = 2 * math.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            parts = np.split(np.array(values, float), cuts)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + charge * (k + 1)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, [0, *cuts])
    return best[1]


def test_segments_equal_an_exhaustive_search():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 5, 8, 11):
        for _ in range(12):
            values = (rng.integers(0, 4, n) + 20 * (rng.random(n).cumsum() // 2)).tolist()
            starts = ops.segment_starts(np.array(values))
            assert starts == exhaustive_starts(values), values
            assert starts == ops.segment_starts(2 * np.array(values))
    assert ops.segment_starts(np.full(200, 0.1)) == [0]


def test_revenue_levels(spark):
    # ten weeks at about 100 a week, a week without sales among them, then ten at about 10
    lines = [("Internet", 1, day(7 * i + i % 7), 100 + i % 2) for i in range(10) if i != 4]
    lines += [("Internet", 2, day(7 * i), 10 + i % 3) for i in range(10, 20)]
    lines += [("Reseller", 9, day(6), 5), ("Reseller", 9, None, 5)]
    products = spark.createDataFrame([(1, "Bikes"), (2, "Bikes")],
                                     "product_key long, category string")
    found = ops.revenue_levels(spark.createDataFrame(
        lines, "channel string, product_key long, order_date date, sales_amount int"), products)
    rows = sorted(found.collect(), key=lambda r: (r.channel, r.first_week))
    assert [tuple(r)[:4] for r in rows[-2:]] == [
        ("Internet", "Bikes", day(70), day(133)), ("Reseller", None, day(0), day(0))]
    assert rows[-2].mean_revenue == pytest.approx(11.0) and rows[-2].change_pct < -80
    assert rows[0].first_week == day(0) and rows[0].change_pct is None


def test_reach_of_any_range(spark, sf001, scratch):
    lines = SalesWarehouse(spark, sf001).unified_lines.where("year BETWEEN 2010 AND 2014").cache()
    trends.store_buyer_summaries(lines, scratch)
    sales = [r for r in lines.select("channel", "order_date", "party_key").distinct().collect()
             if r.party_key is not None]
    some = [("Internet", dt.date(2012, 1, 15), dt.date(2013, 3, 2)), ("Reseller", day(3), day(9)),
            ("Internet", dt.date(2013, 2, 1), dt.date(2013, 2, 28)),
            ("Reseller", dt.date(2011, 5, 31), dt.date(2014, 1, 1))]
    chosen = spark.createDataFrame(some, "channel string, range_start date, range_end date")
    for ranges in (chosen, None):
        found = trends.buyer_reach(spark, scratch, ranges).collect()
        errors = []
        for row in found:
            exact = len({s.party_key for s in sales if s.channel == row.channel
                         and row.range_start <= s.order_date <= row.range_end})
            errors.append(abs(row.buyers - exact) / exact)
        assert max(errors) <= 0.1 and np.quantile(errors, 0.95) <= 0.05
    months = {(s.channel, s.order_date.year, s.order_date.month) for s in sales}
    per_channel = [sum(c == x for c, _, _ in months) for x in ("Internet", "Reseller")]
    assert len(found) == sum(n * (n + 1) // 2 for n in per_channel)
