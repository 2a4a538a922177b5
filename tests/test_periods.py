"""Promotion validity and open orders: their SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderstar.operators import intervals
from orderstar.plans import periods
from tests.oracle import assert_same_rows

CASES = [("promotion_validity_audit", periods.PROMOTION_VALIDITY_AUDIT_SQL),
         ("open_order_backlog", periods.OPEN_ORDER_BACKLOG_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert_same_rows(getattr(periods, name)(spark, folder), folder, sql)


def day(n: int) -> dt.date:
    return dt.date(2012, 1, 1) + dt.timedelta(n)


def test_promotion_periods(spark):
    promotions = spark.createDataFrame(
        [(1, "open", day(0), None), (2, "short", day(10), day(19)), (3, "reversed", day(9), day(5)),
         (4, "unused", day(500), day(900))],
        "promotion_key long, promotion_name string, start_date date, end_date date")
    lines = spark.createDataFrame(
        [(1, day(-1), 1), (1, day(0), 2), (1, day(400), 4),
         (2, day(9), 8), (2, day(10), 16), (2, day(19), 32), (2, day(20), 64), (2, None, 128),
         (3, day(7), 256), (9, day(12), 512), (None, None, 1)],
        "promotion_key long, order_date date, discount_amount int")
    found = intervals.promotion_validity(lines, promotions)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        1: ("open", 2, 1, 0, Decimal(1), 2 / 3),
        2: ("short", 2, 2, 1, Decimal(72), 6 / 4),  # 1, 2, 2 and 1 promotions in force
        3: ("reversed", 0, 1, 0, Decimal(256), 1.0),
        4: ("unused", 0, 0, 0, Decimal(0), None),
        9: (None, 0, 1, 0, Decimal(512), 2.0),
        None: (None, 0, 0, 1, Decimal(0), None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and "_bin" in plan


def test_open_lines(spark):
    calendar = spark.createDataFrame([(day(n),) for n in range(5)], "date date")
    lines = spark.createDataFrame(
        [("Internet", day(1), day(3), 10), ("Internet", day(1), day(1), 20),
         ("Internet", day(2), day(0), 20), ("Internet", day(-9), day(1), 40),
         ("Internet", day(3), None, 80), ("Internet", None, day(4), 160),
         ("Internet", day(9), None, 5), ("Internet", day(2), day(99), 1)],
        "channel string, order_date date, ship_date date, sales_amount int")
    found = intervals.open_lines_by_day(lines, calendar, ["Internet", "Reseller"]).collect()
    assert sorted((r.date, r.open_lines, int(r.open_value)) for r in found
                  if r.channel == "Internet") == [
        (day(0), 1, 40), (day(1), 1, 10), (day(2), 2, 11), (day(3), 2, 81), (day(4), 2, 81)]
    assert [(r.open_lines, r.open_value) for r in found if r.channel == "Reseller"] == [(0, 0)] * 5
