"""The watch on shipments: what it reports over several runs, and what it remembers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderstar.streaming import shipments


def day(n: int) -> dt.date:
    return dt.date(2013, 1, 1) + dt.timedelta(n)


def test_lines_are_reported_once_over_restarts(spark, scratch):
    # line i is ordered on day i and shipped 0, 5, 10 or 15 days later, some never or too early
    orders = [("Internet", f"SO{i}", 1, day(i), i, Decimal(i)) for i in range(90)]
    shipped = [(*o[:3], o[3] + dt.timedelta(-1 if i % 11 == 3 else i % 4 * 5))
               for i, o in enumerate(orders) if i % 7]
    want = {o[1] for i, o in enumerate(orders) if i % 7 == 0 or i % 11 == 3 or i % 4 == 3}

    def run(**options):
        rows = shipments.watch_shipments(spark, f"{scratch}/orders", f"{scratch}/shipments",
                                         f"{scratch}/watch", **options).collect()
        found = [r.sales_order_number for r in rows]
        assert len(found) == len(set(found)) and set(found) <= want
        return rows

    for start in (0, 45):
        for name, rows, schema in (("orders", orders, shipments.ORDER_SCHEMA),
                                   ("shipments", shipped, shipments.SHIPMENT_SCHEMA)):
            spark.createDataFrame([r for r in rows if (r[3] >= day(45)) == (start == 45)],
                                  schema).write.parquet(f"{scratch}/{name}/{start}")
        reported = {r.sales_order_number for r in run()}
        assert {f"SO{i}" for i in range(start + 30) if f"SO{i}" in want} <= reported
    # only orders that a shipment can still follow are remembered
    held = spark.read.format("statestore").option("joinSide", "left").load(
        f"{scratch}/watch/checkpoint")
    assert 0 < held.count() < 2 * shipments.WAIT_DAYS
    for _ in range(2):  # another run after the end changes nothing
        rows = run(end=True)
        assert {r.sales_order_number for r in rows} == want
    assert all(r.order_date == day(r.party_key) and r.sales_amount == r.party_key for r in rows)


def test_a_long_delivery_is_not_remembered_whole(spark, scratch):
    # 90 days in one delivery, each order shipped a day later; then one shipment for its last
    # order, and an order whose shipment came with the first delivery
    orders = [("Internet", f"SO{i}", 1, day(i), i, Decimal(i)) for i in range(91)]
    shipped = [(*o[:3], o[3] + dt.timedelta(1)) for o in orders]
    for n, taken, sent in ((0, orders[:90], [*shipped[:89], shipped[90]]),
                           (1, orders[90:], [shipped[89]])):
        spark.createDataFrame(taken, shipments.ORDER_SCHEMA).write.parquet(f"{scratch}/orders/{n}")
        spark.createDataFrame(sent, shipments.SHIPMENT_SCHEMA).write.parquet(
            f"{scratch}/shipments/{n}")
        found = shipments.watch_shipments(spark, f"{scratch}/orders", f"{scratch}/shipments",
                                          f"{scratch}/watch", end=n == 1)
        assert found.count() == 0
        if n == 0:
            held = [spark.read.format("statestore").option("joinSide", side).option(
                "batchId", 0).load(f"{scratch}/watch/checkpoint").count()
                for side in ("left", "right")]
            assert 0 < min(held) and max(held) < shipments.WAIT_DAYS
