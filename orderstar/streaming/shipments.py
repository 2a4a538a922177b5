"""Order lines that were not shipped in time, found by joining two event streams.

Order and shipment events arrive as files in two folders. Each order waits for a
shipment of its line for a number of days. Watermarks on both streams tell when no
such shipment can come any more: then the line is reported, once, and forgotten. So
the state holds the orders and shipments of about one wait, however long the
streams run. The checkpoint makes a restart go on where the last run stopped.

A delivery may span far more than a wait. Most of its orders are shipped in the same
delivery, so these are matched by a plain join first. Only events that can still matter
to others enter the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources import readers, sinks

LINE = ["channel", "sales_order_number", "sales_order_line_number"]
_LINE_TYPES = "channel string, sales_order_number string, sales_order_line_number int"
ORDER_SCHEMA = f"{_LINE_TYPES}, order_date date, party_key bigint, sales_amount decimal(19,4)"
SHIPMENT_SCHEMA = f"{_LINE_TYPES}, ship_date date"
WAIT_DAYS, LATE_DAYS = 10, 1
_LAST_DAY = "9000-01-01"


def _instant(day: str) -> Column:
    """Midnight UTC of a day, so that no clock change shortens a wait."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def _events(spark: SparkSession, folder: str, closing: str, schema: str, day: str,
            late_days: int) -> DataFrame:
    streams = [spark.readStream.schema(schema).parquet(path)
               for path in (f"{folder}/*.parquet", f"{closing}/*")]
    return streams[0].union(streams[1]).withColumn("_at", _instant(day)).withWatermark(
        "_at", f"{late_days} days")


def unshipped(orders: DataFrame, shipments: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Streamed orders without a shipment from their own day to ``wait_days`` later.

    Both streams carry their instants in ``_at``, with watermarks.
    """
    wait = F.expr(f"INTERVAL '{wait_days}' DAY")
    o, s = orders.alias("o"), shipments.alias("s")
    in_time = (F.col("s._at") >= F.col("o._at")) & (F.col("s._at") <= F.col("o._at") + wait)
    same_line = [F.col(f"o.{c}") == F.col(f"s.{c}") for c in LINE]
    return o.join(s, [*same_line, in_time], "left_outer").where("s._at IS NULL").select(
        "o.*").drop("_at")


def unsettled(orders: DataFrame, shipments: DataFrame, before: tuple, latest: tuple,
              wait_days: int = WAIT_DAYS, late_days: int = LATE_DAYS
              ) -> tuple[DataFrame, DataFrame]:
    """The events of one delivery that earlier or later ones may still be matched with.

    ``before`` and ``latest`` are the last order day and ship day of all events before the
    delivery, and up to its end. Left out are orders shipped in time within the delivery,
    and shipments too late for any order before it and too early for any after it.
    Events of the last day stay, as they tell how far the streams have come.
    """
    o, s = orders.alias("o"), shipments.alias("s")
    in_time = F.col("s.ship_date").between(F.col("o.order_date"),
                                           F.date_add("o.order_date", wait_days))
    same_line = [F.col(f"o.{c}") == F.col(f"s.{c}") for c in LINE]
    waiting = o.join(s, [*same_line, in_time, F.col("o.order_date") < F.lit(latest[0])],
                     "left_anti")
    if None in latest:  # one stream has yet to begin, so no event is late
        return waiting, shipments
    needed = F.col("ship_date") >= F.lit(min(latest) - dt.timedelta(late_days))
    if before[0]:
        needed |= F.col("ship_date") <= F.lit(before[0] + dt.timedelta(wait_days))
    return waiting, shipments.where(needed)


def _settle_deliveries(spark: SparkSession, orders_dir: str, shipments_dir: str, work: str,
                       wait_days: int, late_days: int) -> None:
    """Take in new files of both folders and store their ``unsettled`` events, one table for
    each delivery, in ``orders`` and ``shipments`` below ``work``."""
    orders, shipped = (
        spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/*").withColumn(
            "is_order", F.lit(schema == ORDER_SCHEMA))
        for folder, schema in ((orders_dir, ORDER_SCHEMA), (shipments_dir, SHIPMENT_SCHEMA)))

    def settle(events: DataFrame, delivery: int) -> None:
        before = (None, None)
        if delivery:
            before = tuple(readers.read_table(
                events.sparkSession, f"{work}/latest", str(delivery - 1)).first())
        days = events.agg(F.max("order_date").alias("order_date"),
                          F.max("ship_date").alias("ship_date"))
        latest = tuple(max(filter(None, pair), default=None) for pair in zip(before, days.first()))
        sides = unsettled(events.where("is_order").drop("is_order", "ship_date"),
                          events.where("NOT is_order").select(*LINE, "ship_date"),
                          before, latest, wait_days, late_days)
        for name, side in zip(("orders", "shipments"), sides):
            sinks.publish(side, f"{work}/{name}", str(delivery))
        sinks.publish(days.select(*[F.lit(day).cast("date").alias(c) for c, day in zip(
            days.columns, latest)]), f"{work}/latest", str(delivery))

    (orders.unionByName(shipped, allowMissingColumns=True).writeStream.foreachBatch(settle)
     .option("checkpointLocation", f"{work}/deliveries").trigger(availableNow=True).start()
     .awaitTermination())


def watch_shipments(spark: SparkSession, orders_dir: str, shipments_dir: str, work_dir: str,
                    wait_days: int = WAIT_DAYS, late_days: int = LATE_DAYS,
                    end: bool = False) -> DataFrame:
    """Take in all events that have arrived, then stop; return every line reported so far.

    Files lie in folders below ``orders_dir`` (``ORDER_SCHEMA``) and ``shipments_dir``
    (``SHIPMENT_SCHEMA``), and events may come up to ``late_days`` days later than
    newer ones. ``work_dir`` keeps the reports and the checkpoint between runs.
    ``end`` ends both streams, and with them every wait: later events are ignored.
    """
    work = work_dir.rstrip("/")
    _settle_deliveries(spark, orders_dir, shipments_dir, work, wait_days, late_days)
    sides = []
    for name, schema, day in (("orders", ORDER_SCHEMA, "order_date"),
                              ("shipments", SHIPMENT_SCHEMA, "ship_date")):
        closing = f"{work}/end-of-{name}"
        nothing = spark.createDataFrame([], schema)
        nothing.write.mode("ignore").parquet(f"{closing}/none")
        if end:
            # an order long after all others, which is shipped at once, ends the other waits
            values = {day: F.to_date(F.lit(_LAST_DAY)), "sales_order_line_number": F.lit(0)}
            last = spark.range(1).select(*[
                values.get(f.name, F.lit("") if f.name in LINE else F.lit(None)).cast(f.dataType)
                .alias(f.name) for f in nothing.schema.fields])
            last.write.mode("ignore").parquet(f"{closing}/last")
        sides.append(_events(spark, f"{work}/{name}", closing, schema, day, late_days))
    (unshipped(*sides, wait_days).writeStream.outputMode("append")
     .option("checkpointLocation", f"{work}/checkpoint")
     .format("parquet").trigger(availableNow=True).start(f"{work}/reported")
     .awaitTermination())
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{work}/reported")
