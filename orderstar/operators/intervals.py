"""Matching days with periods: a join by bins of days, and a sweep over period ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_DAYS = 32


def _bin(day: Column, bin_days: int) -> Column:
    return F.floor(F.unix_date(day) / bin_days)


def periods_of_days(days: DataFrame, periods: DataFrame, bin_days: int = BIN_DAYS) -> DataFrame:
    """Each row of ``days`` (day and others) with each of ``periods`` (first_day, last_day
    and others) that holds its day.

    A period holds both its first and last day; without a last day it never ends, and
    one that ends before it starts holds none. Days and periods meet in the bins of
    ``bin_days`` days that they touch, so neither side is compared with all of the
    other. A pair shares one bin only: that of its day.
    """
    first, last = (days.select(f(_bin(F.col("day"), bin_days))).scalar() for f in (F.min, F.max))
    binned = periods.where("last_day IS NULL OR last_day >= first_day").withColumns({
        "_from": F.greatest(_bin(F.col("first_day"), bin_days), first),
        "_to": F.least(_bin(F.col("last_day"), bin_days), last)}).where("_from <= _to")
    binned = binned.withColumn("_bin", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
    return (days.withColumn("_bin", _bin(F.col("day"), bin_days)).join(binned, "_bin")
            .where("day >= first_day AND (last_day IS NULL OR day <= last_day)").drop("_bin"))


def promotion_validity(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Whether the sales of every promotion fall into its period.

    ``lines`` has promotion_key, order_date and discount_amount; ``promotions`` has
    promotion_key, promotion_name, start_date and end_date. The lines are reduced to one
    row per promotion and day before anything is joined. Promotions without lines and
    unknown ones on lines are included; null is a key like any other.
    """
    daily = lines.groupBy("promotion_key", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("discount_amount").alias("discount"))
    days = daily.where("day IS NOT NULL").select("day").distinct()
    in_force = periods_of_days(days, promotions.select(
        F.col("start_date").alias("first_day"), F.col("end_date").alias("last_day"))).groupBy(
        "day").agg(F.count(F.lit(1)).alias("in_force"))
    dated = daily.join(in_force, "day", "left").withColumnRenamed("promotion_key", "line_key")
    both = promotions.join(dated, F.col("promotion_key").eqNullSafe(F.col("line_key")), "full")
    inside = F.coalesce((F.col("day") >= F.col("start_date"))
                        & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))),
                        F.lit(False))
    outside = F.col("day").isNotNull() & ~inside

    def total(condition: Column, value: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))

    on_days = F.sum(F.when(F.col("day").isNotNull(), F.col("n")))
    return both.groupBy(F.coalesce("promotion_key", "line_key").alias("promotion_key"),
                        "promotion_name").agg(
        total(inside).alias("lines_inside"), total(outside).alias("lines_outside"),
        total(F.col("day").isNull()).alias("undated_lines"),
        total(outside, "discount").cast("decimal(38,4)").alias("discount_outside"),
        (F.sum(F.when(F.col("day").isNotNull(), F.col("n") * F.coalesce("in_force", F.lit(0))))
         / on_days).alias("mean_in_force"))


def open_lines_by_day(lines: DataFrame, calendar: DataFrame, channels: list[str]) -> DataFrame:
    """Lines ordered but not yet shipped at the end of every day of ``calendar`` (date).

    A line of ``lines`` (channel, order_date, ship_date, sales_amount) adds itself on its
    order day and takes itself away on its shipping day. These changes are summed per
    day, then over the days: the work grows with the lines, not with how long they wait.
    """
    lines = lines.where("order_date IS NOT NULL AND (ship_date IS NULL OR ship_date > order_date)")
    changes = [lines.groupBy("channel", F.col(day).alias("date")).agg(
        (F.count(F.lit(1)) * sign).alias("lines"), (F.sum("sales_amount") * sign).alias("value"))
        for day, sign in (("order_date", 1), ("ship_date", -1))]
    days = calendar.select(F.explode(F.array(*map(F.lit, channels))).alias("channel"), "date",
                           F.lit(0).alias("lines"), F.lit(0).alias("value"))
    daily = (changes[0].union(changes[1].where("date IS NOT NULL"))
             .withColumn("shown", F.lit(False)).union(days.withColumn("shown", F.lit(True)))
             .groupBy("channel", "date").agg(F.sum("lines").alias("lines"),
                                             F.sum("value").alias("value"),
                                             F.max("shown").alias("shown")))
    # one row for each day and channel
    so_far = Window.partitionBy("channel").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date", "channel", F.sum("lines").over(so_far).alias("open_lines"),
        F.sum("value").over(so_far).cast("decimal(38,4)").alias("open_value"), "shown"
    ).where("shown").drop("shown")
