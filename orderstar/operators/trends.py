"""Shifts in weekly revenue, the time to a second purchase, and the reach of periods."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.intervals import periods_of_days

SKETCH_BITS = 13  # 2**13 registers: estimates are off by 1.2% on average


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of a series begin that fit it best with one level each.

    The best cut has the least sum of squared distances to the segments' means plus
    a charge for each segment: 2 ln(n) times half the mean squared difference of
    neighbours. Every cut is considered, by way of the best ones of all shorter
    beginnings. Of equally good cuts, the one with the fewest segments is taken.
    """
    n = len(values)
    values = np.asarray(values, np.float64)
    scale = np.abs(values).max(initial=0) or 1.0  # the result does not depend on the unit
    values = values / scale
    values = values - values.mean()
    charge = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    sums, squares = (np.append(0, np.cumsum(v)) for v in (values, values ** 2))
    equal = 1e-12 * (squares[-1] + charge)  # rounding makes no segment
    cost, count, start = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        begin = np.arange(end)
        fit = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + fit + charge
        best = np.flatnonzero(total <= total.min() + equal)
        start[end] = best[count[best].argmin()]
        cost[end], count[end] = total[start[end]], count[start[end]] + 1
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def _levels(weeks: pd.DataFrame) -> pd.DataFrame:
    """The segments of one category's weeks, with their mean revenue."""
    weeks = weeks.sort_values("week")
    first = weeks["week"].iloc[0]
    places = ((weeks["week"] - first) // 7).to_numpy()
    revenue = np.zeros(places[-1] + 1)
    revenue[places] = weeks["revenue"]
    starts = segment_starts(revenue)
    means = [float(part.mean()) for part in np.split(revenue, starts[1:])]
    return pd.DataFrame({
        "channel": weeks["channel"].iloc[0], "category": weeks["category"].iloc[0],
        "first_week": [first + 7 * s for s in starts],
        "last_week": [first + 7 * (s - 1) for s in [*starts[1:], len(revenue)]],
        "mean_revenue": means,
        "change_pct": [None] + [(b - a) / a * 100 if a else None for a, b in zip(means, means[1:])]})


def revenue_levels(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The spans of weeks in which a category's weekly revenue kept its level, per channel.

    ``lines`` has channel, product_key, order_date and sales_amount; ``products`` has
    product_key and category. Weeks start on Sunday. A series has one row for each week
    of the calendar at most, so one task can hold it.
    """
    day = F.unix_date("order_date")
    week = day - F.pmod(day + 4, F.lit(7))  # day 0 was a Thursday
    weekly = lines.where("order_date IS NOT NULL").groupBy(
        "channel", "product_key", week.alias("week")).agg(F.sum("sales_amount").alias("revenue"))
    series = weekly.join(products.select("product_key", "category"), "product_key", "left").groupBy(
        "channel", "category", "week").agg(F.sum("revenue").cast("double").alias("revenue"))
    return series.groupBy("channel", "category").applyInPandas(
        _levels, "channel string, category string, first_week int, last_week int, "
                 "mean_revenue double, change_pct double").withColumns(
        {c: F.date_from_unix_date(c) for c in ("first_week", "last_week")})


def repeat_purchase_survival(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The share of buyers still without a second order day, by days since their first.

    ``lines`` has party_key and order_date; ``customers`` has customer_key and
    income_band. Buyers who have not come back yet count as at risk for as long as
    they have been waiting, up to the last order date of all.
    """
    days = lines.where("party_key IS NOT NULL AND order_date IS NOT NULL").select(
        "party_key", "order_date").distinct()
    in_order = Window.partitionBy("party_key").orderBy("order_date")
    first_two = days.withColumn("place", F.row_number().over(in_order)).where("place <= 2")
    last = days.select(F.max("order_date")).scalar()
    waits = first_two.groupBy("party_key").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("second"),
        (F.count(F.lit(1)) == 2).alias("ended")).select(
        "party_key", "ended", F.date_diff(F.when(F.col("ended"), F.col("second")).otherwise(last),
                                          "first").alias("days"))
    known = customers.select(F.col("customer_key").alias("party_key"), "income_band")
    # a few rows for each length of a wait from here on
    lengths = waits.join(known, "party_key", "left").groupBy("income_band", "days").agg(
        F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("repeat_buyers"))
    longer = Window.partitionBy("income_band").orderBy(F.desc("days")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy("income_band").orderBy("days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("repeat_buyers > 0")
    return at_risk.select(
        "income_band", "days", "at_risk", "repeat_buyers",
        F.product(1 - F.col("repeat_buyers") / F.col("at_risk")).over(shorter).alias("waiting_share"))


def buyer_summaries(lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """A mergeable sketch of the buyers of every day and every month, per channel.

    ``lines`` has channel, party_key and order_date.
    """
    daily = lines.where("party_key IS NOT NULL AND order_date IS NOT NULL").groupBy(
        "channel", F.col("order_date").alias("day")).agg(
        F.hll_sketch_agg("party_key", bits).alias("buyers"))
    return daily.select("channel", "day", F.col("day").alias("until"), "buyers")


def monthly_summaries(daily: DataFrame) -> DataFrame:
    """The sketches of ``buyer_summaries`` united by month."""
    month = F.trunc("day", "month")
    return daily.groupBy("channel", month.alias("day")).agg(
        F.hll_union_agg("buyers").alias("buyers")).select(
        "channel", "day", F.last_day("day").alias("until"), "buyers")


def reach(daily: DataFrame, monthly: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated buyers in each of ``ranges`` (channel, range_start, range_end), from
    sketches alone: those of the months that lie within, and of the days around them."""
    periods = ranges.select(F.col("channel").alias("_channel"), "range_start", "range_end",
                            F.col("range_start").alias("first_day"),
                            F.col("range_end").alias("last_day"))
    month, end = F.trunc("day", "month"), F.last_day("day")
    whole = (month >= F.col("range_start")) & (end <= F.col("range_end"))
    parts = [periods_of_days(side, periods).where((F.col("channel") == F.col("_channel")) & kept)
             .select("channel", "range_start", "range_end", "buyers")
             for side, kept in ((monthly, whole), (daily, ~whole))]
    return parts[0].union(parts[1]).groupBy("channel", "range_start", "range_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def month_ranges(monthly: DataFrame) -> DataFrame:
    """Every range from the first day of a month to the last of the same or a later one,
    where both have sales in the channel."""
    ends = monthly.select("channel", F.col("until").alias("range_end"))
    return monthly.select("channel", F.col("day").alias("range_start")).join(ends, "channel").where(
        "range_end >= range_start")
