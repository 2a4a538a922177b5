"""Reports on how sales and buyers develop: levels of revenue, second orders, reach.

Each function takes a Spark session and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import conform, trends
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import DIMENSIONS_CTE, TRUSTED_LINES_CTE, with_ctes
from orderstar.sources import readers, sinks, storage

DAILY, MONTHLY = "buyers_by_day", "buyers_by_month"


def _calendar_lines(w: SalesWarehouse) -> DataFrame:
    """Unified lines ordered on a day of the published calendar."""
    return w.unified_lines.join(w.time_dim.select(F.col("date").alias("order_date")),
                                "order_date", "left_semi")


def revenue_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and category: the spans of weeks between shifts of the revenue level."""
    w = SalesWarehouse(spark, source_dir)
    return trends.revenue_levels(_calendar_lines(w), w.product_dim)


def repeat_purchase_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per income band: the share of customers without a second order after each wait."""
    w = SalesWarehouse(spark, source_dir)
    internet = _calendar_lines(w).where(F.col("channel") == conform.INTERNET)
    return trends.repeat_purchase_survival(internet, w.customer_dim)


REPEAT_PURCHASE_SURVIVAL_SQL = with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
order_days AS (
  SELECT DISTINCT party_key, order_date FROM unified_lines
  WHERE channel = 'Internet' AND party_key IS NOT NULL
    AND order_date IN (SELECT date FROM time_mart)
), waits AS (
  SELECT party_key, list_sort(list(order_date)) AS days FROM order_days GROUP BY party_key
), lengths AS (
  SELECT c.income_band, len(w.days) > 1 AS ended,
    CAST(COALESCE(w.days[2], (SELECT MAX(order_date) FROM order_days)) - w.days[1] AS INTEGER)
      AS days
  FROM waits w LEFT JOIN customer_mart c ON c.customer_key = w.party_key
), ends AS (
  SELECT income_band, days, COUNT(*) AS repeat_buyers FROM lengths WHERE ended GROUP BY ALL
), risks AS (
  SELECT e.income_band, e.days, COUNT(*) AS at_risk, any_value(e.repeat_buyers) AS repeat_buyers
  FROM ends e JOIN lengths l ON l.income_band IS NOT DISTINCT FROM e.income_band
    AND l.days >= e.days GROUP BY e.income_band, e.days
)""", """
SELECT a.income_band, a.days, any_value(a.at_risk) AS at_risk,
  any_value(a.repeat_buyers) AS repeat_buyers,
  product(1 - b.repeat_buyers / b.at_risk) AS waiting_share
FROM risks a JOIN risks b ON b.income_band IS NOT DISTINCT FROM a.income_band AND b.days <= a.days
GROUP BY a.income_band, a.days""")


def store_buyer_summaries(lines: DataFrame, folder: str) -> None:
    """Store the daily and monthly sketches of the buyers of ``lines``."""
    sinks.publish(trends.buyer_summaries(lines), folder, DAILY)
    sinks.publish(trends.monthly_summaries(
        readers.read_table(lines.sparkSession, folder, DAILY)), folder, MONTHLY)


def buyer_reach(spark: SparkSession, folder: str, ranges: DataFrame | None = None) -> DataFrame:
    """Estimated buyers in ``ranges`` (every range of whole months unless given), from the
    summaries in ``folder``."""
    daily, monthly = (readers.read_table(spark, folder, name) for name in (DAILY, MONTHLY))
    return trends.reach(daily, monthly, trends.month_ranges(monthly) if ranges is None else ranges)


def buyer_reach_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store summaries of all sales, then estimate the buyers of every range of months."""
    folder = storage.run_folder(spark, "reach")
    store_buyer_summaries(_calendar_lines(SalesWarehouse(spark, source_dir)), folder)
    return buyer_reach(spark, folder)
