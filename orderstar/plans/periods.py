"""Reports on days and periods: promotion validity and open orders.

Each function takes a Spark session and the folder of the source tables. The
``*_SQL`` constants state the same results in SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.functions import dates, measures
from orderstar.operators import conform, intervals
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import (
    DATE_FROM_KEY_SQL, DIMENSIONS_CTE, TRUSTED_LINES_CTE, with_ctes,
)
from orderstar.sources import schemas


def promotion_validity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion: lines inside and outside its period, and discount given outside."""
    w = SalesWarehouse(spark, source_dir)
    internet, reseller = (w.sources[t].select(
        "promotion_key", dates.date_from_key("order_date_key").alias("order_date"),
        measures.zero_filled("discount_amount", schemas.MONEY).alias("discount_amount"))
        for t in ("fact_internet_sales", "fact_reseller_sales"))
    lines = internet.union(reseller)
    return intervals.promotion_validity(lines, w.trusted["dim_promotion"].select(
        "promotion_key", "promotion_name", "start_date", "end_date"))


_PROMOTED_LINES_SQL = "\n  UNION ALL ".join(
    f"""SELECT promotion_key, {DATE_FROM_KEY_SQL.format(k='order_date_key')} AS order_date,
    COALESCE(discount_amount, 0) AS discount_amount FROM {table}"""
    for table in ("fact_internet_sales", "fact_reseller_sales"))

PROMOTION_VALIDITY_AUDIT_SQL = with_ctes(DIMENSIONS_CTE + f""",
lines AS (
  {_PROMOTED_LINES_SQL}
), days AS (
  SELECT order_date, COUNT(p.start_date) AS in_force
  FROM (SELECT DISTINCT order_date FROM lines WHERE order_date IS NOT NULL) d
  LEFT JOIN trusted_promotion p
    ON d.order_date BETWEEN p.start_date AND COALESCE(p.end_date, DATE '9999-12-31')
  GROUP BY order_date
), judged AS (
  SELECT COALESCE(p.promotion_key, l.promotion_key) AS promotion_key, p.promotion_name,
    l.order_date, l.discount_amount, d.in_force, l.discount_amount IS NOT NULL AS is_line,
    COALESCE(l.order_date BETWEEN p.start_date AND COALESCE(p.end_date, DATE '9999-12-31'),
             FALSE) AS inside
  FROM trusted_promotion p
  FULL JOIN lines l ON p.promotion_key IS NOT DISTINCT FROM l.promotion_key
  LEFT JOIN days d ON d.order_date = l.order_date
)""", """
SELECT promotion_key, promotion_name,
  COUNT(*) FILTER (inside) AS lines_inside,
  COUNT(*) FILTER (order_date IS NOT NULL AND NOT inside) AS lines_outside,
  COUNT(*) FILTER (is_line AND order_date IS NULL) AS undated_lines,
  CAST(COALESCE(SUM(discount_amount) FILTER (order_date IS NOT NULL AND NOT inside), 0)
       AS DECIMAL(38,4)) AS discount_outside,
  CAST(AVG(in_force) AS DOUBLE) AS mean_in_force
FROM judged GROUP BY promotion_key, promotion_name""")


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and channel: lines, and their value, ordered but not yet shipped."""
    w = SalesWarehouse(spark, source_dir)
    return intervals.open_lines_by_day(w.unified_lines, w.time_dim,
                                       [conform.INTERNET, conform.RESELLER])


OPEN_ORDER_BACKLOG_SQL = with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE, """
SELECT t.date, c.channel, COUNT(l.channel) AS open_lines,
  CAST(COALESCE(SUM(l.sales_amount), 0) AS DECIMAL(38,4)) AS open_value
FROM time_mart t CROSS JOIN (VALUES ('Internet'), ('Reseller')) AS c(channel)
LEFT JOIN unified_lines l ON l.channel = c.channel AND l.order_date <= t.date
  AND (l.ship_date > t.date OR l.ship_date IS NULL)
GROUP BY t.date, c.channel""")
