"""Growth, basket, buyer and forecast reports, and the dashboard's cube.

Each function takes a Spark session and the folder of the source tables. The
``*_SQL`` constants state the same results in SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.operators import insights
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import (
    DIMENSIONS_CTE, STAR_LINES_CTE, TRUSTED_LINES_CTE, with_ctes,
)
from orderstar.sources import readers, sinks, storage

CUBE_TABLE = "analytics_cubo_vendas"


def reseller_order_frequency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resellers whose declared order frequency no longer fits their orders."""
    w = SalesWarehouse(spark, source_dir)
    return insights.reseller_order_frequency(w.reseller_lines, w.sources["dim_reseller"],
                                             w.time_dim)


RESELLER_ORDER_FREQUENCY_CHECK_SQL = with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
order_days AS (
  SELECT DISTINCT reseller_key, order_date FROM reseller_lines
  WHERE order_date IN (SELECT date FROM time_mart)
), gaps AS (
  SELECT reseller_key, date_diff('day', lag(order_date) OVER (
    PARTITION BY reseller_key ORDER BY order_date), order_date) AS gap
  FROM order_days
), per_reseller AS (
  SELECT reseller_key, COUNT(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_gap_days
  FROM gaps GROUP BY reseller_key
), compared AS (
  SELECT r.reseller_key, r.order_frequency, COALESCE(g.order_days, 0) AS order_days,
    g.median_gap_days,
    CASE r.order_frequency WHEN 'A' THEN 365 WHEN 'S' THEN 182 WHEN 'Q' THEN 91 END
      AS expected_gap_days
  FROM dim_reseller r LEFT JOIN per_reseller g ON r.reseller_key = g.reseller_key
)""", """
SELECT *, greatest(median_gap_days / expected_gap_days, expected_gap_days / median_gap_days) > 1.5
  AND median_gap_days IS NOT NULL AND expected_gap_days IS NOT NULL AS is_stale
FROM compared WHERE median_gap_days IS NOT NULL AND expected_gap_days IS NOT NULL
UNION ALL
SELECT *, NULL FROM compared WHERE median_gap_days IS NULL OR expected_gap_days IS NULL""")


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in one order, per channel."""
    return insights.product_affinity(SalesWarehouse(spark, source_dir).unified_lines)


PRODUCT_AFFINITY_SQL = with_ctes(TRUSTED_LINES_CTE + """,
baskets AS (
  SELECT channel, sales_order_number, list_sort(list(DISTINCT product_key)) AS products
  FROM unified_lines WHERE product_key IS NOT NULL GROUP BY channel, sales_order_number
), items AS (
  SELECT channel, products, unnest(products) AS product FROM baskets
), single AS (
  SELECT channel, product, COUNT(*) AS n FROM items GROUP BY channel, product
), pairs AS (
  SELECT channel, product_a, product_b, COUNT(*) AS baskets_both
  FROM (SELECT channel, product AS product_a, unnest(products) AS product_b FROM items)
  WHERE product_a < product_b GROUP BY channel, product_a, product_b
), totals AS (
  SELECT channel, COUNT(*) AS n FROM baskets GROUP BY channel
)""", """
SELECT p.channel, product_a, product_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b,
  baskets_both / t.n * 100 AS support_pct,
  CAST(baskets_both AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN totals t ON p.channel = t.channel
JOIN single a ON p.channel = a.channel AND p.product_a = a.product
JOIN single b ON p.channel = b.channel AND p.product_b = b.product""")


def growth_drivers(spark: SparkSession, source_dir: str, y0: int = 2011,
                   y1: int = 2013) -> DataFrame:
    """What drove revenue from ``y0`` to ``y1``: new and lost products, volume, price."""
    w = SalesWarehouse(spark, source_dir)
    return insights.growth_drivers(w.unified_lines, w.trusted["dim_product"], y0, y1)


GROWTH_DRIVERS_SQL = with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
named AS (
  SELECT l.channel, p.category_name,
    CASE WHEN p.product_alternate_key IS NOT NULL THEN 'a' || p.product_alternate_key
         ELSE 'k' || COALESCE(CAST(l.product_key AS VARCHAR), '') END AS product,
    l.year, l.order_quantity, l.sales_amount
  FROM unified_lines l LEFT JOIN trusted_product p ON l.product_key = p.product_key
  WHERE l.year IN (2011, 2013)
), products AS (
  SELECT channel, category_name, product,
    COALESCE(SUM(order_quantity) FILTER (WHERE year = 2011), 0) AS q0,
    COALESCE(SUM(order_quantity) FILTER (WHERE year = 2013), 0) AS q1,
    COALESCE(SUM(sales_amount) FILTER (WHERE year = 2011), 0) AS r0,
    COALESCE(SUM(sales_amount) FILTER (WHERE year = 2013), 0) AS r1
  FROM named GROUP BY channel, category_name, product
), split AS (
  SELECT channel, category_name, SUM(r0) AS revenue_y0, SUM(r1) AS revenue_y1,
    COALESCE(SUM(r0) FILTER (WHERE q0 <= 0 OR q1 <= 0), 0) AS lost_revenue,
    COALESCE(SUM(r1) FILTER (WHERE q0 <= 0 OR q1 <= 0), 0) AS new_revenue,
    COALESCE(SUM(CAST(q1 AS DOUBLE) * CAST(r0 AS DOUBLE) / CAST(q0 AS DOUBLE))
             FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS v
  FROM products GROUP BY channel, category_name
)""", """
SELECT channel, category_name, revenue_y0, revenue_y1, lost_revenue, new_revenue,
  CASE WHEN revenue_y0 <> lost_revenue
       THEN v / CAST(revenue_y0 - lost_revenue AS DOUBLE) * 100 END AS volume_index,
  CASE WHEN v <> 0 THEN CAST(revenue_y1 - new_revenue AS DOUBLE) / v * 100 END AS price_index
FROM split""")


def publish_sales_cube(spark: SparkSession, source_dir: str, mart_dir: str) -> DataFrame:
    """Publish the dashboard's cube into ``mart_dir``, replacing an earlier one."""
    w = SalesWarehouse(spark, source_dir)
    cube = insights.sales_cube(w.star_lines, w.product_dim, w.territory_dim)
    sinks.publish(cube, mart_dir, CUBE_TABLE)
    return readers.read_table(spark, mart_dir, CUBE_TABLE)


def dashboard_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's cube, published into a fresh run folder and read back."""
    return publish_sales_cube(spark, source_dir, storage.run_folder(spark, "cube"))


DASHBOARD_SALES_CUBE_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
located AS (
  SELECT f.*, p.category, t.country FROM star_lines f
  LEFT JOIN product_mart p ON f.product_key = p.product_key
  LEFT JOIN territory_mart t ON f.territory_key = t.territory_key
  WHERE f.order_date IS NOT NULL
)""", """
SELECT concat_ws(',', CASE WHEN GROUPING(year) = 0 THEN 'year' END,
    CASE WHEN GROUPING(channel) = 0 THEN 'channel' END,
    CASE WHEN GROUPING(category) = 0 THEN 'category' END,
    CASE WHEN GROUPING(country) = 0 THEN 'country' END) AS grouped_by,
  year, channel, category, country, COUNT(*) AS line_count,
  COUNT(DISTINCT channel || ':' || order_number) AS order_count,
  COUNT(DISTINCT channel || ':' || party_key) AS buyer_count,
  SUM(revenue) AS revenue, SUM(profit) AS profit,
  CASE WHEN SUM(revenue) <> 0
       THEN CAST(SUM(profit) AS DOUBLE) / CAST(SUM(revenue) AS DOUBLE) * 100 END
    AS weighted_margin_pct
FROM located GROUP BY CUBE (year, channel, category, country)""")


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer and reseller scored by recency, frequency and revenue."""
    w = SalesWarehouse(spark, source_dir)
    return insights.buyer_scores(w.unified_lines, w.time_dim)


def _score_sql(name: str, value: str) -> str:
    return f"""CAST(1 + (5 * (rank() OVER (PARTITION BY channel ORDER BY {value}) - 1))
    // COUNT(*) OVER (PARTITION BY channel) AS INTEGER) AS {name}_score"""


BUYER_RFM_SCORES_SQL = with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
buyers AS (
  SELECT channel, party_key, MAX(order_date) AS last_order_date,
    COUNT(DISTINCT sales_order_number) AS order_count, SUM(sales_amount) AS revenue
  FROM unified_lines
  WHERE party_key IS NOT NULL AND order_date IN (SELECT date FROM time_mart)
  GROUP BY channel, party_key
)""", f"""
SELECT *, {_score_sql('recency', 'last_order_date')}, {_score_sql('frequency', 'order_count')},
  {_score_sql('monetary', 'revenue')}
FROM buyers""")


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next twelve months' revenue per channel, from trend and season."""
    w = SalesWarehouse(spark, source_dir)
    return insights.revenue_forecast(w.unified_lines, w.time_dim)
