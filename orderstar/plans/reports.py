"""Analytic reports over the star schema, one function per report.

Each report function takes a Spark session and the folder of the eleven
source tables and returns a lazy DataFrame. The ``*_SQL`` constants state the
same results in SQL over the source tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import analytics, conform
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import (
    ABC_CTE, DATE_FROM_KEY_SQL, DIMENSIONS_CTE, STAR_CTE, STAR_LINES_CTE, round_half_even_sql,
    with_ctes,
)
from orderstar.sources import schemas


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) <> 0 THEN CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) * 100 END"


def _sum(c: str, alias: str | None = None) -> str:
    return f"CAST(SUM({c}) AS DECIMAL(38,4)) AS {alias or c}"


# --- ABC ---------------------------------------------------------------------------

def abc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold products ranked by revenue with their A/B/C class."""
    return SalesWarehouse(spark, source_dir).abc


ABC_CURVE_SQL = with_ctes(ABC_CTE, "SELECT * FROM abc")


def abc_class_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, revenue and summed share per ABC class."""
    return analytics.abc_class_summary(SalesWarehouse(spark, source_dir).abc)


ABC_CLASS_SUMMARY_SQL = with_ctes(ABC_CTE, f"""
SELECT abc_class, COUNT(*) AS product_count, {_sum('revenue')},
  {round_half_even_sql('SUM(share_pct)')} AS share_pct
FROM abc GROUP BY abc_class""")


def abc_published_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, revenue and mean cumulative share per ABC class, ordered by class."""
    return analytics.abc_published_summary(SalesWarehouse(spark, source_dir).abc)


ABC_PUBLISHED_SUMMARY_SQL = with_ctes(ABC_CTE, f"""
SELECT abc_class, COUNT(*) AS product_count, {_sum('revenue')},
  AVG(cum_share_pct) AS mean_cum_share_pct
FROM abc GROUP BY abc_class ORDER BY abc_class""")


def abc_catalog_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the product catalogue in each ABC class."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.abc_catalog_share(w.abc, w.product_dim)


ABC_CATALOG_SHARE_SQL = with_ctes(ABC_CTE, f"""
SELECT abc_class, COUNT(*) AS product_count,
  (SELECT COUNT(*) FROM product_mart) AS catalog_count,
  {_pct('COUNT(*)', '(SELECT COUNT(*) FROM product_mart)')} AS catalog_share_pct
FROM abc GROUP BY abc_class""")


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products with name and category."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.top_products(w.star_lines, w.product_dim, n)


TOP_PRODUCTS_SQL = with_ctes(ABC_CTE, """
SELECT rank, product_key, revenue, product_name, category, subcategory
FROM abc WHERE rank <= 10""")


# --- Seasonality and headline figures --------------------------------------------

def quarterly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit, lines and mean line ratios per year, quarter and channel."""
    return SalesWarehouse(spark, source_dir).seasonality


_SEASONALITY_BODY = f"""
SELECT year, quarter, channel, {_sum('revenue')}, {_sum('profit')},
  COUNT(*) AS line_count,
  {round_half_even_sql('AVG(unit_ticket)')} AS mean_unit_ticket,
  {round_half_even_sql('AVG(margin_pct)')} AS mean_margin_pct,
  CAST(year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS period
FROM star_lines WHERE order_date IS NOT NULL
GROUP BY year, quarter, channel"""

QUARTERLY_SEASONALITY_SQL = with_ctes(STAR_LINES_CTE, _SEASONALITY_BODY)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures over both channels."""
    return analytics.headline_kpis(SalesWarehouse(spark, source_dir).star_lines)


HEADLINE_KPIS_SQL = with_ctes(STAR_LINES_CTE, f"""
SELECT COUNT(*) AS line_count, {_sum('revenue')}, {_sum('profit')},
  {round_half_even_sql('AVG(margin_pct)')} AS mean_margin_pct,
  {round_half_even_sql('AVG(unit_ticket)')} AS mean_unit_ticket
FROM star_lines""")


def channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and mean line margin per channel."""
    return analytics.channel_summary(SalesWarehouse(spark, source_dir).star_lines)


CHANNEL_SUMMARY_SQL = with_ctes(STAR_LINES_CTE, f"""
SELECT channel, {_sum('revenue')}, {_sum('profit')},
  {round_half_even_sql('AVG(margin_pct)')} AS mean_margin_pct
FROM star_lines GROUP BY channel""")


def weighted_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit over total revenue, per channel and overall."""
    return analytics.weighted_margin(SalesWarehouse(spark, source_dir).star_lines)


WEIGHTED_MARGIN_SQL = with_ctes(STAR_LINES_CTE, f"""
SELECT channel, {_sum('revenue')}, {_sum('profit')},
  {_pct('SUM(profit)', 'SUM(revenue)')} AS weighted_margin_pct
FROM star_lines GROUP BY ROLLUP (channel)""")


def order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per distinct order, per channel and overall."""
    return analytics.order_value(SalesWarehouse(spark, source_dir).star_lines)


ORDER_VALUE_SQL = with_ctes(STAR_LINES_CTE, f"""
SELECT channel, {_sum('revenue')},
  COUNT(DISTINCT (channel, order_number)) AS order_count,
  CASE WHEN COUNT(DISTINCT (channel, order_number)) > 0
       THEN CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT (channel, order_number)) END
    AS order_value
FROM star_lines GROUP BY ROLLUP (channel)""")


_MONTHLY_CTE = STAR_LINES_CTE + """,
monthly AS (
  SELECT year, month, year * 12 + month - 1 AS mi,
    CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
  FROM star_lines WHERE order_date IS NOT NULL GROUP BY year, month
)"""


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and growth against the previous calendar month."""
    return analytics.monthly_revenue_growth(SalesWarehouse(spark, source_dir).star_lines)


MONTHLY_REVENUE_GROWTH_SQL = with_ctes(_MONTHLY_CTE, f"""
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
  {_pct('m.revenue - p.revenue', 'p.revenue')} AS mom_growth_pct
FROM monthly m LEFT JOIN monthly p ON p.mi = m.mi - 1""")


def year_over_year_growth(spark: SparkSession, source_dir: str, y0: int = 2011,
                          y1: int = 2013) -> DataFrame:
    """Revenue growth between two calendar years."""
    return analytics.year_over_year_growth(
        SalesWarehouse(spark, source_dir).star_lines, y0, y1)


YEAR_OVER_YEAR_GROWTH_SQL = with_ctes(STAR_LINES_CTE + """,
years AS (
  SELECT
    COALESCE(CAST(SUM(CASE WHEN year = 2011 THEN revenue END) AS DECIMAL(38,4)), 0) AS r0,
    COALESCE(CAST(SUM(CASE WHEN year = 2013 THEN revenue END) AS DECIMAL(38,4)), 0) AS r1
  FROM star_lines
)""", f"""
SELECT 2011 AS y0, 2013 AS y1, CAST(r0 AS DECIMAL(38,4)) AS revenue_y0,
  CAST(r1 AS DECIMAL(38,4)) AS revenue_y1, {_pct('r1 - r0', 'r0')} AS growth_pct
FROM years""")


def quarter_share_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each quarter's share of its year and the peak quarter of each year."""
    return analytics.quarter_share_peak(SalesWarehouse(spark, source_dir).seasonality)


QUARTER_SHARE_PEAK_SQL = with_ctes(STAR_LINES_CTE + f""",
seasonality AS ({_SEASONALITY_BODY}),
quarters AS (
  SELECT year, quarter, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
  FROM seasonality GROUP BY year, quarter
)""", f"""
SELECT year, quarter, revenue,
  {_pct('revenue', 'SUM(revenue) OVER (PARTITION BY year)')} AS share_of_year_pct,
  CASE WHEN row_number() OVER (PARTITION BY year ORDER BY revenue DESC, quarter) = 1
       THEN 1 ELSE 0 END AS is_peak
FROM quarters""")


def target_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly actual revenue against stand-in targets (last year's month + 10%)."""
    return analytics.target_vs_actual(SalesWarehouse(spark, source_dir).star_lines)


TARGET_VS_ACTUAL_SQL = with_ctes(_MONTHLY_CTE + """,
targets AS (
  SELECT mi + 12 AS mi, CAST(revenue * 1.10 AS DECIMAL(38,4)) AS target FROM monthly
), both_months AS (
  SELECT COALESCE(m.mi, t.mi) AS mi, COALESCE(m.revenue, 0) AS actual, t.target
  FROM monthly m FULL OUTER JOIN targets t ON m.mi = t.mi
)""", f"""
SELECT CAST(floor(mi / 12) AS INTEGER) AS year, CAST(mi % 12 + 1 AS INTEGER) AS month,
  CAST(actual AS DECIMAL(38,4)) AS actual, target,
  CAST(actual - target AS DECIMAL(38,4)) AS variance,
  {_pct('actual', 'target')} AS attainment_pct
FROM both_months""")


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers and orders; no exact SQL restates an estimate."""
    return analytics.approx_distinct_buyers(SalesWarehouse(spark, source_dir).star_lines)


def executive_overview_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, profit, margin, orders and growth per channel."""
    return analytics.executive_overview_monthly(SalesWarehouse(spark, source_dir).star_lines)


EXECUTIVE_OVERVIEW_MONTHLY_SQL = with_ctes(STAR_LINES_CTE + """,
monthly AS (
  SELECT year, month, channel, year * 12 + month - 1 AS mi,
    CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(profit) AS DECIMAL(38,4)) AS profit,
    COUNT(DISTINCT order_number) AS order_count
  FROM star_lines WHERE order_date IS NOT NULL GROUP BY year, month, channel
)""", f"""
SELECT m.year, m.month, m.channel, m.revenue, m.profit,
  {_pct('m.profit', 'm.revenue')} AS weighted_margin_pct, m.order_count,
  {_pct('m.revenue - p.revenue', 'p.revenue')} AS mom_growth_pct
FROM monthly m LEFT JOIN monthly p ON p.channel = m.channel AND p.mi = m.mi - 1""")


# --- Breakdowns by dimension -------------------------------------------------------

def category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margins per product category and channel."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.category_margin(w.star_lines, w.product_dim)


CATEGORY_MARGIN_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE, f"""
SELECT p.category, f.channel, {_sum('f.revenue', 'revenue')}, {_sum('f.profit', 'profit')},
  COUNT(*) AS line_count, {_pct('SUM(f.profit)', 'SUM(f.revenue)')} AS weighted_margin_pct,
  {round_half_even_sql('AVG(f.margin_pct)')} AS mean_margin_pct
FROM star_lines f LEFT JOIN product_mart p ON f.product_key = p.product_key
GROUP BY p.category, f.channel""")


def territory_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and profit by territory group, country and region with subtotals."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.territory_revenue_rollup(w.star_lines, w.territory_dim)


TERRITORY_REVENUE_ROLLUP_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE, f"""
SELECT CASE GROUPING(t.territory_group, t.country, t.region)
         WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'group' ELSE 'total' END
         AS level,
  t.territory_group, t.country, t.region, {_sum('f.revenue', 'revenue')},
  {_sum('f.profit', 'profit')}, COUNT(*) AS line_count
FROM star_lines f LEFT JOIN territory_mart t ON f.territory_key = t.territory_key
GROUP BY ROLLUP (t.territory_group, t.country, t.region)""")


def income_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumer revenue and buyers per customer income band."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.income_band_revenue(w.star_lines, w.customer_dim)


INCOME_BAND_REVENUE_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
band_lines AS (
  SELECT c.income_band, COUNT(DISTINCT f.party_key) AS buyer_count,
    CAST(SUM(f.revenue) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(f.profit) AS DECIMAL(38,4)) AS profit
  FROM star_lines f LEFT JOIN customer_mart c ON f.party_key = c.customer_key
  WHERE f.channel = 'Internet' GROUP BY c.income_band
), band_members AS (
  SELECT income_band, COUNT(*) AS customer_count FROM customer_mart GROUP BY income_band
)""", """
SELECT COALESCE(m.income_band, l.income_band) AS income_band,
  COALESCE(m.customer_count, 0) AS customer_count, COALESCE(l.buyer_count, 0) AS buyer_count,
  COALESCE(l.revenue, CAST(0 AS DECIMAL(38,4))) AS revenue,
  COALESCE(l.profit, CAST(0 AS DECIMAL(38,4))) AS profit
FROM band_members m FULL OUTER JOIN band_lines l
  ON m.income_band IS NOT DISTINCT FROM l.income_band""")


def business_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller revenue, profit and margin per business type."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.business_type_revenue(w.star_lines, w.reseller_dim)


BUSINESS_TYPE_REVENUE_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE, f"""
SELECT r.business_type, COUNT(DISTINCT f.party_key) AS reseller_count,
  {_sum('f.revenue', 'revenue')}, {_sum('f.profit', 'profit')},
  {_pct('SUM(f.profit)', 'SUM(f.revenue)')} AS weighted_margin_pct
FROM star_lines f LEFT JOIN reseller_mart r ON f.party_key = r.reseller_key
WHERE f.channel = 'Reseller' GROUP BY r.business_type""")


def promotion_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue and discount per promotion over both source facts."""
    w = SalesWarehouse(spark, source_dir)
    cols = ["promotion_key", "sales_amount", "discount_amount"]
    money = "decimal(19,4)"
    lines = w.sources["fact_internet_sales"].select(*cols).unionByName(
        w.sources["fact_reseller_sales"].select(*cols))
    lines = lines.select(
        "promotion_key",
        F.coalesce("sales_amount", F.lit(0).cast(money)).alias("sales_amount"),
        F.coalesce("discount_amount", F.lit(0).cast(money)).alias("discount_amount"))
    return analytics.promotion_revenue(lines, conform.promotion(w.raw["dim_promotion"]))


PROMOTION_REVENUE_SQL = with_ctes(DIMENSIONS_CTE + """,
promo_lines AS (
  SELECT promotion_key, COALESCE(sales_amount, 0) AS sales_amount,
    COALESCE(discount_amount, 0) AS discount_amount FROM fact_internet_sales
  UNION ALL
  SELECT promotion_key, COALESCE(sales_amount, 0), COALESCE(discount_amount, 0)
  FROM fact_reseller_sales
)""", f"""
SELECT l.promotion_key, p.promotion_name, COUNT(*) AS line_count,
  {_sum('l.sales_amount', 'revenue')}, {_sum('l.discount_amount', 'discount')}
FROM promo_lines l LEFT JOIN trusted_promotion p ON l.promotion_key = p.promotion_key
GROUP BY l.promotion_key, p.promotion_name""")


def fact_party_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its buyer's name, city and country."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.party_enriched(w.star, w.customer_dim, w.reseller_dim)


FACT_PARTY_ENRICHED_SQL = with_ctes(STAR_CTE + ",\n" + DIMENSIONS_CTE + """,
parties AS (
  SELECT 'Internet' AS channel, customer_key AS party_key, customer_name AS party_name,
    city AS party_city, country AS party_country FROM customer_mart
  UNION ALL
  SELECT 'Reseller', reseller_key, reseller_name, city, country FROM reseller_mart
)""", """
SELECT f.sale_key, f.channel, f.party_key, p.party_name, p.party_city, p.party_country,
  f.revenue
FROM star f LEFT JOIN parties p ON f.channel = p.channel AND f.party_key = p.party_key""")


# --- Shipping and cohorts -----------------------------------------------------------

def ship_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment lag per channel and quarter, with early shipments."""
    return analytics.ship_lag_profile(SalesWarehouse(spark, source_dir).star_lines)


_SHIP_LAG = "date_diff('day', order_date, ship_date)"

SHIP_LAG_PROFILE_SQL = with_ctes(STAR_LINES_CTE, f"""
SELECT channel, year, quarter, COUNT(*) AS line_count, COUNT(ship_date) AS shipped_lines,
  {round_half_even_sql(f'AVG({_SHIP_LAG})')} AS mean_ship_days,
  CAST(MAX(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_ship_days,
  COUNT(*) FILTER (WHERE ship_date < order_date) AS early_shipments
FROM star_lines WHERE order_date IS NOT NULL GROUP BY channel, year, quarter""")


def customer_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet revenue and buyers per first-purchase cohort and order year."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.customer_cohort_revenue(w.star_lines, w.customer_dim)


CUSTOMER_COHORT_REVENUE_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE, f"""
SELECT CAST(year(c.date_first_purchase) AS INTEGER) AS cohort_year, f.year,
  COUNT(DISTINCT f.party_key) AS buyer_count, {_sum('f.revenue', 'revenue')},
  {_sum('f.profit', 'profit')}
FROM star_lines f LEFT JOIN customer_mart c ON f.party_key = c.customer_key
WHERE f.order_date IS NOT NULL AND f.channel = 'Internet'
GROUP BY year(c.date_first_purchase), f.year""")


def promotion_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin and volume per promotion type against the no-discount baseline."""
    w = SalesWarehouse(spark, source_dir)
    frames = []
    for table, channel in (("fact_internet_sales", conform.INTERNET),
                           ("fact_reseller_sales", conform.RESELLER)):
        src = w.sources[table]
        raw = src.select(*[c for c, _ in schemas.RAW_COLUMNS[table]], "promotion_key")
        lines = conform.sales_lines(raw, channel, carry=("promotion_key",))
        frames.append(lines.select("promotion_key", "channel", "year", "order_quantity",
                                   "sales_amount", "profit"))
    return analytics.promotion_effectiveness(frames[0].unionByName(frames[1]),
                                             w.trusted["dim_promotion"])


def _promo_lines_sql(source: str, channel: str) -> str:
    date = DATE_FROM_KEY_SQL.format(k="order_date_key")
    return f"""SELECT promotion_key, '{channel}' AS channel,
    CAST(year({date}) AS INTEGER) AS year,
    COALESCE(order_quantity, 0) AS order_quantity, COALESCE(sales_amount, 0) AS sales_amount,
    CAST(COALESCE(sales_amount, 0) - COALESCE(total_product_cost, 0) AS DECIMAL(19,4))
      AS profit
  FROM {source}"""


PROMOTION_EFFECTIVENESS_SQL = with_ctes(DIMENSIONS_CTE + f""",
promo_lines AS (
  {_promo_lines_sql("fact_internet_sales", "Internet")}
  UNION ALL
  {_promo_lines_sql("fact_reseller_sales", "Reseller")}
), by_type AS (
  SELECT p.promotion_type, l.channel, l.year, COUNT(*) AS line_count,
    CAST(SUM(l.order_quantity) AS BIGINT) AS units,
    CAST(SUM(l.sales_amount) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(l.profit) AS DECIMAL(38,4)) AS profit
  FROM promo_lines l LEFT JOIN trusted_promotion p ON l.promotion_key = p.promotion_key
  WHERE l.year IS NOT NULL
  GROUP BY p.promotion_type, l.channel, l.year
), margins AS (
  SELECT *, {_pct('profit', 'revenue')} AS weighted_margin_pct FROM by_type
)""", """
SELECT *, weighted_margin_pct - MAX(CASE WHEN promotion_type = 'No Discount'
                                         THEN weighted_margin_pct END)
  OVER (PARTITION BY channel, year) AS margin_gap_pct
FROM margins""")


def reseller_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's reseller revenue held by its ten largest resellers."""
    return analytics.reseller_concentration(SalesWarehouse(spark, source_dir).star_lines)


RESELLER_CONCENTRATION_SQL = with_ctes(STAR_LINES_CTE + """,
per_reseller AS (
  SELECT year, party_key, SUM(revenue) AS revenue
  FROM star_lines WHERE order_date IS NOT NULL AND channel = 'Reseller'
  GROUP BY year, party_key
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY revenue DESC, party_key ASC NULLS LAST) AS rk
  FROM per_reseller
), totals AS (
  SELECT year, COUNT(party_key) AS reseller_count,
    CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(CASE WHEN rk <= 10 THEN revenue END) AS DECIMAL(38,4)) AS top_revenue
  FROM ranked GROUP BY year
)""", f"""
SELECT *, {_pct('top_revenue', 'revenue')} AS top_share_pct FROM totals""")


def product_line_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, margin and channel share per product line by quarter."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.product_line_mix(w.star_lines, w.product_dim)


PRODUCT_LINE_MIX_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
mix AS (
  SELECT p.product_line, f.channel, f.year, f.quarter,
    CAST(SUM(f.revenue) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(f.profit) AS DECIMAL(38,4)) AS profit
  FROM star_lines f LEFT JOIN product_mart p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
  GROUP BY p.product_line, f.channel, f.year, f.quarter
)""", f"""
SELECT product_line, channel, year, quarter, revenue, profit,
  {_pct('profit', 'revenue')} AS weighted_margin_pct,
  {_pct('revenue', 'SUM(revenue) OVER (PARTITION BY channel, year, quarter)')}
    AS channel_share_pct
FROM mix""")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's Internet customers who buy again the next year, by band."""
    w = SalesWarehouse(spark, source_dir)
    return analytics.customer_retention(w.star_lines, w.customer_dim)


CUSTOMER_RETENTION_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + """,
active AS (
  SELECT DISTINCT party_key, year FROM star_lines
  WHERE order_date IS NOT NULL AND channel = 'Internet'
), flagged AS (
  SELECT a.party_key, a.year,
    EXISTS (SELECT 1 FROM active n WHERE n.party_key = a.party_key
            AND n.year = a.year + 1) AS returns
  FROM active a
), months AS (
  SELECT year - 1 AS year, COUNT(DISTINCT month) AS n FROM star_lines
  WHERE order_date IS NOT NULL AND channel = 'Internet' GROUP BY year
), banded AS (
  SELECT f.year, c.income_band, COUNT(*) AS customers,
    COUNT(*) FILTER (WHERE f.returns) AS returned
  FROM flagged f LEFT JOIN customer_mart c ON f.party_key = c.customer_key
  GROUP BY f.year, c.income_band
), compared AS (
  SELECT b.year, b.income_band, b.customers,
    CASE WHEN m.n > 0 THEN b.returned END AS "returning",
    COALESCE(m.n, 0) AS next_year_months
  FROM banded b LEFT JOIN months m USING (year)
)""", f"""
SELECT year, income_band, customers, "returning", next_year_months,
  {_pct('"returning"', 'customers')} AS retention_pct
FROM compared""")
