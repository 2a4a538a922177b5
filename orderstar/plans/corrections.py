"""Corrected sales lines brought into a published mart, and what they changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import conform, merge, star
from orderstar.operators.ordering import dense_sequence
from orderstar.plans import merging, publishing
from orderstar.plans.landing import LandingError
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import DATE_FROM_KEY_SQL
from orderstar.sources import readers, sinks, storage

FACT, SEASONALITY = "fato_vendas", "analytics_sazonalidade"
ABC_CURVE = "analytics_curva_abc"
LINE_KEYS = ["channel", "order_number", "line_number"]
QUARTER = ["year", "quarter", "channel"]


def _stored_fact(spark: SparkSession, mart_dir: str) -> DataFrame:
    return readers.read_table(spark, mart_dir, FACT)


def _publish_analytics(spark: SparkSession, mart_dir: str) -> None:
    """Build the seasonality and ABC tables anew from the published fact."""
    tables = publishing.build_analytics(readers.read_mart(spark, mart_dir, FACT),
                                        readers.read_mart(spark, mart_dir, "dim_produto"))
    _, failed = sinks.publish_all(tables, mart_dir)
    if failed:
        raise LandingError("mart publish", failed)


def publish_correctable(spark: SparkSession, lines: DataFrame, products: DataFrame,
                        mart_dir: str) -> None:
    """Publish products, the fact and its analytic tables so that corrections can follow.

    ``lines`` are unified lines with a ``revision_number``. Each line is
    published once, at its highest revision, which the fact keeps.
    """
    # ranges of whole lines serve both the choice of revisions and the numbering
    in_ranges = lines.repartitionByRange(*conform.sale_key_order(merging.LINE_KEYS))
    latest = merge.latest_revisions(in_ranges, merging.LINE_KEYS)
    numbered = dense_sequence(latest, conform.sale_key_order(), "sale_key")
    sinks.publish(products, mart_dir, "dim_produto")
    sinks.publish(star.sales_fact(numbered, star.channel_dimension(spark), ("revision_number",)),
                  mart_dir, FACT, partition_by="year")
    _publish_analytics(spark, mart_dir)


def apply_corrections(spark: SparkSession, mart_dir: str, lines: DataFrame) -> DataFrame:
    """Merge corrected ``lines`` into a mart of ``publish_correctable`` and report the change.

    A line takes its highest revision and keeps its sale_key; new lines get
    higher keys. Only the years that hold a corrected line before or after are
    rewritten. Applying a batch again changes nothing, so a run that was
    interrupted is simply repeated.

    One row per year, quarter and channel that holds a corrected line before or
    after: corrected lines there now, and revenue and profit before and after.
    Lines without an order date give no row.
    """
    for table in (FACT, SEASONALITY, ABC_CURVE):
        sinks.finish_replacement(spark, mart_dir, table)
    stored = _stored_fact(spark, mart_dir)
    last = stored.agg(F.coalesce(F.max("sale_key"), F.lit(0))).first()[0]
    keyed = merge.latest_revisions(lines, merging.LINE_KEYS).withColumn(
        "sale_key", F.monotonically_increasing_id() + F.lit(last + 1))
    batch = storage.cut_lineage(
        star.sales_fact(keyed, star.channel_dimension(spark), ("revision_number",)))
    same_line = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in LINE_KEYS]
    met, _ = merge.split_by_keys(stored, batch, LINE_KEYS)
    replaced = met.alias("old").join(batch.alias("new"), same_line, "left_semi")
    # a few rows for each year of the calendar
    touched = storage.cut_lineage(
        replaced.select(*QUARTER).union(batch.select(*QUARTER)).distinct())
    before = storage.cut_lineage(readers.read_mart(spark, mart_dir, SEASONALITY))
    years = [r["year"] for r in touched.select("year").distinct().collect()]
    if years:
        rewritten = F.col("year").isin([y for y in years if y is not None])
        if None in years:
            rewritten = rewritten | F.col("year").isNull()
        merged = merge.merge_into_unique(stored.where(rewritten), batch, LINE_KEYS, "year",
                                         surrogate="sale_key")
        sinks.replace_partitions(merged, mart_dir, FACT, "year", years)
        _publish_analytics(spark, mart_dir)
    corrected = (_stored_fact(spark, mart_dir).where("revision_number > 1").groupBy(*QUARTER)
                 .agg(F.count(F.lit(1)).alias("corrected_lines")))
    report = touched.where("year IS NOT NULL").join(corrected, QUARTER, "left")
    for when, table in (("before", before),
                        ("after", readers.read_mart(spark, mart_dir, SEASONALITY))):
        report = report.join(table.select(*QUARTER, F.col("revenue").alias(f"revenue_{when}"),
                                          F.col("profit").alias(f"profit_{when}")),
                             QUARTER, "left")
    return report.na.fill(0, ["corrected_lines"]).select(
        *QUARTER, "corrected_lines",
        *[F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c)
          for c in ("revenue_before", "revenue_after", "profit_before", "profit_after")])


def mart_correction_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the first revisions as a mart, then apply every later revision to it."""
    w = SalesWarehouse(spark, source_dir)
    lines = merging.revision_lines(w)
    mart_dir = storage.run_folder(spark, "corrections")
    publish_correctable(spark, lines.where("revision_number <= 1"), w.product_dim, mart_dir)
    return apply_corrections(spark, mart_dir, lines.where("revision_number > 1"))


_LINE_SQL = f"""SELECT '{{channel}}' AS channel, sales_order_number, sales_order_line_number,
    revision_number, {DATE_FROM_KEY_SQL.format(k='order_date_key')} AS order_date,
    COALESCE(sales_amount, 0) AS revenue,
    COALESCE(sales_amount, 0) - COALESCE(total_product_cost, 0) AS profit
  FROM {{table}}"""

MART_CORRECTION_REFRESH_SQL = f"""
WITH lines AS (
  {_LINE_SQL.format(channel='Internet', table='fact_internet_sales')}
  UNION ALL
  {_LINE_SQL.format(channel='Reseller', table='fact_reseller_sales')}
), versions AS (
  SELECT *, row_number() OVER (
      PARTITION BY channel, sales_order_number, sales_order_line_number, revision_number > 1
      ORDER BY revision_number DESC) AS place,
    MAX(revision_number) OVER (
      PARTITION BY channel, sales_order_number, sales_order_line_number) > 1 AS corrected
  FROM lines
), sides AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year,
    CAST(quarter(order_date) AS INTEGER) AS quarter, channel, corrected, revenue, profit,
    revision_number <= 1 AS is_before, revision_number > 1 OR NOT corrected AS is_after
  FROM versions WHERE place = 1 AND order_date IS NOT NULL
)
SELECT year, quarter, channel,
  COUNT(*) FILTER (is_after AND corrected) AS corrected_lines,
  CAST(COALESCE(SUM(revenue) FILTER (is_before), 0) AS DECIMAL(38,4)) AS revenue_before,
  CAST(COALESCE(SUM(revenue) FILTER (is_after), 0) AS DECIMAL(38,4)) AS revenue_after,
  CAST(COALESCE(SUM(profit) FILTER (is_before), 0) AS DECIMAL(38,4)) AS profit_before,
  CAST(COALESCE(SUM(profit) FILTER (is_after), 0) AS DECIMAL(38,4)) AS profit_after
FROM sides GROUP BY year, quarter, channel HAVING bool_or(corrected)"""
