"""Refined layer: publish the star schema and its analytic tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import analytics, lookup, quality, star
from orderstar.plans.conforming import run_trusted
from orderstar.plans.landing import LandingError, audit_rows, run_raw_landing
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import DIMENSIONS_CTE, STAR_CTE, with_ctes
from orderstar.sources import readers, schemas, sinks, storage

log = logging.getLogger(__name__)


# --- Dimensions and fact, one query each ------------------------------------------------

def dim_time_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published time dimension (calendar years 2010-2014)."""
    return SalesWarehouse(spark, source_dir).time_dim


def dim_product_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published product dimension."""
    return SalesWarehouse(spark, source_dir).product_dim


def dim_customer_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published customer dimension."""
    return SalesWarehouse(spark, source_dir).customer_dim


def dim_reseller_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published reseller dimension."""
    return SalesWarehouse(spark, source_dir).reseller_dim


def dim_territory_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published territory dimension."""
    return SalesWarehouse(spark, source_dir).territory_dim


def fact_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star fact: every unified line, renamed, with its channel key."""
    return SalesWarehouse(spark, source_dir).star


DIM_TIME_MART_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM time_mart")
DIM_PRODUCT_MART_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM product_mart")
DIM_CUSTOMER_MART_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM customer_mart")
DIM_RESELLER_MART_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM reseller_mart")
DIM_TERRITORY_MART_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM territory_mart")
FACT_SALES_STAR_SQL = with_ctes(STAR_CTE, "SELECT * FROM star")


def dimension_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct categories and customer countries of the published dimensions."""
    w = SalesWarehouse(spark, source_dir)
    return quality.dimension_distinct_counts(w.product_dim, w.customer_dim)


DIMENSION_DISTINCT_COUNTS_SQL = with_ctes(DIMENSIONS_CTE, """
SELECT (SELECT COUNT(DISTINCT category) FROM product_mart) AS category_count,
  (SELECT COUNT(DISTINCT country) FROM customer_mart) AS country_count""")


def calendar_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last year of the published time dimension."""
    return quality.calendar_year_span(SalesWarehouse(spark, source_dir).time_dim)


CALENDAR_YEAR_SPAN_SQL = with_ctes(
    DIMENSIONS_CTE, "SELECT MIN(year) AS first_year, MAX(year) AS last_year FROM time_mart")


def export_safe_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star fact with dates as ISO day strings; nulls stay null."""
    return sinks.export_safe(SalesWarehouse(spark, source_dir).star)


EXPORT_SAFE_MART_SQL = with_ctes(STAR_CTE, """
SELECT * REPLACE (strftime(order_date, '%Y-%m-%d') AS order_date,
                  strftime(ship_date, '%Y-%m-%d') AS ship_date)
FROM star""")


# --- Publishing -------------------------------------------------------------------------

def build_star(spark: SparkSession, trusted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six dimensions and the fact of the star schema from the trusted tables."""
    channels = star.channel_dimension(spark)
    return {
        "dim_tempo": star.time_dimension(trusted["dim_date"]),
        "dim_produto": star.product_dimension(trusted["dim_product"]),
        "dim_cliente": star.customer_dimension(trusted["dim_customer"]),
        "dim_revendedor": star.reseller_dimension(trusted["dim_reseller"]),
        "dim_territorio": star.territory_dimension(trusted["dim_territory"]),
        "dim_canal": channels,
        "fato_vendas": star.sales_fact(trusted["fato_vendas"], channels),
    }


def build_analytics(fact: DataFrame, products: DataFrame) -> dict[str, object]:
    """The two analytic tables, as builders: the ABC curve's ordering pass runs
    when it is built, so it is deferred to the writer."""
    return {
        "analytics_curva_abc": lambda: analytics.abc_curve(fact, products),
        "analytics_sazonalidade": analytics.quarterly_seasonality(fact),
    }


def run_refined(spark: SparkSession, trusted_dir: str, mart_dir: str) -> DataFrame:
    """Publish the nine mart tables from the trusted layer - dimensions, then
    the fact, then the analytic tables - and return their stored row and
    column counts.

    The analytic tables are built from the published fact as read back, so
    the fact is computed once and the analytics read the stored table.
    """
    trusted = {n: readers.read_trusted(spark, trusted_dir, n) for n in schemas.TRUSTED_TABLES}
    tables = build_star(spark, trusted)
    dims = [n for n in schemas.MART_TABLES if n.startswith("dim_")]
    written, failed = sinks.publish_all({n: tables[n] for n in dims}, mart_dir)
    done, errors = sinks.publish_all({"fato_vendas": tables["fato_vendas"]}, mart_dir,
                                     partition_by="year")
    written.update(done)
    failed.update(errors)
    if "fato_vendas" in done:
        fact = readers.read_mart(spark, mart_dir, "fato_vendas")
        products = readers.read_mart(spark, mart_dir, "dim_produto")
        done, errors = sinks.publish_all(build_analytics(fact, products), mart_dir)
        written.update(done)
        failed.update(errors)
    if failed:
        raise LandingError("mart publish", failed)
    return audit_rows(spark, mart_dir, [n for n in schemas.MART_TABLES if n in written])


def mart_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build raw and trusted layers into a fresh run folder, publish the mart,
    and report each published table's stored row count."""
    root = storage.run_folder(spark, "mart")
    run_raw_landing(spark, source_dir, f"{root}/raw")
    run_trusted(spark, f"{root}/raw", f"{root}/trusted")
    return run_refined(spark, f"{root}/trusted", f"{root}/mart")


# Prices and costs follow from the product, and taxes from the revenue: with such rows side
# by side, a stored fact takes about 40% less space.
COMPACT_ORDER = ("product_key", "revenue", "sale_key")


def write_modes(spark: SparkSession, fact: DataFrame, root: str,
                modes: tuple[str, ...] = ("replace", "append", "fail")) -> DataFrame:
    """Publish ``fact`` again into a target already holding it, once per mode, each
    on a fresh copy of the target; report rows afterwards and whether it was refused."""
    first, *others = [f"{root}/{mode}" for mode in modes]
    sinks.publish(fact, first, "fato_vendas", "replace", order_by=COMPACT_ORDER)
    for target in others:  # copies keep the order of the rows
        sinks.publish(readers.read_mart(spark, first, "fato_vendas"), target, "fato_vendas")
    frames = []
    for mode in modes:
        target = f"{root}/{mode}"
        stored = readers.read_mart(spark, target, "fato_vendas")
        refused = False
        try:
            sinks.publish(stored, target, "fato_vendas", mode)
        except sinks.TableExistsError:
            refused = True
        after = readers.read_mart(spark, target, "fato_vendas")
        frames.append(after.agg(F.count(F.lit(1)).alias("rows_after")).select(
            F.lit(mode).alias("mode"), "rows_after", F.lit(refused).alias("refused")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_write_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star fact again into an existing target in each write mode."""
    fact = SalesWarehouse(spark, source_dir).star
    return write_modes(spark, fact, storage.run_folder(spark, "modes"))


def year_partitions(spark: SparkSession, fact: DataFrame, folder: str,
                    name: str = "fato_vendas") -> DataFrame:
    """Write ``fact`` partitioned by year and report rows and revenue per partition,
    read back from the written table."""
    sinks.publish_by_year(fact, folder, name, "year")
    stored = readers.read_table(spark, folder, name)
    return (stored.groupBy("year")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
            .select(F.col("year").cast("int").alias("year"), "row_count", "revenue"))


def fact_year_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star fact partitioned by year and report each partition."""
    fact = SalesWarehouse(spark, source_dir).star
    return year_partitions(spark, fact, storage.run_folder(spark, "years"))


FACT_YEAR_PARTITIONS_SQL = with_ctes(STAR_CTE, """
SELECT year, COUNT(*) AS row_count, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM star GROUP BY year""")


# --- Lookups ----------------------------------------------------------------------------

LOOKUP_COLUMNS = ["sale_key", "order_date", "product_key", "channel", "party_key", "order_number",
                  "line_number", "quantity", "revenue"]


def clustered_fact_lookup(spark: SparkSession, source_dir: str,
                          values: dict[str, tuple] | None = None) -> DataFrame:
    """Publish the fact clustered by day, product and buyer, and look one of each up.

    ``values`` names the day, product and buyer (channel and key). By default these are
    the first day of the calendar with sales, and the smallest product and customer.
    """
    w = SalesWarehouse(spark, source_dir)
    folder = storage.run_folder(spark, "lookup")
    lookup.store_clustered(w.star, folder, "fato_vendas")
    if values is None:
        fact = readers.read_table(spark, folder, "fato_vendas")
        first_day = fact.join(w.time_dim.select(F.col("date").alias("order_date")), "order_date",
                              "left_semi").agg(F.min("order_date")).first()[0]
        product, customer = fact.agg(F.min("product_key"), F.min(
            F.when(F.col("channel") == "Internet", F.col("party_key")))).first()
        values = {"day": (first_day,), "product": (product,), "buyer": ("Internet", customer)}
    found = [lookup.find_lines(spark, folder, "fato_vendas", name, *value).select(
        F.lit(name).alias("lookup"), *LOOKUP_COLUMNS) for name, value in values.items()]
    return reduce(DataFrame.union, found)


_FOUND_SQL = "SELECT '{}' AS lookup, " + ", ".join(LOOKUP_COLUMNS) + " FROM star WHERE {}"

CLUSTERED_FACT_LOOKUP_SQL = with_ctes(STAR_CTE + ",\n" + DIMENSIONS_CTE, "\nUNION ALL\n".join([
    _FOUND_SQL.format("day", "order_date = (SELECT MIN(order_date) FROM star "
                             "WHERE order_date IN (SELECT date FROM time_mart))"),
    _FOUND_SQL.format("product", "product_key = (SELECT MIN(product_key) FROM star)"),
    _FOUND_SQL.format("buyer", "channel = 'Internet' AND party_key = "
                               "(SELECT MIN(party_key) FROM star WHERE channel = 'Internet')")]))
