"""Trusted layer: typed, filled and enriched tables from the raw extracts."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import analytics, conform, quality
from orderstar.plans.landing import LandingError, run_raw_landing, written_audit
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import (
    DIMENSIONS_CTE, TRUSTED_LINES_CTE, UNIFIED_CTE, with_ctes,
)
from orderstar.sources import readers, schemas, sinks, storage

log = logging.getLogger(__name__)

REPORTS_FOLDER = "_reports"


# --- Trusted tables, one query each -------------------------------------------------

def trusted_internet_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumer lines typed, zero-filled and enriched with line measures."""
    return SalesWarehouse(spark, source_dir).internet_lines


def trusted_reseller_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller lines typed, zero-filled and enriched with line measures."""
    return SalesWarehouse(spark, source_dir).reseller_lines


def unified_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both channels' lines with the polymorphic party key and a dense sale key."""
    return SalesWarehouse(spark, source_dir).unified


def trusted_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with filled labels and the list-price margin."""
    return SalesWarehouse(spark, source_dir).trusted["dim_product"]


def trusted_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with full name, income band and filled location."""
    return SalesWarehouse(spark, source_dir).trusted["dim_customer"]


def trusted_reseller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resellers with filled location and business type."""
    return SalesWarehouse(spark, source_dir).trusted["dim_reseller"]


def trusted_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories with white space stripped from column names."""
    return SalesWarehouse(spark, source_dir).trusted["dim_territory"]


def trusted_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar days of 2010-2014 with month and quarter labels and a Q4 flag."""
    return SalesWarehouse(spark, source_dir).trusted["dim_date"]


def trusted_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions with day-typed dates and zero-filled quantity bounds."""
    return SalesWarehouse(spark, source_dir).trusted["dim_promotion"]


TRUSTED_INTERNET_LINES_SQL = with_ctes(TRUSTED_LINES_CTE, "SELECT * FROM internet_lines")
TRUSTED_RESELLER_LINES_SQL = with_ctes(TRUSTED_LINES_CTE, "SELECT * FROM reseller_lines")
UNIFIED_SALES_FACT_SQL = with_ctes(UNIFIED_CTE, "SELECT * FROM unified")
TRUSTED_PRODUCT_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM trusted_product")
TRUSTED_CUSTOMER_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM trusted_customer")
TRUSTED_RESELLER_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM trusted_reseller")
TRUSTED_TERRITORY_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_territory")
TRUSTED_CALENDAR_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM trusted_calendar")
TRUSTED_PROMOTION_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM trusted_promotion")


# --- Layer profiles ------------------------------------------------------------------

def null_measure_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, null measure cells of the raw lines before zero filling."""
    w = SalesWarehouse(spark, source_dir)
    return quality.null_measure_cells({
        conform.INTERNET: w.raw["fact_internet_sales"],
        conform.RESELLER: w.raw["fact_reseller_sales"],
    })


def _null_cells_sql(source: str, channel: str) -> str:
    n = " + ".join(f"CAST({m} IS NULL AS INTEGER)" for m in schemas.SALES_MEASURES)
    return (f"SELECT '{channel}' AS channel, CAST(COALESCE(SUM({n}), 0) AS BIGINT) AS null_cells, "
            f"COUNT(*) FILTER (WHERE ({n}) > 0) AS lines_with_nulls FROM {source}")


NULL_MEASURE_CELLS_SQL = (_null_cells_sql("fact_internet_sales", "Internet") + "\nUNION ALL\n"
                          + _null_cells_sql("fact_reseller_sales", "Reseller"))


def channel_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per channel and in total after the channel union."""
    return analytics.channel_row_counts(SalesWarehouse(spark, source_dir).unified_lines)


CHANNEL_ROW_COUNTS_SQL = with_ctes(
    TRUSTED_LINES_CTE,
    "SELECT channel, COUNT(*) AS line_count FROM unified_lines GROUP BY ROLLUP (channel)")


def trusted_tables(w: SalesWarehouse, with_sale_key: bool = True) -> dict[str, DataFrame]:
    """The seven trusted tables, in writing order."""
    fact = w.unified if with_sale_key else w.unified_lines
    return {"fato_vendas": fact, **w.trusted}


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the seven trusted tables (columns without nulls omitted).

    The dense sale key is generated and never null, so the fact is profiled
    without it and the ordering pass it needs is skipped.
    """
    return quality.null_profile(trusted_tables(SalesWarehouse(spark, source_dir), False))


def _null_profile_sql() -> str:
    parts = []
    tables = {
        "fato_vendas": ("unified_lines", [c for c, _ in schemas.TRUSTED_COLUMNS["fato_vendas"]
                                          if c != "sale_key"]),
        "dim_product": ("trusted_product", [c for c, _ in schemas.TRUSTED_COLUMNS["dim_product"]]),
        "dim_customer": ("trusted_customer",
                         [c for c, _ in schemas.TRUSTED_COLUMNS["dim_customer"]]),
        "dim_reseller": ("trusted_reseller",
                         [c for c, _ in schemas.TRUSTED_COLUMNS["dim_reseller"]]),
        "dim_territory": ("raw_territory",
                          [c for c, _ in schemas.TRUSTED_COLUMNS["dim_territory"]]),
        "dim_date": ("trusted_calendar", [c for c, _ in schemas.TRUSTED_COLUMNS["dim_date"]]),
        "dim_promotion": ("trusted_promotion",
                          [c for c, _ in schemas.TRUSTED_COLUMNS["dim_promotion"]]),
    }
    for table, (cte, cols) in tables.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / COUNT(*) * 100 AS null_pct "
                f"FROM {cte}")
    return with_ctes(TRUSTED_LINES_CTE + ",\n" + DIMENSIONS_CTE + ",\nprofile AS (\n"
                     + "\nUNION ALL\n".join(parts) + "\n)",
                     "SELECT * FROM profile WHERE null_count > 0")


NULL_PROFILE_SQL = _null_profile_sql()


# --- The trusted job -------------------------------------------------------------------

def run_trusted(spark: SparkSession, raw_dir: str, trusted_dir: str) -> DataFrame:
    """Read the raw tables, write the seven trusted tables (replacing them) and
    return rows and columns per written table.

    Alongside, ``<trusted_dir>/_reports`` receives the null profile of every
    written table, the null measure cells found before filling and the line
    counts after the channel union.
    """
    raw = {n: readers.read_raw(spark, raw_dir, n) for n in schemas.RAW_TABLES}
    internet = conform.internet_lines(raw["fact_internet_sales"])
    reseller = conform.reseller_lines(raw["fact_reseller_sales"])
    unified_lines = conform.union_channels(internet, reseller)
    dims = conform.trusted_dimensions(raw)
    reports = f"{trusted_dir.rstrip('/')}/{REPORTS_FOLDER}"
    null_cells = quality.null_measure_cells({
        conform.INTERNET: raw["fact_internet_sales"],
        conform.RESELLER: raw["fact_reseller_sales"]})
    # Null counts of every column, and lines per channel, are observed while the
    # tables are written, so the reports need no second read of the stored fact.
    observe: dict = {n: "nulls" for n in schemas.TRUSTED_TABLES}
    fact_columns = [c for c, _ in schemas.TRUSTED_COLUMNS["fato_vendas"]]
    channels = [conform.INTERNET, conform.RESELLER]
    observe["fato_vendas"] = {
        **{f"null:{c}": F.count_if(F.col(c).isNull()) for c in fact_columns},
        **{f"channel:{ch}": F.count_if(F.col("channel") == ch) for ch in channels},
    }
    observed: dict = {}
    with ThreadPoolExecutor(max_workers=1) as side:
        # the raw-side report needs none of the trusted tables, so it runs alongside
        cells_done = side.submit(sinks.publish, null_cells, reports, "null_measure_cells")
        written, failed = sinks.publish_all(
            {"fato_vendas": lambda: conform.with_sale_key(unified_lines), **dims},
            trusted_dir, "replace", observe=observe, observed=observed)
        cells_done.result()
    profile = quality.null_profile_rows(written, {n: observed[n] for n in written})
    side_reports = {"null_profile": spark.createDataFrame(
        profile, quality.NULL_PROFILE_COLUMNS)}
    if "fato_vendas" in written:
        counts = observed["fato_vendas"]
        rows = [(ch, counts[f"channel:{ch}"]) for ch in channels if counts[f"channel:{ch}"]]
        side_reports["channel_row_counts"] = spark.createDataFrame(
            rows + [(None, written["fato_vendas"])], "channel string, line_count bigint")
    sinks.publish_all(side_reports, reports, "replace")
    if failed:
        raise LandingError("trusted conform", failed)
    columns = {n: len(c) for n, c in schemas.TRUSTED_COLUMNS.items()}
    return written_audit(spark, written, columns)


def trusted_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw layer into a fresh run folder, then build and audit the trusted layer."""
    root = storage.run_folder(spark, "trusted")
    run_raw_landing(spark, source_dir, f"{root}/raw")
    return run_trusted(spark, f"{root}/raw", f"{root}/trusted")
