"""Raw layer: land the eight raw extracts from the eleven source tables.

Sources are read with their declared schemas, either from Parquet files or
over JDBC in parallel key ranges. Every table is attempted; the job fails at
the end naming each table that could not be landed.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import extract, quality
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import DIMENSIONS_CTE, with_ctes
from orderstar.sources import readers, schemas, sinks, storage

log = logging.getLogger(__name__)

AUDIT_COLUMNS = "table_name string, row_count bigint, column_count int"

# Which source tables each raw table is built from.
RAW_INPUTS = {
    "fact_internet_sales": ["fact_internet_sales"],
    "fact_reseller_sales": ["fact_reseller_sales"],
    "dim_product": ["dim_product", "dim_product_subcategory", "dim_product_category"],
    "dim_customer": ["dim_customer", "dim_geography"],
    "dim_reseller": ["dim_reseller", "dim_geography"],
    "dim_territory": ["dim_sales_territory"],
    "dim_date": ["dim_date"],
    "dim_promotion": ["dim_promotion"],
}


class LandingError(RuntimeError):
    """Some tables of a layer could not be written; ``failed`` names them."""

    def __init__(self, stage: str, failed: dict[str, str]):
        self.failed = failed
        super().__init__(f"{stage}: could not write {', '.join(sorted(failed))}: {failed}")


# --- Raw extracts, one query each ----------------------------------------------------

def raw_internet_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consumer order lines projected to the sixteen analytic columns."""
    return SalesWarehouse(spark, source_dir).raw["fact_internet_sales"]


def raw_reseller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reseller order lines projected to the seventeen analytic columns."""
    return SalesWarehouse(spark, source_dir).raw["fact_reseller_sales"]


def raw_product_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flattened with their subcategory and category."""
    return SalesWarehouse(spark, source_dir).raw["dim_product"]


def raw_customer_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with location and territory from their geography."""
    return SalesWarehouse(spark, source_dir).raw["dim_customer"]


def raw_reseller_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resellers with location from their geography."""
    return SalesWarehouse(spark, source_dir).raw["dim_reseller"]


def raw_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales territories projected to the raw territory table."""
    return SalesWarehouse(spark, source_dir).raw["dim_territory"]


def raw_calendar_range(spark: SparkSession, source_dir: str, first_year: int = 2010,
                       last_year: int = 2014) -> DataFrame:
    """Calendar and fiscal attributes of the days of the given years."""
    return SalesWarehouse(spark, source_dir, first_year, last_year).raw["dim_date"]


def raw_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions projected to the raw promotion table."""
    return SalesWarehouse(spark, source_dir).raw["dim_promotion"]


def _raw_lines_sql(source: str, keys: str) -> str:
    return (f"SELECT {keys}, sales_order_number, sales_order_line_number, order_quantity, "
            "unit_price, discount_amount, product_standard_cost, total_product_cost, "
            f"sales_amount, tax_amt, freight, order_date, ship_date FROM {source}")


RAW_INTERNET_SALES_SQL = _raw_lines_sql(
    "fact_internet_sales", "product_key, order_date_key, customer_key, sales_territory_key")
RAW_RESELLER_SALES_SQL = _raw_lines_sql(
    "fact_reseller_sales",
    "product_key, order_date_key, reseller_key, employee_key, sales_territory_key")
RAW_PRODUCT_FLAT_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_product")
RAW_CUSTOMER_GEO_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_customer")
RAW_RESELLER_GEO_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_reseller")
RAW_TERRITORY_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_territory")
RAW_CALENDAR_RANGE_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_calendar")
RAW_PROMOTION_SQL = with_ctes(DIMENSIONS_CTE, "SELECT * FROM raw_promotion")


# --- Schema check -------------------------------------------------------------------

def check_sources(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Declared versus stored schema of each source table (footers only, read
    concurrently)."""
    def one(name: str) -> list[tuple]:
        try:
            found = readers.found_schema(spark, source_dir, name)
        except Exception as exc:
            log.warning("source %s unreadable: %s", name, exc)
            found = None
        return quality.schema_rows(name, schemas.source_schema(name), found)

    with ThreadPoolExecutor(max_workers=8) as pool:
        return [row for rows in pool.map(one, schemas.SOURCE_TABLES) for row in rows]


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (table, column) declared or found, with its status."""
    return spark.createDataFrame(check_sources(spark, source_dir),
                                 quality.SCHEMA_CHECK_COLUMNS)


def unusable_sources(check_rows: list[tuple]) -> dict[str, str]:
    """Tables that must not be landed: unreadable, or missing or mistyped columns.
    Extra columns are reported by the check but do not stop a table."""
    bad: dict[str, str] = {}
    for table, column, _, _, status in check_rows:
        if status in ("unreadable", "missing", "type_mismatch"):
            bad.setdefault(table, f"{status}: {column}")
    return bad


# --- Partitioned JDBC reads ------------------------------------------------------------

def _range_clauses(column: str, bounds: list[int]) -> list[str]:
    """WHERE clauses for the ranges between ascending ``bounds``, open at both ends,
    and one for null keys; each row matches exactly one."""
    clauses = []
    prev = None
    for b in bounds:
        clauses.append(f"{column} < {b}" if prev is None else f"{column} >= {prev} AND {column} < {b}")
        prev = b
    clauses.append(f"{column} >= {prev}" if prev is not None else f"{column} IS NOT NULL")
    clauses.append(f"{column} IS NULL")
    return clauses


def key_range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """Clauses that split ``column`` into ``parts`` ranges of equal width."""
    parts = max(1, parts)
    step = max(1, -(-(upper - lower + 1) // parts))
    bounds = [lower + i * step for i in range(1, parts)]
    return _range_clauses(column, [b for b in bounds if b <= upper])


def day_range_predicates(column: str, rows_per_day: dict[int, int], parts: int) -> list[str]:
    """Clauses that split a ``yyyyMMdd`` key into about ``parts`` ranges of whole days
    with similar numbers of rows.

    Such keys leave most ranges of equal width empty. A range exceeds its even share
    of the rows by less than those of one day.
    """
    share = sum(rows_per_day.values()) / max(1, parts)
    bounds, held = [], 0
    for day in sorted(rows_per_day):
        if held >= share:
            bounds.append(day)
            held = 0
        held += rows_per_day[day]
    return _range_clauses(column, bounds)


# The numeric key each source table is split on for parallel JDBC reads.
JDBC_SPLIT_KEYS = {
    "fact_internet_sales": "order_date_key",
    "fact_reseller_sales": "order_date_key",
    "dim_product": "product_key",
    "dim_product_subcategory": "product_subcategory_key",
    "dim_product_category": "product_category_key",
    "dim_customer": "customer_key",
    "dim_geography": "geography_key",
    "dim_reseller": "reseller_key",
    "dim_sales_territory": "sales_territory_key",
    "dim_date": "date_key",
    "dim_promotion": "promotion_key",
}


def read_jdbc_source(spark: SparkSession, url: str, name: str, properties: dict,
                     parts: int = 64) -> DataFrame:
    """Read one source table over JDBC in ``parts`` key ranges, cast to its declaration.

    The ranges come from one query pushed to the database: rows per day for date
    keys, which returns a row for each day at most, and MIN/MAX for others. Each
    range (and the null-key range) becomes one Spark partition.
    """
    key = JDBC_SPLIT_KEYS[name]
    if key.endswith("date_key"):
        days = spark.read.jdbc(
            url, f"(SELECT {key} AS day_key, COUNT(*) AS line_count FROM {name} "
                 f"WHERE {key} IS NOT NULL GROUP BY {key}) d", properties=properties).collect()
        predicates = day_range_predicates(key, {int(d[0]): int(d[1]) for d in days}, parts)
        return _declared_jdbc(spark, url, name, predicates, properties)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
        properties=properties).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
    if lo is None:
        predicates = [f"{key} IS NULL OR {key} IS NOT NULL"]
    else:
        predicates = key_range_predicates(key, int(lo), int(hi), parts)
    return _declared_jdbc(spark, url, name, predicates, properties)


def _declared_jdbc(spark: SparkSession, url: str, name: str, predicates: list[str],
                   properties: dict) -> DataFrame:
    df = spark.read.jdbc(url, name, predicates=predicates, properties=properties)
    declared = schemas.source_schema(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


# --- The landing job ------------------------------------------------------------------

def audit_rows(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Rows and columns of each table as stored, read back from ``folder``.

    Each table is counted by its own small job, run concurrently.
    """
    def one(name: str) -> tuple[str, int, int]:
        stored = readers.read_table(spark, folder, name)
        return name, stored.count(), len(stored.columns)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        rows = list(pool.map(one, names))
    return spark.createDataFrame(rows, AUDIT_COLUMNS)


def written_audit(spark: SparkSession, written: dict[str, int],
                  columns: dict[str, int]) -> DataFrame:
    """Rows written (as counted during the writes) and columns per table."""
    rows = [(n, rows, columns[n]) for n, rows in written.items()]
    return spark.createDataFrame(rows, AUDIT_COLUMNS)


def land_raw(spark: SparkSession, sources: dict[str, DataFrame], raw_dir: str,
             unusable: dict[str, str] | None = None,
             first_year: int = extract.DEFAULT_FIRST_YEAR,
             last_year: int = extract.DEFAULT_LAST_YEAR) -> DataFrame:
    """Write the eight raw tables to ``raw_dir`` (replacing them) and return the audit.

    Tables whose inputs are unusable are skipped; every other table is still
    written before ``LandingError`` lists the failures.
    """
    unusable = dict(unusable or {})
    failed: dict[str, str] = {}
    builders = {
        "fact_internet_sales": lambda s: extract.internet_sales(s["fact_internet_sales"]),
        "fact_reseller_sales": lambda s: extract.reseller_sales(s["fact_reseller_sales"]),
        "dim_product": lambda s: extract.product_flat(
            s["dim_product"], s["dim_product_subcategory"], s["dim_product_category"]),
        "dim_customer": lambda s: extract.customer_geo(s["dim_customer"], s["dim_geography"]),
        "dim_reseller": lambda s: extract.reseller_geo(s["dim_reseller"], s["dim_geography"]),
        "dim_territory": lambda s: extract.territory(s["dim_sales_territory"]),
        "dim_date": lambda s: extract.calendar_range(s["dim_date"], first_year, last_year),
        "dim_promotion": lambda s: extract.promotion(s["dim_promotion"]),
    }
    tables = {}
    for name, build in builders.items():
        blocked = [src for src in RAW_INPUTS[name] if src in unusable]
        if blocked:
            failed[name] = f"source {blocked[0]} {unusable[blocked[0]]}"
        else:
            tables[name] = build(sources)
    written, write_errors = sinks.publish_all(tables, raw_dir, "replace")
    failed.update(write_errors)
    if failed:
        raise LandingError("raw landing", failed)
    return written_audit(spark, written, {n: len(df.columns) for n, df in tables.items()})


def run_raw_landing(spark: SparkSession, source_dir: str, raw_dir: str) -> DataFrame:
    """Raw job over Parquet sources: check schemas, land, audit."""
    unusable = unusable_sources(check_sources(spark, source_dir))
    sources = {}
    for name in schemas.SOURCE_TABLES:
        if name not in unusable:
            sources[name] = readers.read_source(spark, source_dir, name)
    return land_raw(spark, sources, raw_dir, unusable)


def run_jdbc_landing(spark: SparkSession, url: str, properties: dict, raw_dir: str,
                     parts: int = 64) -> DataFrame:
    """Raw job over a JDBC database: partitioned reads, then the same landing."""
    sources, unusable = {}, {}
    for name in schemas.SOURCE_TABLES:
        try:
            sources[name] = read_jdbc_source(spark, url, name, properties, parts)
        except Exception as exc:
            unusable[name] = f"unreadable: {str(exc).splitlines()[0]}"
    return land_raw(spark, sources, raw_dir, unusable)


def raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw layer of ``source_dir`` into a fresh run folder and audit it."""
    raw_dir = storage.run_folder(spark, "raw") + "/raw"
    return run_raw_landing(spark, source_dir, raw_dir)
