"""Upkeep of stored layers: members for unmatched keys, and erasure of personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import conform, members
from orderstar.plans import refresh
from orderstar.plans.model_sql import DIMENSIONS_CTE, STAR_LINES_CTE, with_ctes
from orderstar.sources import readers, sinks, storage

FACT = "fato_vendas"


# --- Members for unmatched keys ---------------------------------------------------------

def add_missing_members(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Add a placeholder member for every key of the published fact that its dimension lacks.

    Afterwards inner joins of the fact with its dimensions lose no line. Null
    keys of the fact become ``members.NO_KEY``; only the years that hold one are
    rewritten. Members that exist stay as they are. Returns the added members
    with the lines and revenue that hold them. A repeated run adds none, and an
    interrupted one is simply repeated.
    """
    dimensions = {}
    for _, _, table, _ in members.FOREIGN_KEYS.values():
        sinks.finish_replacement(spark, mart_dir, table)
        dimensions[table] = readers.read_mart(spark, mart_dir, table)
    sinks.finish_replacement(spark, mart_dir, FACT)
    fact = readers.read_table(spark, mart_dir, FACT)
    missing = storage.cut_lineage(members.missing_members(fact, dimensions))
    touched = {r[0] for r in missing.select("foreign_key").distinct().collect()}
    for name in touched:
        table = members.FOREIGN_KEYS[name][2]
        sinks.publish(members.placeholders(missing, name), mart_dir, table, "append")

    keys = {column for column, _, _, _ in members.FOREIGN_KEYS.values()}
    keyless: Column = reduce(Column.__or__, [F.col(c).isNull() for c in sorted(keys)])
    years = [r[0] for r in fact.where(keyless).select("year").distinct().collect()]
    if years:
        rewritten = reduce(Column.__or__, [F.col("year").eqNullSafe(F.lit(y)) for y in years])
        sinks.replace_partitions(members.without_null_keys(fact.where(rewritten)),
                                 mart_dir, FACT, "year", years)
    return missing


def missing_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart into a fresh run folder and add the members that its fact misses."""
    root = storage.run_folder(spark, "members")
    refresh.run_layers(spark, source_dir, root)
    return add_missing_members(spark, refresh.layer_folders(root)["refined"])


def _missing_sql(name: str, key: str, dimension: str, dimension_key: str,
                 where: str = "TRUE") -> str:
    return f"""SELECT '{name}' AS foreign_key, CAST(f.{key} AS BIGINT) AS member_key,
  COUNT(*) AS line_count, CAST(SUM(f.revenue) AS DECIMAL(38,4)) AS revenue
FROM star_lines f
WHERE {where} AND NOT EXISTS (SELECT 1 FROM {dimension} d WHERE d.{dimension_key} = f.{key})
GROUP BY f.{key}"""


MISSING_DIMENSION_MEMBERS_SQL = with_ctes(
    STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE, "\nUNION ALL\n".join([
        _missing_sql("time_key", "time_key", "time_mart", "time_key"),
        _missing_sql("product_key", "product_key", "product_mart", "product_key"),
        _missing_sql("customer_key", "party_key", "customer_mart", "customer_key",
                     "f.channel = 'Internet'"),
        _missing_sql("reseller_key", "party_key", "reseller_mart", "reseller_key",
                     "f.channel = 'Reseller'"),
        _missing_sql("territory_key", "territory_key", "territory_mart", "territory_key")]))


# --- Erasure of personal data -----------------------------------------------------------

KEEP_DAYS = 730

# The customer table of each layer, and all columns that identify a person in any of them.
CUSTOMER_TABLES = {"raw": "dim_customer", "trusted": "dim_customer", "refined": "dim_cliente"}
PERSONAL = ["customer_alternate_key", "first_name", "last_name", "full_name", "customer_name",
            "birth_date", "postal_code"]


def customer_activity(fact: DataFrame, days: DataFrame, customers: DataFrame,
                      keep_days: int) -> DataFrame:
    """Per customer, the last day of an Internet order and whether the data is to be erased:
    without an order, or with the last one over ``keep_days`` before the latest of all.

    Only orders on one of ``days`` (column date) count, and only those of known customers.
    """
    last = (fact.where(F.col("channel") == conform.INTERNET)
            .groupBy(F.col("party_key").alias("customer_key"), F.col("order_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .join(days.select("date"), "date", "left_semi")
            .groupBy("customer_key").agg(F.max("date").alias("last_order_date")))
    known = storage.cut_lineage(
        customers.select("customer_key").where("customer_key IS NOT NULL").distinct()
        .join(last, "customer_key", "left"))
    latest = known.agg(F.max("last_order_date")).first()[0]
    days_ago = F.date_diff(F.lit(latest).cast("date"), "last_order_date")
    return known.withColumn("erased", F.coalesce(days_ago > keep_days, F.lit(True)))


def erase_inactive_customers(spark: SparkSession, root: str, keep_days: int = KEEP_DAYS
                             ) -> tuple[DataFrame, list[str]]:
    """Erase who inactive customers are from all layers below ``root``; see
    ``customer_activity`` for who is inactive.

    Their rows stay, with nulls as names, birth date, postal code and alternate
    key, so no sales figure changes and later stages can be run again. An
    interrupted run is simply repeated.

    Returns the published customers as read back, and the folders that still
    hold older copies of the tables. The erasure is complete once the caller,
    or the storage's retention, has removed these.
    """
    folders = refresh.layer_folders(root)
    for layer, table in CUSTOMER_TABLES.items():
        sinks.finish_replacement(spark, folders[layer], table)
    mart = folders["refined"]
    activity = customer_activity(
        readers.read_mart(spark, mart, FACT), readers.read_mart(spark, mart, "dim_tempo"),
        readers.read_mart(spark, mart, "dim_cliente"), keep_days)
    older = []
    for layer, table in CUSTOMER_TABLES.items():
        stored = readers.read_table(spark, folders[layer], table)
        marked = stored.join(activity.select("customer_key", "erased"), "customer_key", "left")
        kept = ~F.coalesce("erased", F.lit(True))
        sinks.publish(marked.select(*[F.when(kept, F.col(c)).alias(c) if c in PERSONAL else c
                                      for c in stored.columns]), folders[layer], table)
        older += sinks.older_copies(spark, folders[layer], table)
    report = readers.read_mart(spark, mart, "dim_cliente").join(activity, "customer_key", "left")
    return report.select(
        "customer_key", "last_order_date", F.coalesce("erased", F.lit(True)).alias("erased"),
        "customer_name", "birth_date", "postal_code", "income_band", "country"), older


def customer_data_erasure(spark: SparkSession, source_dir: str,
                          keep_days: int = KEEP_DAYS) -> DataFrame:
    """Refresh all layers into a fresh run folder and erase inactive customers from them,
    older copies of their tables included."""
    root = storage.run_folder(spark, "erasure")
    refresh.run_layers(spark, source_dir, root)
    report, older = erase_inactive_customers(spark, root, keep_days)
    for copy in older:  # all made by this run, below its own folder
        storage.drop_scratch_table(spark, copy)
    return report


CUSTOMER_DATA_ERASURE_SQL = with_ctes(STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + f""",
last_orders AS (
  SELECT party_key, MAX(order_date) AS last_order_date FROM star_lines
  WHERE channel = 'Internet' AND order_date IN (SELECT date FROM time_mart)
    AND party_key IN (SELECT customer_key FROM customer_mart)
  GROUP BY party_key
), activity AS (
  SELECT c.*, o.last_order_date, o.last_order_date IS NULL OR
    (SELECT MAX(last_order_date) FROM last_orders) - o.last_order_date > {KEEP_DAYS} AS erased
  FROM customer_mart c LEFT JOIN last_orders o ON c.customer_key = o.party_key
)""", """
SELECT customer_key, last_order_date, erased,
  CASE WHEN NOT erased THEN customer_name END AS customer_name,
  CASE WHEN NOT erased THEN birth_date END AS birth_date,
  CASE WHEN NOT erased THEN postal_code END AS postal_code, income_band, country
FROM activity""")
