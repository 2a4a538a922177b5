"""Incremental upkeep of the sales fact: merge later line revisions in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import conform, merge
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers, schemas, sinks, storage

LINE_KEYS = ["channel", "sales_order_number", "sales_order_line_number"]
MERGED_COLUMNS = [*LINE_KEYS, "revision_number", "order_quantity", "sales_amount", "profit",
                  "ship_date"]
FACT_TABLE = "fact_lines"
FACT_BUCKETS = 16


def revision_lines(w: SalesWarehouse) -> DataFrame:
    """Trusted lines of both channels with every trusted column and their revision."""
    frames = []
    for table, channel, buyer in (
            ("fact_internet_sales", conform.INTERNET, "customer_key"),
            ("fact_reseller_sales", conform.RESELLER, "reseller_key")):
        raw = w.sources[table].select(
            *[c for c, _ in schemas.RAW_COLUMNS[table]], "revision_number")
        lines = conform.sales_lines(raw, channel, carry=("revision_number",))
        frames.append(lines.withColumnRenamed(buyer, "party_key").select(
            *conform.UNIFIED_LINE_COLUMNS, "revision_number"))
    return frames[0].unionByName(frames[1])


def _bucketed(lines: DataFrame, buckets: int) -> DataFrame:
    number = F.coalesce("sales_order_number", F.lit(""))
    return lines.withColumn("bucket", F.pmod(F.crc32(number), F.lit(buckets)).cast("int"))


def store_fact(lines: DataFrame, folder: str, table: str = FACT_TABLE,
               buckets: int = FACT_BUCKETS) -> None:
    """Store each of ``lines`` once, at its highest revision, for later merges: in
    ``buckets`` partitions by order number."""
    # One shuffle serves the choice of revisions and the layout: a task gets whole slices of
    # few buckets, so it writes few files, and a large order is spread over many tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.xxhash64(*LINE_KEYS), F.lit(max(1, 4 * tasks // buckets)))
    dealt = _bucketed(lines, buckets).withColumn("_slice", place).repartition("bucket", "_slice")
    latest = merge.latest_revisions(dealt, ["bucket", "_slice", *LINE_KEYS]).drop("_slice")
    sinks.publish(latest, folder, table, partition_by="bucket")


def merge_into(spark: SparkSession, folder: str, batch: DataFrame, table: str = FACT_TABLE,
               buckets: int = FACT_BUCKETS) -> DataFrame:
    """Merge ``batch`` into the table that ``store_fact`` stored with as many ``buckets``.

    Only the buckets that hold orders of the batch are read and rewritten. Each
    new bucket takes the old one's place once all are complete. A merge that was
    interrupted is simply run again: what it had begun to put in place is
    completed first, and merging is idempotent.
    """
    sinks.finish_replacement(spark, folder, table)
    changes = storage.cut_lineage(_bucketed(batch, buckets))
    touched = [r["bucket"] for r in changes.select("bucket").distinct().collect()]
    stored = spark.read.schema(changes.schema).parquet(readers.table_path(folder, table))
    if touched:
        merged = merge.merge_into_unique(stored.where(F.col("bucket").isin(touched)), changes,
                                         LINE_KEYS, "bucket")
        sinks.replace_partitions(merged, folder, table, "bucket", touched)
    return spark.read.schema(changes.schema).parquet(
        readers.table_path(folder, table)).drop("bucket")


def incremental_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the first revisions as the fact, then merge every later revision in."""
    lines = revision_lines(SalesWarehouse(spark, source_dir))
    folder = storage.run_folder(spark, "merge")
    store_fact(lines.where(F.col("revision_number") == 1), folder)
    return merge_into(spark, folder, lines.where(F.col("revision_number") > 1)).select(
        *MERGED_COLUMNS)


INCREMENTAL_FACT_MERGE_SQL = """
WITH lines AS (
  SELECT 'Internet' AS channel, sales_order_number, sales_order_line_number,
    revision_number, COALESCE(order_quantity, 0) AS order_quantity,
    COALESCE(sales_amount, 0) AS sales_amount,
    CAST(COALESCE(sales_amount, 0) - COALESCE(total_product_cost, 0) AS DECIMAL(19,4))
      AS profit,
    CAST(ship_date AS DATE) AS ship_date
  FROM fact_internet_sales
  UNION ALL
  SELECT 'Reseller', sales_order_number, sales_order_line_number, revision_number,
    COALESCE(order_quantity, 0), COALESCE(sales_amount, 0),
    CAST(COALESCE(sales_amount, 0) - COALESCE(total_product_cost, 0) AS DECIMAL(19,4)),
    CAST(ship_date AS DATE)
  FROM fact_reseller_sales
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY channel, sales_order_number, sales_order_line_number
    ORDER BY revision_number DESC) AS rn
  FROM lines
)
SELECT channel, sales_order_number, sales_order_line_number, revision_number,
  order_quantity, sales_amount, profit, ship_date
FROM ranked WHERE rn = 1"""
