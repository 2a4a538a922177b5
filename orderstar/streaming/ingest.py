"""Streaming ingest of sales-line files: validate, quarantine, append.

Each micro-batch is split into accepted lines (appended to the trusted fact)
and rejected lines with the first rule they break (appended to the
quarantine). Both are written into a folder named after the batch id,
replacing it, so a batch replayed after a failure overwrites its own output
and the checkpoint's commit log makes every file count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import dates, measures
from orderstar.operators import quality
from orderstar.sources import readers, schemas, storage
from orderstar.streaming.sources import read_source_stream

ACCEPTED = "trusted_lines"
REJECTED = "quarantine"
FILES_PER_TRIGGER = 1000
INGEST_COLUMNS = ["channel", "sales_order_number", "sales_order_line_number", "product_key",
                  "party_key", "order_date", "sales_amount", "profit", "margin_pct",
                  "net_revenue"]
_MONEY = ["sales_amount", "total_product_cost", "tax_amt", "freight"]


def enrich(lines: DataFrame) -> DataFrame:
    """Order date and measures of accepted lines, by the trusted-line rules."""
    filled = lines.withColumns({m: measures.zero_filled(m, schemas.MONEY) for m in _MONEY})
    filled = filled.withColumns({
        "order_date": dates.date_from_key("order_date_key"),
        "profit": measures.profit("sales_amount", "total_product_cost"),
    })
    return filled.withColumns({
        "margin_pct": measures.margin_pct("profit", "sales_amount"),
        "net_revenue": measures.net_revenue("sales_amount", "tax_amt", "freight"),
    }).select(*INGEST_COLUMNS)


def validated_stream(spark: SparkSession, source_dir: str, dimension_dir: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Streamed lines of both channels with ``reason`` (null when accepted).
    Dimensions are static tables of ``dimension_dir`` joined to the stream."""
    internet = read_source_stream(spark, source_dir, "fact_internet_sales", files_per_trigger)
    reseller = read_source_stream(spark, source_dir, "fact_reseller_sales", files_per_trigger)
    lines = quality.source_lines(internet, reseller, _MONEY)
    dims = {n: readers.read_source(spark, dimension_dir, n)
            for n in ("dim_date", "dim_product", "dim_customer", "dim_reseller")}
    return quality.validate_lines(lines, dims["dim_date"], dims["dim_product"],
                                  dims["dim_customer"], dims["dim_reseller"])


def run_ingest(spark: SparkSession, source_dir: str, dimension_dir: str, out_dir: str,
               checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Ingest every file available now, then stop; return the accepted lines so far.

    A backlog is worked off in micro-batches of ``files_per_trigger`` files a channel.
    """
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            enrich(batch.where(F.col("reason").isNull())).write.mode("overwrite").parquet(
                f"{out}/{ACCEPTED}/batch_id={batch_id}")
            batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{out}/{REJECTED}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (validated_stream(spark, source_dir, dimension_dir, files_per_trigger)
             .writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return accepted_lines(spark, out)


def accepted_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted lines ingested so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{ACCEPTED}").select(*INGEST_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with their reason, ingested so far."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{REJECTED}").drop("batch_id")


def streaming_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest both facts' files as a stream into a fresh run folder."""
    root = storage.run_folder(spark, "stream-ingest")
    return run_ingest(spark, source_dir, source_dir, f"{root}/out", f"{root}/checkpoint")


STREAMING_SALES_INGEST_SQL = """
WITH lines AS (
  SELECT 'Internet' AS channel, sales_order_number, sales_order_line_number,
    order_date_key, product_key, customer_key AS party_key, order_quantity,
    sales_amount, total_product_cost, tax_amt, freight
  FROM fact_internet_sales
  UNION ALL
  SELECT 'Reseller', sales_order_number, sales_order_line_number, order_date_key,
    product_key, reseller_key, order_quantity, sales_amount, total_product_cost, tax_amt,
    freight
  FROM fact_reseller_sales
), accepted AS (
  SELECT * FROM lines l
  WHERE l.order_date_key IS NOT NULL
    AND EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = l.order_date_key)
    AND l.product_key IS NOT NULL
    AND EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = l.product_key)
    AND l.party_key IS NOT NULL
    AND ((l.channel = 'Internet'
          AND EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = l.party_key))
      OR (l.channel = 'Reseller'
          AND EXISTS (SELECT 1 FROM dim_reseller r WHERE r.reseller_key = l.party_key)))
    AND NOT COALESCE(l.order_quantity < 0, FALSE)
), filled AS (
  SELECT channel, sales_order_number, sales_order_line_number, product_key, party_key,
    CASE WHEN order_date_key BETWEEN 10000101 AND 99991231
         THEN CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) END
      AS order_date,
    COALESCE(sales_amount, 0) AS sales_amount,
    CAST(COALESCE(sales_amount, 0) - COALESCE(total_product_cost, 0) AS DECIMAL(19,4))
      AS profit,
    COALESCE(tax_amt, 0) AS tax_amt, COALESCE(freight, 0) AS freight
  FROM accepted
)
SELECT channel, sales_order_number, sales_order_line_number, product_key, party_key,
  order_date, sales_amount, profit,
  CASE WHEN sales_amount > 0 THEN CAST(profit AS DOUBLE) / CAST(sales_amount AS DOUBLE) * 100
       ELSE 0.0 END AS margin_pct,
  CAST(sales_amount - tax_amt - freight AS DECIMAL(19,4)) AS net_revenue
FROM filled"""
