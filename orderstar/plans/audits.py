"""Audits of the source facts and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.operators import conform, quality, star
from orderstar.plans import refresh
from orderstar.plans.model import SalesWarehouse
from orderstar.plans.model_sql import DIMENSIONS_CTE, STAR_LINES_CTE, with_ctes
from orderstar.sources import readers, schemas, sinks, storage


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: exact repeated source rows and order lines with later revisions."""
    src = SalesWarehouse(spark, source_dir).sources
    return quality.duplicate_line_report(src["fact_internet_sales"], src["fact_reseller_sales"])


def _duplicates_sql(source: str, channel: str) -> str:
    return f"""SELECT '{channel}' AS channel, t.n AS total_rows, d.n AS distinct_rows,
  t.n - d.n AS exact_repeats, l.n AS distinct_lines, r.n AS revised_lines
FROM (SELECT COUNT(*) AS n FROM {source}) t,
  (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM {source})) d,
  (SELECT COUNT(*) AS n FROM (SELECT DISTINCT sales_order_number, sales_order_line_number
                              FROM {source})) l,
  (SELECT COUNT(*) AS n FROM (SELECT sales_order_number, sales_order_line_number
                              FROM {source} GROUP BY ALL
                              HAVING COUNT(DISTINCT revision_number) > 1)) r"""


DUPLICATE_LINE_REPORT_SQL = (_duplicates_sql("fact_internet_sales", "Internet")
                             + "\nUNION ALL\n"
                             + _duplicates_sql("fact_reseller_sales", "Reseller"))


def validated_lines(w: SalesWarehouse, extra: list[str] | None = None) -> DataFrame:
    """Both source facts' lines with the first broken rule (null when valid)."""
    src = w.sources
    lines = quality.source_lines(src["fact_internet_sales"], src["fact_reseller_sales"],
                                 extra or [])
    return quality.validate_lines(lines, src["dim_date"], src["dim_product"],
                                  src["dim_customer"], src["dim_reseller"])


QUARANTINE_COLUMNS = ["channel", "sales_order_number", "sales_order_line_number",
                      "revision_number", "reason"]


CHECKED_TABLE = "checked_lines"


def split_and_store(spark: SparkSession, source_dir: str, folder: str
                    ) -> tuple[DataFrame, DataFrame]:
    """Check every source line once and store it in the ``accepted=true`` or the
    ``accepted=false`` partition of one table of ``folder``.

    Returns the stored accepted lines and the stored rejected ones with their reason.
    """
    lines = validated_lines(SalesWarehouse(spark, source_dir)).withColumn(
        "accepted", F.col("reason").isNull())
    path = sinks.publish(lines, folder, CHECKED_TABLE, partition_by="accepted")
    stored = spark.read.schema(lines.schema).parquet(path)
    return (stored.where("accepted").drop("accepted", "reason"),
            stored.where("NOT accepted").drop("accepted"))


def sales_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rejected source line with the first rule it breaks, as stored in
    quarantine (accepted lines are written alongside)."""
    _, rejected = split_and_store(spark, source_dir, storage.run_folder(spark, "quarantine"))
    return rejected.select(*QUARANTINE_COLUMNS)


SALES_LINE_QUARANTINE_SQL = """
WITH lines AS (
  SELECT 'Internet' AS channel, sales_order_number, sales_order_line_number, revision_number,
    order_date_key, product_key, customer_key AS party_key, order_quantity
  FROM fact_internet_sales
  UNION ALL
  SELECT 'Reseller', sales_order_number, sales_order_line_number, revision_number,
    order_date_key, product_key, reseller_key, order_quantity
  FROM fact_reseller_sales
), checked AS (
  SELECT l.*,
    CASE
      WHEN l.order_date_key IS NULL
        OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = l.order_date_key)
        THEN 'bad_order_date'
      WHEN l.product_key IS NULL
        OR NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_key = l.product_key)
        THEN 'unknown_product'
      WHEN l.party_key IS NULL
        OR (l.channel = 'Internet'
            AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = l.party_key))
        OR (l.channel = 'Reseller'
            AND NOT EXISTS (SELECT 1 FROM dim_reseller r WHERE r.reseller_key = l.party_key))
        THEN 'unknown_party'
      WHEN l.order_quantity < 0 THEN 'negative_quantity'
    END AS reason
  FROM lines l
)
SELECT channel, sales_order_number, sales_order_line_number, revision_number, reason
FROM checked WHERE reason IS NOT NULL"""


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star-fact rows whose foreign keys are null or match no published dimension row."""
    w = SalesWarehouse(spark, source_dir)
    internet = F.col("channel") == conform.INTERNET
    reseller = F.col("channel") == conform.RESELLER
    every = F.lit(True)
    checks = {
        "time_key": (F.col("time_key"), every),
        "product_key": (F.col("product_key"), every),
        "customer_key": (F.col("party_key"), internet),
        "reseller_key": (F.col("party_key"), reseller),
        "territory_key": (F.col("territory_key"), every),
        "channel_key": (F.col("channel_key"), every),
    }
    keys = {
        "time_key": w.time_dim.select("time_key"),
        "product_key": w.product_dim.select("product_key"),
        "customer_key": w.customer_dim.select("customer_key"),
        "reseller_key": w.reseller_dim.select("reseller_key"),
        "territory_key": w.territory_dim.select("territory_key"),
        "channel_key": w.channels.select("channel_key"),
    }
    return quality.orphan_key_audit(star.sales_fact(w.unified_lines, w.channels), keys, checks)


def _orphan_sql(name: str, key: str, dim: str, dim_key: str, where: str = "TRUE") -> str:
    return f"""SELECT '{name}' AS foreign_key, COUNT(*) AS checked_rows,
  COUNT(*) FILTER (WHERE f.{key} IS NULL) AS null_rows,
  COUNT(*) FILTER (WHERE f.{key} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM {dim} d WHERE d.{dim_key} = f.{key})) AS orphan_rows
FROM star_lines f WHERE {where}"""


ORPHAN_KEY_AUDIT_SQL = with_ctes(
    STAR_LINES_CTE + ",\n" + DIMENSIONS_CTE + ",\nchannel_dim AS (SELECT 1 AS channel_key "
    "UNION ALL SELECT 2)",
    "\nUNION ALL\n".join([
        _orphan_sql("time_key", "time_key", "time_mart", "time_key"),
        _orphan_sql("product_key", "product_key", "product_mart", "product_key"),
        _orphan_sql("customer_key", "party_key", "customer_mart", "customer_key",
                    "f.channel = 'Internet'"),
        _orphan_sql("reseller_key", "party_key", "reseller_mart", "reseller_key",
                    "f.channel = 'Reseller'"),
        _orphan_sql("territory_key", "territory_key", "territory_mart", "territory_key"),
        _orphan_sql("channel_key", "channel_key", "channel_dim", "channel_key"),
    ]))


# --- Layers against their source ----------------------------------------------------

_LINE_SUMS = {"quantity": "order_quantity", "revenue": "sales_amount",
              "total_cost": "total_product_cost", "tax": "tax_amt", "freight": "freight"}
LAYERS = ["source", "raw", "trusted", "refined"]


def _line_figures(layer: str, lines: DataFrame, names: dict[str, str]) -> DataFrame:
    """Lines and summed measures per channel; ``names`` maps each figure to its column."""
    return lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.sum(c).cast("bigint" if n == "quantity" else schemas.TOTAL_MONEY).alias(n)
          for n, c in names.items()]).withColumn("layer", F.lit(layer))


def reconcile_layers(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Sales lines and amounts of each layer stored below ``root`` beside the source's.

    One row per layer and channel; ``matches`` tells whether all its figures equal
    those of the source.
    """
    folders = refresh.layer_folders(root)

    def both(read, folder: str) -> DataFrame:
        columns = list(_LINE_SUMS.values())
        return read(spark, folder, "fact_internet_sales").select(
            F.lit(conform.INTERNET).alias("channel"), *columns).unionByName(
            read(spark, folder, "fact_reseller_sales").select(
                F.lit(conform.RESELLER).alias("channel"), *columns))

    found = (_line_figures("source", both(readers.read_source, source_dir), _LINE_SUMS)
             .unionByName(_line_figures("raw", both(readers.read_raw, folders["raw"]), _LINE_SUMS))
             .unionByName(_line_figures("trusted", readers.read_trusted(
                 spark, folders["trusted"], "fato_vendas"), _LINE_SUMS))
             .unionByName(_line_figures("refined", readers.read_mart(
                 spark, folders["refined"], "fato_vendas"), {n: n for n in _LINE_SUMS})))
    expected = spark.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in LAYERS])).alias("layer")).select(
        "layer", F.explode(F.array(F.lit(conform.INTERNET), F.lit(conform.RESELLER)))
        .alias("channel"))
    types = {f.name: f.dataType for f in found.schema.fields}
    figures = ["line_count", *_LINE_SUMS]
    rows = expected.join(found, ["layer", "channel"], "left").select(
        "layer", "channel",
        *[F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c) for c in figures])
    source = F.max(F.when(F.col("layer") == "source", F.struct(*figures))).over(
        Window.partitionBy("channel"))
    return rows.withColumn("matches", F.struct(*figures) == source)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers into a fresh run folder and compare each with the source."""
    root = storage.run_folder(spark, "reconcile")
    refresh.run_layers(spark, source_dir, root)
    return reconcile_layers(spark, source_dir, root)


LAYER_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT 'Internet' AS channel, order_quantity, sales_amount, total_product_cost, tax_amt, freight
  FROM fact_internet_sales
  UNION ALL
  SELECT 'Reseller', order_quantity, sales_amount, total_product_cost, tax_amt, freight
  FROM fact_reseller_sales
)
SELECT layer, channel, COUNT(*) AS line_count, CAST(SUM(order_quantity) AS BIGINT) AS quantity,
  SUM(sales_amount) AS revenue, SUM(total_product_cost) AS total_cost, SUM(tax_amt) AS tax,
  SUM(freight) AS freight, TRUE AS matches
FROM lines, (VALUES ('source'), ('raw'), ('trusted'), ('refined')) AS layers(layer)
GROUP BY layer, channel"""
