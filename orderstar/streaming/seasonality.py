"""Quarterly revenue per channel kept up to date as sales lines stream in.

The aggregation keeps one state row per (year, quarter, channel) with no
watermark, so a line of an old quarter counts however late it arrives; the
state is bounded by the calendar, not by the data. Each micro-batch emits the
complete (small) result, which replaces the result table, so replaying a
batch after a failure writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import measures
from orderstar.operators import conform, extract
from orderstar.plans.model_sql import STAR_LINES_CTE, with_ctes
from orderstar.sources import readers, sinks, storage
from orderstar.streaming.sources import read_source_stream

RESULT_TABLE = "quarterly_revenue"


def quarterly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, profit and lines per year, quarter and channel of dated lines."""
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy("year", "quarter", "channel")
            .agg(measures.as_total_money(F.sum("sales_amount")).alias("revenue"),
                 measures.as_total_money(F.sum("profit")).alias("profit"),
                 F.count(F.lit(1)).alias("line_count")))


def streamed_lines(spark: SparkSession, source_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Both channels' trusted lines as one stream."""
    internet = conform.internet_lines(extract.internet_sales(
        read_source_stream(spark, source_dir, "fact_internet_sales", files_per_trigger)))
    reseller = conform.reseller_lines(extract.reseller_sales(
        read_source_stream(spark, source_dir, "fact_reseller_sales", files_per_trigger)))
    cols = ["year", "quarter", "channel", "order_date", "sales_amount", "profit"]
    return internet.select(*cols).unionByName(reseller.select(*cols))


def run_quarterly_revenue(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, update ``out_dir``'s result table, stop.

    Restarting with the same ``checkpoint`` resumes from the stored state and
    offsets: files already counted are not counted again.
    """
    def replace_result(batch: DataFrame, batch_id: int) -> None:
        sinks.publish(batch, out_dir, RESULT_TABLE, "replace")

    query = (quarterly_revenue(streamed_lines(spark, source_dir, files_per_trigger))
             .writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(replace_result)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return readers.read_table(spark, out_dir, RESULT_TABLE)


def streaming_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both facts into quarterly revenue in a fresh run folder."""
    root = storage.run_folder(spark, "stream-quarters")
    return run_quarterly_revenue(spark, source_dir, f"{root}/out", f"{root}/checkpoint")


STREAMING_QUARTERLY_REVENUE_SQL = with_ctes(STAR_LINES_CTE, """
SELECT year, quarter, channel, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
  CAST(SUM(profit) AS DECIMAL(38,4)) AS profit, COUNT(*) AS line_count
FROM star_lines WHERE order_date IS NOT NULL GROUP BY year, quarter, channel""")
