"""Distinct numbers for documents whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.storage import scratch_table


def numbered_documents(docs: DataFrame) -> tuple[DataFrame, bool]:
    """Each row of ``docs`` (doc_id, text and any others) as ``doc``, with ``row``, a
    distinct number that follows doc_id; and whether that is doc_id itself.

    Tables with missing or repeated ids are sorted by doc_id and text, null ids
    first, and stored with their positions.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), F.struct("*").alias("doc"))
    if rows.groupBy("row").count().where("row IS NULL OR count > 1").isEmpty():
        return rows, True
    path = scratch_table(docs.sparkSession, "numbered-texts")
    (rows.orderBy("row", "doc.text")
     .select(F.monotonically_increasing_id().alias("row"), "doc").write.parquet(path))
    return docs.sparkSession.read.parquet(path), False
