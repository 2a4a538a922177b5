"""Groups of rows joined by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.storage import cut_lineage


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node it is joined with.

    In each round a node takes the smallest label among its neighbours', then that
    label's own label, which halves the way left. Rounds are stored, so a lost
    executor costs one at most.
    """
    both = cut_lineage(links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
        links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.min("other").alias("label"))
                         .select("node", F.least("node", "label").alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("label").alias("near"))
        lower = cut_lineage(labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        above = lower.select(F.col("node").alias("label"), F.col("label").alias("above"))
        jumped = cut_lineage(lower.join(above, "label").select(
            "node", "old", F.col("above").alias("label")))
        if jumped.where("label <> old").isEmpty():
            return jumped.select("node", "label")
        labels = jumped.drop("old")
