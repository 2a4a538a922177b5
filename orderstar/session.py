"""A Spark session configured for the warehouse's jobs.

The settings matter more as data grows: adaptive execution coalesces small
shuffle partitions, splits skewed join partitions (a hot product or buyer can
hold a large share of the lines) and turns joins whose build side turns out
small at run time into broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "orderstar", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf``.

    Size ``shuffle_partitions`` so a partition holds roughly 100-200 MB of the
    largest shuffled table (AQE then merges the small ones).
    ``spark.checkpoint.dir`` must name shared storage; it is left to the
    cluster's own setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
