"""Where jobs put intermediate and published data.

The cluster names a shared folder in ``spark.checkpoint.dir``. Lineage is cut
there with a reliable ``checkpoint()`` (never a machine-local one), and jobs
started without an explicit output folder get a fresh run folder below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Of Parquet files: a sales fact takes nearly half as much space as with Spark's default.
COMPRESSION = "zstd"


class StorageNotConfigured(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None:
        root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root and context is not None:
            context.setCheckpointDir(root)
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/orderstar-runs/{label}-{uuid.uuid4().hex[:12]}"


def scratch_table(spark: SparkSession, label: str) -> str:
    """A new path below the shared checkpoint root for an intermediate table."""
    return f"{checkpoint_root(spark)}/orderstar-scratch/{label}-{uuid.uuid4().hex}"


def drop_scratch_table(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the caller made by ``scratch_table`` and no
    longer reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and return a plan that reads it back.

    The result keeps the partitioning and in-partition order of ``df``, and a
    lost executor re-reads the files instead of recomputing the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
