"""Run the three layer jobs in order, or rerun one of them alone."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from orderstar.plans.conforming import run_trusted
from orderstar.plans.landing import run_raw_landing
from orderstar.plans.publishing import run_refined
from orderstar.sources import storage

log = logging.getLogger(__name__)

STAGES = ("raw", "trusted", "refined")
STAGE_REPORT_COLUMNS = "stage string, status string, tables_written int, seconds double"


class StageFailed(RuntimeError):
    """A stage of the refresh failed; ``report`` holds the rows of the stages attempted."""

    def __init__(self, stage: str, report: list[tuple], cause: Exception):
        self.report = report
        super().__init__(f"stage {stage} failed: {cause}")


def layer_folders(root: str) -> dict[str, str]:
    """The folder of each layer below ``root``."""
    root = root.rstrip("/")
    return {"raw": f"{root}/raw", "trusted": f"{root}/trusted", "refined": f"{root}/mart"}


def run_stage(spark: SparkSession, stage: str, source_dir: str, root: str) -> DataFrame:
    """Run one stage's job; later stages read the earlier layer from storage."""
    folders = layer_folders(root)
    if stage == "raw":
        return run_raw_landing(spark, source_dir, folders["raw"])
    if stage == "trusted":
        return run_trusted(spark, folders["raw"], folders["trusted"])
    if stage == "refined":
        return run_refined(spark, folders["trusted"], folders["refined"])
    raise ValueError(f"unknown stage {stage!r}; use one of {STAGES}")


def run_layers(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Full refresh: raw, trusted, refined in order, timing each stage.

    The first failing stage stops the run with ``StageFailed``; later stages
    are not attempted.
    """
    report: list[tuple] = []
    for stage in STAGES:
        start = time.perf_counter()
        try:
            audit = run_stage(spark, stage, source_dir, root)
            written = audit.count()
        except Exception as exc:
            report.append((stage, "failed", 0, time.perf_counter() - start))
            log.error("stage %s failed: %s", stage, exc)
            raise StageFailed(stage, report, exc) from exc
        report.append((stage, "ok", written, time.perf_counter() - start))
        log.info("stage %s: %d tables in %.2fs", stage, written, report[-1][3])
    return spark.createDataFrame(report, STAGE_REPORT_COLUMNS)


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of all three layers into a fresh run folder."""
    return run_layers(spark, source_dir, storage.run_folder(spark, "refresh"))


def stage_rerun(spark: SparkSession, source_dir: str, stage: str = "trusted") -> DataFrame:
    """Refresh all layers once, then rerun ``stage`` alone from the tables on storage.

    The rerun replaces only that stage's tables and returns its job's output.
    """
    root = storage.run_folder(spark, "rerun")
    run_layers(spark, source_dir, root)
    return run_stage(spark, stage, source_dir, root)
