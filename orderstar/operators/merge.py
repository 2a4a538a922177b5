"""Upserting later revisions of order lines into a stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.storage import cut_lineage


def latest_revisions(lines: DataFrame, keys: list[str], revision: str = "revision_number",
                     surrogate: str | None = None) -> DataFrame:
    """One row per key: the row with the highest revision. It takes the smallest
    ``surrogate`` of its key's rows, if that column is named.

    A plain aggregation (max of a struct led by the revision), so it combines
    map-side and no key's rows are ever collected into a list. Rows sharing a
    key and a revision are copies, so which copy wins does not matter.
    """
    others = [c for c in lines.columns if c not in keys and c not in (revision, surrogate)]
    best = F.max(F.struct(F.col(revision).alias(revision), *others)).alias("_best")
    kept = [surrogate] if surrogate else []
    return lines.groupBy(*keys).agg(best, *[F.min(c).alias(c) for c in kept]).select(
        *keys, *kept, *[F.col(f"_best.{c}").alias(c) for c in [revision, *others]]
    ).select(*lines.columns)


def merge_revisions(target: DataFrame, batch: DataFrame, keys: list[str],
                    revision: str = "revision_number",
                    surrogate: str | None = None) -> DataFrame:
    """Target with a change batch merged in: a matched line takes the higher
    revision, an unmatched one is inserted, identical repeats collapse.
    Merging the same batch again gives the same rows. Matched lines keep their
    ``surrogate`` key if the batch's are higher."""
    return latest_revisions(target.unionByName(batch.select(*target.columns)), keys, revision,
                            surrogate)


# Up to so many keys of a batch are looked up in memory: about 100 MB.
SMALL_BATCH = 2_000_000


def split_by_keys(target: DataFrame, batch: DataFrame, keys: list[str]
                  ) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``target`` whose key may occur in ``batch``, and all others.

    Digests of the keys are compared, so the first may hold a few rows too many;
    null keys equal each other. The rows of ``target`` are not moved for that. A
    batch of over ``SMALL_BATCH`` keys splits nothing off: the others are None.
    """
    digest = F.xxhash64(*keys)
    wanted = cut_lineage(batch.select(digest.alias("_digest")).distinct())
    if wanted.count() > SMALL_BATCH:
        return target, None
    marked = target.withColumn("_digest", digest)
    return tuple(marked.join(F.broadcast(wanted), "_digest", how).select(*target.columns)
                 for how in ("left_semi", "left_anti"))


def merge_into_unique(target: DataFrame, batch: DataFrame, keys: list[str], partition: str,
                      surrogate: str | None = None) -> DataFrame:
    """``merge_revisions`` for a stored ``target`` that holds each key once, to be written
    by ``partition``. Only rows that a small batch may change are moved."""
    met, others = split_by_keys(target, batch, keys)
    merged = merge_revisions(met, batch, keys, surrogate=surrogate).hint("rebalance", partition)
    return merged if others is None else others.unionByName(merged)
