"""Differences between two stored versions of a table, found through digests.

Every stored row carries a digest of its columns. Rows are dealt by their key into
branches, which are folders, and within these into leaves, which lie together in the
files. A small table beside holds the sum of the digests of each leaf. Two versions
are compared by these sums first, so only leaves that differ are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources import readers, sinks

BRANCHES, LEAVES = 64, 64
_DIGEST = ["digest_a", "digest_b"]


def _digests(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart. Hashes skip nulls, so their places count too."""
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(name)
            for seed, name in enumerate(_DIGEST)]


def store_version(rows: DataFrame, folder: str, name: str, keys: list[str]) -> None:
    """Store ``rows`` as table ``name`` of ``folder`` so that versions can be compared."""
    place = F.pmod(F.xxhash64(*keys), F.lit(BRANCHES * LEAVES))
    dealt = rows.withColumn("branch", F.floor(place / LEAVES).cast("int")).hint(
        "rebalance", "branch")
    # digests hardly compress, so they are computed once the rows are where they belong
    stored = dealt.select(*rows.columns, *_digests(rows.columns), place.cast("int").alias("leaf"),
                          "branch")
    sinks.publish(stored, folder, name, partition_by="branch", order_by=("leaf",))
    # sums of hashes, as a repeated row would cancel itself in an exclusive or
    sums = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in _DIGEST]
    sinks.publish(readers.read_table(rows.sparkSession, folder, name).groupBy("branch", "leaf").agg(
        F.count(F.lit(1)).alias("row_count"), *sums), folder, f"{name}_digests")


def changed_leaves(spark: SparkSession, before: str, after: str,
                   name: str) -> list[tuple[int, int]]:
    """(branch, leaf) of the parts that differ between the versions in two folders: at most
    ``BRANCHES * LEAVES``."""
    sides = [readers.read_table(spark, folder, f"{name}_digests") for folder in (before, after)]
    both = sides[0].unionByName(sides[1])
    values = F.struct("row_count", *_DIGEST)
    differing = both.groupBy("branch", "leaf").agg(
        F.count(F.lit(1)).alias("sides"), F.min(values).alias("low"), F.max(values).alias("high")
    ).where("sides = 1 OR low <> high")
    return [(r["branch"], r["leaf"]) for r in differing.collect()]


def changed_keys(spark: SparkSession, before: str, after: str, name: str,
                 keys: list[str]) -> DataFrame:
    """What changed between two versions stored by ``store_version`` with the same ``keys``.

    One row for each key whose rows differ: the key, ``change`` (inserted, deleted or
    changed), and copies_before and copies_after, its number of rows in each. Rows
    are compared in all columns, with how often each occurs; their order does not
    matter and nulls equal each other.
    """
    leaves = changed_leaves(spark, before, after, name)
    counted = []
    for folder, old, new in ((before, 1, 0), (after, 0, 1)):
        stored = readers.read_table(spark, folder, name)
        parts = stored.where(F.col("branch").isin(sorted({b for b, _ in leaves}))
                             & F.col("leaf").isin(sorted(leaf for _, leaf in leaves)))
        counted.append(parts.select(*keys, *_DIGEST, F.lit(old).alias("old"),
                                    F.lit(new).alias("new")))
    # one shuffle by key serves both counts
    rows = counted[0].union(counted[1]).repartition(*keys).groupBy(*keys, *_DIGEST).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    change = (F.when(F.col("copies_before") == 0, "inserted")
              .when(F.col("copies_after") == 0, "deleted").otherwise("changed"))
    return rows.groupBy(*keys).agg(
        F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after"),
        F.max(F.col("old") != F.col("new")).alias("differs")).where("differs").select(
        *keys, change.alias("change"), "copies_before", "copies_after")
