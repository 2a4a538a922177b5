"""Mixing sources to target weights by repeating and skipping whole documents.

Each source gets a target number of words. Its repetition rate is that target over
its own words: every document is taken as often as the rate's whole part says, and
once more with a probability of the rest. Hashes of the documents decide these
draws, so a rerun takes the same ones. All work is in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.ordering import dense_sequence
from orderstar.sources.readers import read_table
from orderstar.sources.storage import scratch_table

WEIGHTS, SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2
DRAWS = 64
_BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null.

    Each word becomes one character, so a long text needs no list of its words.
    """
    words = F.regexp_replace(F.rtrim(text, F.lit(_BLANKS)),
                             r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+", ".")
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_table(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sized(docs: DataFrame) -> DataFrame:
    """source, size and draw (the hash that decides for a document) of each row, with doc_id."""
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                       word_count(F.col("text").cast("string")).alias("size"), _draw_key())


def _draw_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("draw")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """source, source_size and target for each source of ``sized`` (source, size).

    The sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words by them. No target exceeds ``most_repeats`` times its
    source's size; what is above is shared again until none is.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = dense_sequence(sources, [F.col("source").asc_nulls_last()], "place")
    turn = (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")
    weighted = _stored(placed.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn)
        .alias("weight")), "source-weights")
    limit = F.col("source_size") * most_repeats
    words = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None  # words for each unit of weight; sources at their limit
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        found = weighted.agg(F.count_if(at_limit).alias("full"),
                             F.sum(F.when(at_limit, limit)).alias("settled"),
                             F.sum(F.when(~at_limit, F.col("weight"))).alias("open")).first()
        if found["full"] == full or not found["open"]:
            break
        full = found["full"]
        level = (share * words - (found["settled"] or 0)) / found["open"]
    target = F.least(limit.cast("double"), F.col("weight") * F.lit(level))
    return weighted.select("source", "source_size", target.alias("target"))


def _copies(target: Column, size: Column, draw: Column, seed: Column) -> Column:
    """How often a document is taken: the whole part of its source's rate, and once
    more if its hash falls below the rest."""
    rate = F.when(size > 0, target / size).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64(draw, seed), 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.withColumnRenamed("source", "_source")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source_targets`` with a ``seed`` for each source's draws.

    Of ``DRAWS`` seeds it is the one whose documents come nearest to the target,
    which matters where few long documents hold most of a source.
    """
    targets = _stored(source_targets(sized, weights, share, most_repeats), "source-targets")
    size = F.col("size") * _copies(F.col("target"), F.col("source_size"), F.col("draw"),
                                   F.col("seed"))
    # words taken for each source and seed: rows are summed before the shuffle
    tried = (_with_targets(sized, targets)
             .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(DRAWS))))
             .groupBy("source", "source_size", "target", "seed").agg(F.sum(size).alias("taken")))
    miss = F.struct(F.abs(F.col("taken") - F.col("target")), "seed")
    return _stored(tried.groupBy("source", "source_size", "target").agg(
        F.min_by("seed", miss).alias("seed")), "source-rates")


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
               most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each of ``docs`` (doc_id, source, text).

    One row per row of ``docs``: doc_id, size (its words), source_size, target and
    copies. A null text has no words, and a source without words has target 0 and
    is not taken. A null source is one of its own. Rows equal in doc_id and text
    are taken alike. An empty table gives no rows.
    """
    sized = _stored(_sized(docs), "document-sizes")
    copies = _copies(F.col("target"), F.col("source_size"), F.col("draw"), F.col("seed"))
    return _with_targets(sized, source_rates(sized, weights, share, most_repeats)).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                    most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` with all its columns, as often as
    ``mix_counts`` says."""
    rates = source_rates(_stored(_sized(docs), "document-sizes"), weights, share, most_repeats)
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string"), _draw_key())
    copies = _copies(F.col("target"), F.col("source_size"), F.col("draw"), F.col("seed"))
    return (_with_targets(rows, rates).select("doc", copies.alias("copies")).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that the default mix takes of every document."""
    return mix_counts(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
