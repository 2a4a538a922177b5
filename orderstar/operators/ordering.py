"""Global order without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one task.
Both operators here instead:

1. range-partition and sort the rows by the requested order (Spark samples the
   sort key to pick balanced ranges) and stamp each row with its position:
   the range's index in the high bits, the row's place inside it in the low
   bits (``monotonically_increasing_id``);
2. write that to a table in the shared checkpoint folder and read it back,
   so every later pass sees the same stored positions however it is
   partitioned, and a lost executor re-reads files rather than re-sorting;
3. total the rows (and values) of each range - one row per range, bounded by
   the partition count, not by the data - and prefix-sum those totals;
4. broadcast the offsets back and add them to the in-range position.

``sequence_by_text`` needs no sampling of whole rows and no stored copy, where the order
begins with a text of which a few characters already split the rows well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.sources.storage import COMPRESSION, cut_lineage, scratch_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1
_TIES = 1 << 14


def _positioned(df: DataFrame, order: list[Column], path: str,
                split_ties: bool = False) -> DataFrame:
    """``df`` sorted and stamped with ``_pos``, stored at ``path`` and read back.

    With ``split_ties``, rows equal in every sort key are dealt into ``_TIES`` groups by
    their position in the input (deterministic for a given input), so a large
    group of identical rows can be spread over several ranges instead of
    landing in one task.
    """
    if split_ties:
        df = df.withColumn("_input_pos", F.pmod(F.monotonically_increasing_id(), F.lit(_TIES)))
        order = [*order, F.col("_input_pos")]
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    if split_ties:
        ordered = ordered.drop("_input_pos")
    ordered.write.parquet(path, compression=COMPRESSION)
    stored = df.sparkSession.read.parquet(path)
    return stored.withColumn("_part", F.shiftright(F.col("_pos"), _ROW_BITS))


def _in_range(pos: str = "_pos") -> Column:
    return F.col(pos).bitwiseAND(F.lit(_ROW_MASK))


def dense_sequence(df: DataFrame, order: list[Column], name: str,
                   path: str | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps in the given total order.

    Rows equal in every sort key may take their numbers in any order. The result
    reads the sorted rows from ``path``, a new scratch table unless given.
    """
    path = path or scratch_table(df.sparkSession, "sequence")
    stored = _positioned(df, order, path, split_ties=True)
    stats = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"))
    numbered = stored.join(F.broadcast(offsets), "_part", "left")
    key = F.col("_rows_before") + _in_range() + 1
    return numbered.withColumn(name, key.cast("bigint")).drop("_pos", "_part", "_rows_before")


MOST_GROUPS = 1 << 17
LARGEST_GROUP = 1_000_000
_LONGEST_LEAD = 16


def sequence_by_text(df: DataFrame, first: str, text: str, rest: list[Column], name: str,
                     largest_group: int = LARGEST_GROUP) -> DataFrame | None:
    """``dense_sequence`` for the order ``first``, ``text``, then ``rest``, nulls first.

    Rows that agree in ``first`` and in the first characters of ``text`` form a group. The
    groups are counted from these two columns alone; a row's number is its place in its
    group after all rows of earlier groups. How many characters to take is estimated from
    a hundredth of the rows, so that there are up to about ``MOST_GROUPS`` groups of about a
    thousand rows or more; it changes no number. None if a group has over
    ``largest_group`` rows, since one task has to sort it.

    ``df`` is read again whenever the result is.
    """
    def lead(length: int) -> Column:
        return F.substring(text, 1, length)

    rows, *found = df.select(first, text).sample(0.01, seed=1).agg(
        F.count(F.lit(1)), *[F.approx_count_distinct(F.struct(first, lead(n)))
                             for n in range(1, _LONGEST_LEAD + 1)]).first()
    length = max(sum(n <= min(MOST_GROUPS, rows / 10) for n in found), 1)
    counts = df.groupBy(F.col(first).alias("_first"), lead(length).alias("_lead")).agg(
        F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(F.col("_first").asc_nulls_first(), F.col("_lead").asc_nulls_first()
                            ).rowsBetween(Window.unboundedPreceding, -1)
    groups = cut_lineage(counts.withColumn("_rows_before", F.coalesce(
        F.sum("_rows").over(before), F.lit(0))))
    if (groups.agg(F.max("_rows")).first()[0] or 0) > largest_group:
        return None
    offsets = groups.drop("_rows")
    grouped = df.join(F.broadcast(offsets), F.col(first).eqNullSafe(F.col("_first"))
                      & lead(length).eqNullSafe(F.col("_lead"))).drop("_first", "_lead")
    place = F.row_number().over(Window.partitionBy("_rows_before").orderBy(
        F.col(text).asc_nulls_first(), *rest))
    return grouped.withColumn(name, F.col("_rows_before") + place).drop("_rows_before")


def ranked_running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    rank_name: str = "rank",
    running_name: str = "running_total",
    total_name: str | None = None,
) -> DataFrame:
    """Add a 1..N position and the inclusive running sum of ``value`` in the given order,
    and optionally the grand total of ``value`` as ``total_name``.

    The order must be total (break ties with a key), so the ranks are unique.
    """
    stored = _positioned(df, order, scratch_table(df.sparkSession, "running"))
    stats = stored.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(before).alias("_sum_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("_grand_total"))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = stored.withColumn("_run", F.sum(value).over(inside))
    out = within.join(F.broadcast(offsets), "_part", "left")
    total_type = out.schema["_run"].dataType
    out = out.withColumn(rank_name, (F.col("_rows_before") + _in_range() + 1).cast("int"))
    out = out.withColumn(
        running_name,
        (F.col("_run") + F.coalesce(F.col("_sum_before"), F.lit(0).cast(total_type)))
        .cast(total_type))
    if total_name:
        out = out.withColumn(total_name, F.col("_grand_total").cast(total_type))
    return out.drop("_part", "_pos", "_run", "_rows_before", "_sum_before", "_grand_total")
