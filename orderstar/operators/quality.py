"""Data-quality profiles, audits and validation of source sales lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators.conform import INTERNET, RESELLER, null_measure_count


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- Profiles ---------------------------------------------------------------------

def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column holding nulls: the null count and its share of the rows.

    One aggregation pass per table counts every column at once; NaN is not null
    and empty strings are not null. Columns without nulls give no row.
    """
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot("_rows", df.columns, "column_name", "null_count")
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("null_count").cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0,
                   F.col("null_count").cast("double") / F.col("_rows").cast("double") * 100)
            .alias("null_pct")))
    return _union_all(frames).where(F.col("null_count") > 0)


def null_profile_rows(rows: dict[str, int], null_counts: dict[str, dict[str, int]]
                      ) -> list[tuple]:
    """The null profile from counts observed while the tables were written:
    ``null_counts[table]["null:<column>"]`` nulls out of ``rows[table]`` rows."""
    out = []
    for table, counts in null_counts.items():
        total = rows[table]
        for key, n in counts.items():
            if key.startswith("null:") and n:
                out.append((table, key.split(":", 1)[1], int(n), n / total * 100))
    return out


NULL_PROFILE_COLUMNS = "table_name string, column_name string, null_count bigint, null_pct double"


def null_measure_cells(lines_by_channel: dict[str, DataFrame]) -> DataFrame:
    """Per channel: null measure cells before zero filling, and lines with any."""
    frames = []
    for channel, raw in lines_by_channel.items():
        n = null_measure_count()
        frames.append(raw.agg(
            F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("null_cells"),
            F.count_if(n > 0).alias("lines_with_nulls"),
        ).select(F.lit(channel).alias("channel"), "null_cells", "lines_with_nulls"))
    return _union_all(frames)


def dimension_distinct_counts(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct non-null product categories and customer countries, in one pass."""
    values = products.select(F.lit("category").alias("kind"), F.col("category").alias("v")) \
        .unionByName(customers.select(F.lit("country").alias("kind"),
                                      F.col("country").alias("v")))
    return values.agg(
        F.count_distinct(F.when(F.col("kind") == "category", F.col("v"))).alias("category_count"),
        F.count_distinct(F.when(F.col("kind") == "country", F.col("v"))).alias("country_count"))


def calendar_year_span(time_dimension: DataFrame) -> DataFrame:
    """First and last year of a time dimension (null when empty)."""
    return time_dimension.agg(F.min("year").alias("first_year"),
                              F.max("year").alias("last_year"))


def duplicate_lines(source: DataFrame, channel: str) -> DataFrame:
    """Exact repeated rows and revised lines of one channel's source fact.

    Rows are first collapsed to distinct rows with their multiplicity, then to
    order lines; both steps are aggregations with map-side combining.
    """
    distinct_rows = source.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("_copies"))
    # More than one distinct (non-null) revision on a line is the same as its
    # smallest and largest revision differing, which needs no distinct count.
    lines = distinct_rows.groupBy("sales_order_number", "sales_order_line_number").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        (F.min("revision_number") != F.max("revision_number")).alias("_revised"))
    out = lines.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("_revised")).alias("revised_lines"))
    return out.select(
        F.lit(channel).alias("channel"), "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "distinct_lines", "revised_lines")


def duplicate_line_report(internet: DataFrame, reseller: DataFrame) -> DataFrame:
    """Exact repeats and revised lines of both channels' source facts."""
    return duplicate_lines(internet, INTERNET).unionByName(duplicate_lines(reseller, RESELLER))


# --- Validation of source lines ---------------------------------------------------

QUARANTINE_RULES = ["bad_order_date", "unknown_product", "unknown_party", "negative_quantity"]


def _key_flags(keys: DataFrame, key: str, flag: str) -> DataFrame:
    # the flag comes before the distinct, so that Spark can still split a hot key's join
    return keys.select(F.col(key).alias(f"_{flag}_key"), F.lit(True).alias(flag)).distinct()


def validate_lines(lines: DataFrame, dates: DataFrame, products: DataFrame,
                   customers: DataFrame, resellers: DataFrame) -> DataFrame:
    """Add ``reason``: the first broken rule of each line, null when it breaks none.

    ``lines`` needs channel, order_date_key, product_key, party_key and
    order_quantity. Rules, in order: the order date key is a day of the
    calendar; the product exists; the buyer exists in the dimension of the
    line's channel; the quantity is not negative.
    """
    day = _key_flags(dates, "date_key", "_day_ok")
    prod = _key_flags(products, "product_key", "_product_ok")
    parties = (customers.select(F.lit(INTERNET).alias("_party_channel"),
                                F.col("customer_key").alias("_party_key"),
                                F.lit(True).alias("_party_ok"))
               .unionByName(resellers.select(F.lit(RESELLER).alias("_party_channel"),
                                             F.col("reseller_key").alias("_party_key"),
                                             F.lit(True).alias("_party_ok")))
               .distinct())
    flagged = (lines
               .join(day, lines["order_date_key"].cast("bigint") == F.col("__day_ok_key"), "left")
               .join(prod, F.col("product_key") == F.col("__product_ok_key"), "left")
               .join(parties, (F.col("channel") == F.col("_party_channel"))
                     & (F.col("party_key") == F.col("_party_key")), "left"))
    reason = (F.when(F.col("_day_ok").isNull(), QUARANTINE_RULES[0])
              .when(F.col("_product_ok").isNull(), QUARANTINE_RULES[1])
              .when(F.col("_party_ok").isNull(), QUARANTINE_RULES[2])
              .when(F.col("order_quantity") < 0, QUARANTINE_RULES[3]))
    return flagged.withColumn("reason", reason).select(*lines.columns, "reason")


def source_lines(internet: DataFrame, reseller: DataFrame, extra: list[str]) -> DataFrame:
    """Both source facts as one line table with channel and party_key, keeping
    ``extra`` columns (which both facts carry)."""
    base = ["sales_order_number", "sales_order_line_number", "revision_number",
            "order_date_key", "product_key", "order_quantity"]
    cols = list(dict.fromkeys(base + extra))
    i = internet.select(F.lit(INTERNET).alias("channel"), *cols,
                        F.col("customer_key").alias("party_key"))
    r = reseller.select(F.lit(RESELLER).alias("channel"), *cols,
                        F.col("reseller_key").alias("party_key"))
    return i.unionByName(r)


# --- Referential integrity --------------------------------------------------------

def orphan_key_audit(fact: DataFrame, dimension_keys: dict[str, DataFrame],
                     checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Count fact rows whose foreign keys are null or match no dimension row.

    ``checks`` maps a key name to ``(key expression, condition for a row to be
    checked)``; ``dimension_keys`` maps the same names to one-column frames of
    valid keys. The fact is read once: each row is unpivoted into its
    (key name, key) pairs, which are counted per distinct key before the
    lookup, so the join sees each key once.
    """
    names = list(checks)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("foreign_key"),
                 checks[n][0].cast("bigint").alias("key"),
                 checks[n][1].alias("checked"))
        for n in names]))
    per_key = (fact.select(pairs.alias("p")).select("p.*")
               .where(F.col("checked"))
               .groupBy("foreign_key", "key").agg(F.count(F.lit(1)).alias("rows")))
    valid = _union_all([
        df.select(F.lit(n).alias("foreign_key"), F.col(df.columns[0]).cast("bigint").alias("key"))
        for n, df in dimension_keys.items()]).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(valid, ["foreign_key", "key"], "left")
    audit = joined.groupBy("foreign_key").agg(
        F.sum("rows").cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("_known").isNull(),
                                F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"))
    expected = fact.sparkSession.createDataFrame([(n,) for n in names], "foreign_key string")
    return expected.join(audit, "foreign_key", "left").select(
        "foreign_key",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
          for c in ("checked_rows", "null_rows", "orphan_rows")])


# --- Schema check -------------------------------------------------------------------

def schema_rows(table_name: str, declared: T.StructType, found: T.StructType | None) -> list:
    """Comparison rows of one table's declared and stored schemas.

    Names are compared after stripping surrounding white space; case matters.
    """
    if found is None:
        return [(table_name, None, None, None, "unreadable")]
    found_types = {f.name.strip(): f.dataType.simpleString() for f in found.fields}
    rows = []
    for f in declared.fields:
        want = f.dataType.simpleString()
        got = found_types.get(f.name)
        status = "missing" if got is None else ("ok" if got == want else "type_mismatch")
        rows.append((table_name, f.name, want, got, status))
    declared_names = {f.name for f in declared.fields}
    for name, got in found_types.items():
        if name not in declared_names:
            rows.append((table_name, name, None, got, "extra"))
    return rows


SCHEMA_CHECK_COLUMNS = (
    "table_name string, column_name string, declared_type string, found_type string, "
    "status string")
