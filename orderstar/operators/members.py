"""Placeholder members for dimension keys that the fact holds and its dimensions lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import conform
from orderstar.sources import schemas

# Each foreign key: column of the fact, channel of its lines (None: all), dimension, its key.
FOREIGN_KEYS = {
    "time_key": ("time_key", None, "dim_tempo", "time_key"),
    "product_key": ("product_key", None, "dim_produto", "product_key"),
    "customer_key": ("party_key", conform.INTERNET, "dim_cliente", "customer_key"),
    "reseller_key": ("party_key", conform.RESELLER, "dim_revendedor", "reseller_key"),
    "territory_key": ("territory_key", None, "dim_territorio", "territory_key"),
}

# Stands for a missing key in published tables, as null never joins: the smallest 32-bit number.
NO_KEY = -2**31

# What reports group by; a placeholder's other attributes are null.
_LABELS = {
    "category": conform.NO_CATEGORY, "subcategory": conform.NO_SUBCATEGORY,
    "business_type": conform.OTHER_BUSINESS, "city": conform.UNKNOWN_CITY,
    "state": conform.UNKNOWN_PLACE, "country": conform.UNKNOWN_PLACE,
    "region": conform.UNKNOWN_PLACE, "territory_group": conform.UNKNOWN_PLACE,
}


def missing_members(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key, the values that no member of the dimension has, with the lines and
    revenue that hold them. ``NO_KEY`` counts as null, and null is a value like others.

    Lines are counted per key before the lookup, so a hot key is one row there.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("foreign_key"),
                 F.coalesce(F.col(column).cast("bigint"), F.lit(NO_KEY)).alias("key"),
                 (F.lit(True) if channel is None else F.col("channel") == channel).alias("held"))
        for name, (column, channel, _, _) in FOREIGN_KEYS.items()]))
    held = (fact.select(pairs.alias("pair"), "revenue").select("pair.*", "revenue").where("held")
            .groupBy("foreign_key", "key")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("revenue").cast(schemas.TOTAL_MONEY).alias("revenue")))
    known = reduce(DataFrame.union, [
        dimensions[table].select(F.lit(name).alias("foreign_key"),
                                 F.col(key).cast("bigint").alias("key"))
        for name, (_, _, table, key) in FOREIGN_KEYS.items()])
    return held.join(known, ["foreign_key", "key"], "left_anti").select(
        "foreign_key", F.nullif("key", F.lit(NO_KEY)).alias("member_key"), "line_count", "revenue")


def placeholders(missing: DataFrame, name: str) -> DataFrame:
    """Rows of the dimension of foreign key ``name`` for its ``missing_members``."""
    _, _, table, key = FOREIGN_KEYS[name]
    return missing.where(F.col("foreign_key") == name).select(*[
        (F.coalesce("member_key", F.lit(NO_KEY)) if field.name == key
         else F.lit(_LABELS.get(field.name))).cast(field.dataType).alias(field.name)
        for field in schemas.mart_schema(table).fields])


def without_null_keys(fact: DataFrame) -> DataFrame:
    """The fact with ``NO_KEY`` in place of null foreign keys."""
    types = {f.name: f.dataType for f in fact.schema.fields}
    return fact.withColumns({
        column: F.coalesce(column, F.lit(NO_KEY).cast(types[column]))
        for column in {column for column, _, _, _ in FOREIGN_KEYS.values()}})
