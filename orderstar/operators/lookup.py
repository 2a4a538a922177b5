"""A layout of the sales fact that finds one day, one product or one buyer quickly.

The day, the product and the buyer of a line each give a row of hash bits. These are
interleaved into the number of a cell, and every cell is a folder. Whichever of the
three is known, only cells with its bits can hold its lines: of 2**n cells, all but
about one in 2**(n/3) are skipped. Bits are taken in turn, so the number of cells
follows the size of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources import readers, sinks

CELL_ROWS = 5_000_000
_LEAST_BITS, _MOST_BITS = 6, 15
LOOKUPS = {"day": ["order_date"], "product": ["product_key"], "buyer": ["channel", "party_key"]}


def _own_bits(place: int, bits: int) -> list[int]:
    """Which bits of a cell number belong to the lookup at ``place``."""
    return list(range(place, bits, len(LOOKUPS)))


def _cell_part(place: int, bits: int, values: list[Column]) -> Column:
    """The bits that ``values`` put into the cell number for the lookup at ``place``."""
    digest = F.xxhash64(*values)
    part = F.lit(0)
    for i, bit in enumerate(_own_bits(place, bits)):
        part = part + F.shiftright(digest, i).bitwiseAND(F.lit(1)) * (1 << bit)
    return part.cast("int")


def store_clustered(fact: DataFrame, folder: str, name: str, cell_rows: int = CELL_ROWS) -> None:
    """Store ``fact`` as table ``name`` of ``folder``, with about ``cell_rows`` rows in a cell
    as far as 64 to 32,768 cells allow."""
    rows = max(fact.count(), 1)
    bits = min(max(round(math.log2(rows / cell_rows)), _LEAST_BITS), _MOST_BITS)
    cell = sum((_cell_part(place, bits, [F.col(c) for c in columns])
                for place, columns in enumerate(LOOKUPS.values())), F.lit(0))
    sinks.publish(fact.withColumn("cell", cell.cast("int")).hint("rebalance", "cell"), folder, name,
                  partition_by="cell", order_by=("order_date", "product_key"))
    sinks.publish(fact.sparkSession.range(1).select(F.lit(bits).alias("bits")), folder,
                  f"{name}_layout")


def cells_to_read(spark: SparkSession, bits: int, lookup: str, values: list[Column]) -> list[int]:
    """The cells of a table with 2**``bits`` of them that can hold lines with these values."""
    place = list(LOOKUPS).index(lookup)
    part = spark.range(1).select(_cell_part(place, bits, values)).first()[0]
    mask = sum(1 << bit for bit in _own_bits(place, bits))
    return [cell for cell in range(1 << bits) if cell & mask == part]


def find_lines(spark: SparkSession, folder: str, name: str, lookup: str, *values) -> DataFrame:
    """The stored lines of one day, product or buyer (channel and key), repeated ones included.

    A null value finds the lines that have none.
    """
    columns = LOOKUPS[lookup]
    bits = readers.read_table(spark, folder, f"{name}_layout").first()["bits"]
    stored = readers.read_table(spark, folder, name)
    typed = [F.lit(v).cast(stored.schema[c].dataType) for v, c in zip(values, columns, strict=True)]
    found = stored.where(F.col("cell").isin(cells_to_read(spark, bits, lookup, typed)))
    for column, value in zip(columns, typed):
        found = found.where(F.col(column).eqNullSafe(value))
    return found.drop("cell")
