"""Reading tables of a layer with their declared schemas.

A layer is a folder holding one Parquet table per name, stored as
``<folder>/<name>.parquet`` (a file or a directory of part files). A declared
schema fixes column names and types, so that downstream decimal arithmetic does
not depend on how a file was written. A declared column that a table lacks is
an error, never a column of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of a layer folder is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class MissingColumnError(ValueError):
    """Raised when a stored table lacks declared columns."""


def declared_columns(stored: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from stored table ``name``, in its order and types.

    Stored names are matched without white space around them.
    """
    found = {}
    for column in stored.columns:
        found.setdefault(column.strip(), column)
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise MissingColumnError(f"table {name} has no column {', '.join(missing)}")
    return stored.select(*[F.col(f"`{found[f.name]}`").cast(f.dataType).alias(f.name)
                           for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read a table of a layer, with the columns of a declared schema when given."""
    stored = spark.read.parquet(table_path(folder, name))
    return stored if schema is None else declared_columns(stored, name, schema)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One operational source table, typed by its declaration."""
    return read_table(spark, source_dir, name, schemas.source_schema(name))


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw-layer table, typed by its declaration."""
    return read_table(spark, raw_dir, name, schemas.raw_schema(name))


def read_trusted(spark: SparkSession, trusted_dir: str, name: str) -> DataFrame:
    """A trusted-layer table, typed by its declaration."""
    return read_table(spark, trusted_dir, name, schemas.trusted_schema(name))


def read_mart(spark: SparkSession, mart_dir: str, name: str) -> DataFrame:
    """A published mart table, typed by its declaration."""
    return read_table(spark, mart_dir, name, schemas.mart_schema(name))


def found_schema(spark: SparkSession, folder: str, name: str):
    """The schema stored in a table's Parquet footers (no data is read)."""
    return spark.read.parquet(table_path(folder, name)).schema
