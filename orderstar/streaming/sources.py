"""Sales-line files read as streams with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderstar.sources import schemas
from orderstar.sources.readers import declared_columns


def stream_path(folder: str, name: str) -> str:
    """A glob naming table ``name`` of ``folder``: it matches the table whether it is
    one Parquet file or a folder of part files (a plain file path is refused by the
    file stream source)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_source_stream(spark: SparkSession, folder: str, name: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a source table, typed by its declaration.

    Column names are those of the files already there; an empty folder is
    expected to get files with the declared ones.
    """
    declared = schemas.source_schema(name)
    try:
        stored = spark.read.parquet(stream_path(folder, name)).schema
    except AnalysisException:  # no files yet
        stored = declared
    reader = spark.readStream.schema(stored)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return declared_columns(reader.parquet(stream_path(folder, name)), name, declared)
