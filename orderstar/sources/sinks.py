"""Writing tables: replace/append/fail publishing, year partitions, exports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from orderstar.sources.readers import table_path
from orderstar.sources.storage import COMPRESSION

log = logging.getLogger(__name__)

# Publishing modes a caller may ask for, and the Spark save mode each maps to.
WRITE_MODES = {"replace": "errorifexists", "append": "append", "fail": "errorifexists"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for null values


class TableExistsError(RuntimeError):
    """Raised when a table is published in 'fail' mode and already exists."""


class UnfinishedReplacementError(RuntimeError):
    """Raised when partitions are to be replaced in a table that misses some, because an
    earlier replacement was interrupted: rows read from it may be incomplete."""


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and the constructor of its paths."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _exists(spark: SparkSession, path: str) -> bool:
    files, place = _files(spark, path)
    return files.exists(place(path))


def _move(spark: SparkSession, source: str, target: str) -> None:
    files, place = _files(spark, source)
    files.mkdirs(place(target).getParent())
    if not files.rename(place(source), place(target)):
        raise OSError(f"could not move {source} to {target}")


def _put_in_place(spark: SparkSession, folder: str, name: str, run: str,
                  parts: list[str]) -> None:
    """Let the finished ``parts`` of table ``name`` in ``_new-<name>-<run>`` take the place
    of the stored ones. A part that is not there leaves the table. An empty part
    name stands for the whole table.

    The planned moves are noted first, so that ``finish_replacement`` can carry
    them out if this run stops halfway. A new table takes one move and needs no note.
    """
    if parts == [""] and not _exists(spark, table_path(folder, name)):
        _move(spark, f"{folder}/_new-{name}-{run}", table_path(folder, name))
        spark.catalog.refreshByPath(table_path(folder, name))
        return
    plan = {"run": run, "parts": [
        [part, _exists(spark, f"{folder}/_new-{name}-{run}{part}")] for part in parts]}
    files, place = _files(spark, folder)
    draft = f"{folder}/_new-{name}-{run}.json"
    out = files.create(place(draft))
    out.write(bytearray(json.dumps(plan).encode()))
    out.close()
    _move(spark, draft, f"{folder}/_moves-{name}.json")
    finish_replacement(spark, folder, name)


def finish_replacement(spark: SparkSession, folder: str, name: str) -> None:
    """Complete a replacement of table ``name`` that was interrupted while its new files
    were put in place. Does nothing if there is none.

    ``publish`` calls it before it writes. A job that reads a table in order to
    rewrite it must call it before that, while no other job writes the table.
    """
    folder = folder.rstrip("/")
    note = f"{folder}/_moves-{name}.json"
    if not _exists(spark, note):
        return
    files, place = _files(spark, note)
    stream = files.open(place(note))
    plan = json.loads(bytes(stream.readAllBytes()))
    stream.close()
    aside = f"{folder}/_replaced/{name}-{plan['run']}"
    for part, has_rows in plan["parts"]:
        new, path = f"{folder}/_new-{name}-{plan['run']}{part}", table_path(folder, name) + part
        if has_rows and not _exists(spark, new):
            continue  # already in place
        if _exists(spark, path):
            _move(spark, path, aside + part)
        if has_rows:
            _move(spark, new, path)
    _move(spark, note, f"{aside}.json")
    spark.catalog.refreshByPath(table_path(folder, name))


def older_copies(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Folders with rows that table ``name`` held before, or that were never put in place."""
    folder = folder.rstrip("/")
    files, place = _files(spark, folder)
    found = files.globStatus(place(f"{folder}/{{_replaced/,_new-}}{name}-*"))
    return sorted(s.getPath().toString() for s in found or [] if s.isDirectory())


def publish(df: DataFrame, folder: str, name: str, mode: str = "replace",
            partition_by: str | None = None, order_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as table ``name`` of ``folder`` in mode replace, append or fail, with
    the rows of every file sorted by ``order_by``.

    A replacement is written beside the table and takes its place once it is
    complete, so a write that fails leaves the stored rows as they were, and
    ``df`` may read the table that it replaces. The table replaced stays below
    ``_replaced`` in the folder until the storage's own retention clears it.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    path, spark = table_path(folder, name), df.sparkSession
    finish_replacement(spark, folder, name)
    by = [partition_by] if partition_by else []
    if by or order_by:
        df = df.sortWithinPartitions(*by, *order_by)
    if mode == "replace":
        folder, run = folder.rstrip("/"), uuid.uuid4().hex
        df.write.partitionBy(*by).parquet(f"{folder}/_new-{name}-{run}", compression=COMPRESSION)
        _put_in_place(spark, folder, name, run, [""])
        return path
    try:
        df.write.mode(WRITE_MODES[mode]).partitionBy(*by).parquet(path, compression=COMPRESSION)
    except AnalysisException as exc:
        if mode == "fail" and "exist" in str(exc).lower():
            raise TableExistsError(f"table {name} already exists at {path}") from exc
        raise
    return path


def replace_partitions(df: DataFrame, folder: str, name: str, column: str,
                       values: list[int | None]) -> None:
    """Replace the partitions ``values`` of ``column`` in a stored table by ``df``'s rows.

    Null names the partition of rows without a value. A partition for which
    ``df`` has no rows is left out of the table.

    They are written beside the table and put in place one by one once all are
    complete; ``df`` may read them. Other partitions keep their files. Those
    replaced stay below ``_replaced`` in the folder, as whole tables do. If this
    stops halfway, ``finish_replacement`` completes it.
    """
    folder, run = folder.rstrip("/"), uuid.uuid4().hex
    if _exists(df.sparkSession, f"{folder}/_moves-{name}.json"):
        raise UnfinishedReplacementError(f"call finish_replacement before reading table {name}")
    df.sortWithinPartitions(column).write.partitionBy(column).parquet(
        f"{folder}/_new-{name}-{run}", compression=COMPRESSION)
    _put_in_place(df.sparkSession, folder, name, run, [
        f"/{column}={_NULL_PARTITION if value is None else value}" for value in values])


def publish_all(tables: dict[str, DataFrame | Callable[[], DataFrame]], folder: str,
                mode: str = "replace", workers: int = 8,
                observe: dict[str, dict[str, Column] | str] | None = None,
                observed: dict[str, dict[str, object]] | None = None,
                partition_by: str | None = None,
                ) -> tuple[dict[str, int], dict[str, str]]:
    """Write independent tables as concurrent Spark jobs.

    Small dimension writes then share the cluster instead of queueing behind
    each other. A table may be given as a function that builds it, so that eager
    work in building it (such as numbering a fact) also overlaps the other
    writes. Every table is attempted. Returns the rows written per table, in
    the given order, and the error of each table that failed.

    Rows are counted by an ``Observation`` on the write itself, so no second
    pass reads the table. ``observe`` adds further aggregate metrics per table
    (by metric name), computed in the same pass; their values are put into
    ``observed[table]``. ``observe[table]`` may also be the string "nulls",
    meaning a null count for every column of the table.
    """
    def write(name: str) -> tuple[int | None, str | None]:
        metrics = Observation(f"rows_{name}")
        try:
            df = tables[name]() if callable(tables[name]) else tables[name]
            extra = (observe or {}).get(name, {})
            if extra == "nulls":
                extra = {f"null:{c}": F.count_if(F.col(c).isNull()) for c in df.columns}
            df = df.observe(metrics, F.count(F.lit(1)).alias("rows"),
                            *[e.alias(k) for k, e in extra.items()])
            publish(df, folder, name, mode, partition_by)
            values = metrics.get
            if observed is not None and extra:
                observed[name] = {k: values[k] for k in extra}
            return int(values["rows"]), None
        except Exception as exc:
            log.error("table %s failed: %s", name, exc)
            return None, (str(exc).splitlines()[0] if str(exc) else type(exc).__name__)

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        results = dict(zip(tables, pool.map(write, tables)))
    written = {n: rows for n, (rows, err) in results.items() if err is None}
    failed = {n: err for n, (rows, err) in results.items() if err is not None}
    return written, failed


def publish_by_year(df: DataFrame, folder: str, name: str, column: str = "year") -> str:
    """Write ``df`` partitioned by ``column``; a null value gets its own partition.

    Rows are sorted by the partition column inside each task, so every task
    keeps one open file at a time however many years it holds, and no year is
    funnelled through a single task.
    """
    return publish(df, folder, name, partition_by=column)


def export_safe(df: DataFrame) -> DataFrame:
    """Text-safe copy: dates and timestamps become ISO day strings, nulls stay null.

    Every other column keeps its name, type and value.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd").alias(field.name)
        cols.append(c)
    return df.select(*cols)
