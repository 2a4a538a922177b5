"""Run SQL statements in DuckDB over a source folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from orderstar.sources.schemas import SOURCE_TABLES


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v) if not isinstance(
        v, float) else (1, "float", round(v, 6)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, source_dir: str, sql: str, ordered: bool = False):
    """The Spark result equals the SQL result as a multiset of rows (columns by name)."""
    cols, expected = duck_rows(source_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")
# Single-partition exchanges are allowed only above these bounded aggregates:
# per-range totals of the ordering operators, one-row totals, top-n merges and
# monthly or quarterly tables.
_BOUNDED_MARKERS = ("keys=[_part", "keys=[]", "TakeOrderedAndProject", "keys=[year",
                    "keys=[_month", "keys=[abc_class", "keys=[channel",
                    "keys=[foreign_key")


def assert_plan_is_jvm_only(df) -> None:
    """The executed plan has no Python evaluation, and every single-partition
    exchange sits above a bounded aggregate, never the raw fact."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in _PYTHON_NODES:
        assert node not in plan, node
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        below = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            below.append(nxt)
        first_op = next((b for b in below if "Aggregate" in b or "TakeOrdered" in b), "")
        assert any(m in first_op for m in _BOUNDED_MARKERS), (line, first_op[:200])
