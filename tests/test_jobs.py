"""The layer jobs write every table, report what they wrote, and fail loudly."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from orderstar.plans import audits, conforming, landing, publishing, refresh
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers, schemas, sinks, storage


def _as_dict(df):
    return {r["table_name"]: (r["row_count"], r["column_count"]) for r in df.collect()}


def test_refresh_runs_all_layers_in_order(spark, sf001, scratch):
    report = refresh.run_layers(spark, sf001, scratch).collect()
    assert [(r.stage, r.status, r.tables_written) for r in report] == [
        ("raw", "ok", 8), ("trusted", "ok", 7), ("refined", "ok", 9)]
    folders = refresh.layer_folders(scratch)
    w = SalesWarehouse(spark, sf001)
    # raw: row counts equal the sources, dim_date only years 2010-2014
    raw = _as_dict(landing.audit_rows(spark, folders["raw"], schemas.RAW_TABLES))
    assert [raw[n][1] for n in schemas.RAW_TABLES] == [16, 17, 17, 20, 12, 5, 15, 10]
    assert raw["fact_internet_sales"][0] == w.sources["fact_internet_sales"].count()
    assert raw["dim_date"][0] == w.sources["dim_date"].where(
        F.col("calendar_year").between(2010, 2014)).count()
    trusted = _as_dict(landing.audit_rows(spark, folders["trusted"], schemas.TRUSTED_TABLES))
    assert [trusted[n][1] for n in schemas.TRUSTED_TABLES] == [25, 18, 22, 12, 5, 18, 10]
    assert trusted["fato_vendas"][0] == raw["fact_internet_sales"][0] + raw[
        "fact_reseller_sales"][0]
    mart = _as_dict(landing.audit_rows(spark, folders["refined"], schemas.MART_TABLES))
    assert [mart[n][1] for n in schemas.MART_TABLES] == [13, 12, 16, 9, 4, 5, 26, 9, 9]
    # the published fact equals the in-memory star fact, sale keys included
    stored = readers.read_mart(spark, folders["refined"], "fato_vendas")
    assert stored.exceptAll(w.star).count() == 0 and w.star.exceptAll(stored).count() == 0
    # published analytics equal the queries built straight from the sources
    abc = readers.read_mart(spark, folders["refined"], "analytics_curva_abc")
    assert abc.exceptAll(w.abc).count() == 0 and abc.count() == w.abc.count()
    # side reports of the trusted job
    rep = os.path.join(folders["trusted"], conforming.REPORTS_FOLDER)
    counts = readers.read_table(spark, rep, "channel_row_counts")
    total = counts.where(F.col("channel").isNull()).first()["line_count"]
    assert total == trusted["fato_vendas"][0]
    expected = conforming.channel_row_counts(spark, sf001)
    assert sorted(counts.collect(), key=str) == sorted(expected.collect(), key=str)
    # the null profile observed during the writes equals the one computed by aggregation
    observed = readers.read_table(spark, rep, "null_profile")
    computed = conforming.null_profile(spark, sf001)
    assert observed.exceptAll(computed).count() == 0
    assert computed.exceptAll(observed).count() == 0


def test_stage_rerun_replaces_only_its_tables(spark, sf001, scratch):
    refresh.run_layers(spark, sf001, scratch)
    folders = refresh.layer_folders(scratch)
    before = readers.read_mart(spark, folders["refined"], "fato_vendas").collect()
    raw_files = sorted(os.listdir(os.path.join(folders["raw"], "dim_date.parquet")))
    first = _as_dict(refresh.run_stage(spark, "trusted", sf001, scratch))
    again = _as_dict(refresh.run_stage(spark, "trusted", sf001, scratch))
    assert first == again
    assert sorted(os.listdir(os.path.join(folders["raw"], "dim_date.parquet"))) == raw_files
    after = readers.read_mart(spark, folders["refined"], "fato_vendas").collect()
    assert sorted(before) == sorted(after)
    with pytest.raises(ValueError):
        refresh.run_stage(spark, "nope", sf001, scratch)


def test_landing_attempts_every_table_then_fails(spark, sf001, scratch):
    broken = os.path.join(scratch, "src")
    os.makedirs(broken)
    for name in schemas.SOURCE_TABLES:
        if name != "dim_promotion":
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), broken)
    raw_dir = os.path.join(scratch, "raw")
    with pytest.raises(landing.LandingError) as err:
        landing.run_raw_landing(spark, broken, raw_dir)
    assert set(err.value.failed) == {"dim_promotion"}
    landed = sorted(os.listdir(raw_dir))
    assert len(landed) == 7 and "dim_promotion.parquet" not in landed


def test_refresh_stops_at_first_failed_stage(spark, sf001, scratch):
    broken = os.path.join(scratch, "src")
    os.makedirs(broken)
    for name in schemas.SOURCE_TABLES:
        if name != "dim_geography":
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), broken)
    with pytest.raises(refresh.StageFailed) as err:
        refresh.run_layers(spark, broken, os.path.join(scratch, "out"))
    assert [r[:2] for r in err.value.report] == [("raw", "failed")]
    assert not os.path.exists(os.path.join(scratch, "out", "trusted"))


def test_schema_check_reports_each_mismatch(spark, sf001, scratch):
    rows = landing.source_schema_check(spark, sf001).collect()
    assert {r.status for r in rows} == {"ok"}
    assert len(rows) == sum(len(c) for c in schemas.SOURCE_COLUMNS.values())
    # a copy of the promotions with one column renamed, one retyped and one added
    src = spark.read.parquet(os.path.join(sf001, "dim_promotion.parquet"))
    changed = (src.withColumnRenamed("max_qty", "max_quantity")
               .withColumn("min_qty", F.col("min_qty").cast("bigint"))
               .withColumn(" note ", F.lit("x")))
    folder = os.path.join(scratch, "src")
    changed.write.parquet(os.path.join(folder, "dim_promotion.parquet"))
    got = {(r[1], r[4]) for r in landing.check_sources(spark, folder)
           if r[0] == "dim_promotion"}
    assert ("max_qty", "missing") in got and ("max_quantity", "extra") in got
    assert ("min_qty", "type_mismatch") in got and ("note", "extra") in got
    assert ("fact_internet_sales", None, None, None, "unreadable") in \
        landing.check_sources(spark, folder)
    assert set(landing.unusable_sources(landing.check_sources(spark, folder))) >= {
        "dim_promotion", "fact_internet_sales"}


def test_write_modes(spark, sf001, scratch):
    fact = SalesWarehouse(spark, sf001).star
    n = fact.count()
    got = {r.mode: (r.rows_after, r.refused)
           for r in publishing.write_modes(spark, fact, scratch).collect()}
    assert got == {"replace": (n, False), "append": (2 * n, False), "fail": (n, True)}


def test_write_modes_store_few_and_compact_copies(spark, sf001, scratch):
    import pyarrow.parquet as pq
    fact = SalesWarehouse(spark, sf001).star
    publishing.write_modes(spark, fact, scratch)
    assert set(os.listdir(scratch)) == {"replace", "append", "fail"}
    stored = readers.read_mart(spark, f"{scratch}/replace", "fato_vendas")
    assert stored.exceptAll(fact).isEmpty() and fact.exceptAll(stored).isEmpty()
    for path in readers.read_mart(spark, f"{scratch}/fail", "fato_vendas").inputFiles():
        products = pq.read_table(path.removeprefix("file://"), columns=["product_key"])
        keys = [-1 if k is None else k for k in products.column(0).to_pylist()]
        assert keys == sorted(keys)


def test_year_partitions_prune_and_round_trip(spark, sf001, scratch):
    fact = SalesWarehouse(spark, sf001).star
    report = publishing.year_partitions(spark, fact, scratch).collect()
    assert sum(r.row_count for r in report) == fact.count()
    stored = readers.read_table(spark, scratch, "fato_vendas")
    assert stored.select(*fact.columns).exceptAll(fact).count() == 0
    plan = stored.where(F.col("year") == 2013)._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    assert re.search(r"year#\d+ = 2013", filters), plan


def test_jdbc_key_ranges_cover_every_row():
    preds = landing.key_range_predicates("k", 1, 100, 7)
    assert preds[-1] == "k IS NULL"
    def hits(v):
        return sum(1 for p in preds if _matches(p, v))
    for v in [None, -5, 1, 15, 50, 99, 100, 1000]:
        assert hits(v) == 1, (v, preds)
    single = landing.key_range_predicates("k", 5, 5, 4)
    for v in [None, 4, 5, 6]:
        assert sum(1 for p in single if _matches(p, v)) == 1, (v, single)


def test_jdbc_day_ranges_are_balanced(spark, sf01):
    lines = readers.read_source(spark, sf01, "fact_internet_sales").select("order_date_key")
    days = {r[0]: r[1] for r in lines.where("order_date_key IS NOT NULL")
            .groupBy("order_date_key").count().collect()}
    preds = landing.day_range_predicates("order_date_key", days, 16)
    rows = lines.agg(*[F.count_if(F.expr(p)) for p in preds]).first()
    assert sum(rows) == lines.count() and 12 <= len(preds) <= 18
    assert max(rows) < sum(days.values()) / 16 + max(days.values())
    assert landing.day_range_predicates("k", {}, 4) == ["k IS NOT NULL", "k IS NULL"]


def _matches(pred: str, v) -> bool:
    if pred.endswith("IS NULL"):
        return v is None
    if v is None:
        return False
    if pred.endswith("IS NOT NULL"):
        return True
    ok = True
    for part in pred.split(" AND "):
        col, op, bound = part.split()
        ok &= (v < int(bound)) if op == "<" else (v >= int(bound))
    return ok


def test_quarantine_split_keeps_every_line(spark, odd, scratch):
    accepted, rejected = audits.split_and_store(spark, odd, scratch)
    w = SalesWarehouse(spark, odd)
    total = w.sources["fact_internet_sales"].count() + w.sources["fact_reseller_sales"].count()
    assert accepted.count() > 0 and rejected.count() > 0
    assert accepted.count() + rejected.count() == total
    assert readers.read_table(spark, scratch, audits.CHECKED_TABLE).count() == total
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_jdbc_landing_reports_every_unreadable_table(spark, scratch):
    # a made-up JDBC address with no driver behind it: every read fails
    url = "jdbc:nosuchdb://localhost/none"
    raw_dir = os.path.join(scratch, "raw")
    with pytest.raises(landing.LandingError) as err:
        landing.run_jdbc_landing(spark, url, {}, raw_dir, parts=4)
    assert set(err.value.failed) == set(schemas.RAW_TABLES)
    assert not os.path.exists(raw_dir)


def test_layer_figures_match_until_a_stored_line_changes(spark, sf001, scratch):
    refresh.run_layers(spark, sf001, scratch)
    scratch_tables = os.listdir(f"{storage.checkpoint_root(spark)}/orderstar-scratch".removeprefix(
        "file:"))
    assert not [t for t in scratch_tables if t.startswith("sale-key")]
    rows = audits.reconcile_layers(spark, sf001, scratch).collect()
    assert len(rows) == 8 and all(r.matches for r in rows)
    trusted = refresh.layer_folders(scratch)["trusted"]
    fact = readers.read_table(spark, trusted, "fato_vendas")
    sinks.publish(fact.where("sale_key > 1"), trusted, "fato_vendas")  # an Internet line goes
    wrong = [(r.layer, r.channel) for r in audits.reconcile_layers(spark, sf001, scratch).collect()
             if not r.matches]
    assert wrong == [("trusted", "Internet")]
