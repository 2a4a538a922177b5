"""Placeholder members of published dimensions, and erasure of inactive customers."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.operators import members
from orderstar.plans import refresh, upkeep
from orderstar.sources import readers, sinks, storage
from tests.oracle import assert_same_rows


@pytest.fixture()
def layers(spark, odd, scratch):
    refresh.run_layers(spark, odd, scratch)
    return scratch


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_members_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(upkeep.missing_dimension_members(spark, folder), folder,
                         upkeep.MISSING_DIMENSION_MEMBERS_SQL)


def test_missing_members_by_hand(spark):
    fact = spark.createDataFrame(
        [("Internet", 20130101, 1, 7, None, Decimal(5)), ("Reseller", 20130101, 9, 7, 4, Decimal(3)),
         ("Internet", None, 9, 8, None, None)],
        "channel string, time_key int, product_key long, party_key long, territory_key long, "
        "revenue decimal(19,4)")
    known = {"dim_tempo": ("time_key", [20130101]), "dim_produto": ("product_key", [1, None]),
             "dim_cliente": ("customer_key", [7]), "dim_revendedor": ("reseller_key", [8]),
             "dim_territorio": ("territory_key", [4, None])}
    dims = {t: spark.createDataFrame([(k,) for k in keys], f"{name} long")
            for t, (name, keys) in known.items()}
    assert _rows(members.missing_members(fact, dims)) == sorted([
        ("time_key", None, 1, None), ("product_key", 9, 2, Decimal("3.0000")),
        ("customer_key", 8, 1, None), ("reseller_key", 7, 1, Decimal("3.0000")),
        ("territory_key", None, 2, Decimal("5.0000"))], key=str)


def test_every_line_joins_and_a_second_run_adds_nothing(spark, layers):
    mart = f"{layers}/mart"

    def table(name):
        return readers.read_mart(spark, mart, name)

    names = {t: k for _, _, t, k in members.FOREIGN_KEYS.values()}
    before = {t: _rows(table(t)) for t in names}
    lines, sums = table("fato_vendas").count(), _rows(table("fato_vendas").agg(F.sum("revenue")))
    added = upkeep.add_missing_members(spark, mart).count()
    assert added > 0
    fact = table("fato_vendas")
    assert (fact.count(), _rows(fact.agg(F.sum("revenue")))) == (lines, sums)
    for column, channel, name, key in members.FOREIGN_KEYS.values():
        held = fact if channel is None else fact.where(F.col("channel") == channel)
        keys = table(name).select(F.col(key).alias("member"))
        assert held.join(keys, held[column] == keys["member"], "left_anti").count() == 0
    after = {t: _rows(table(t)) for t in names}
    assert sum(map(len, after.values())) == sum(map(len, before.values())) + added
    assert all(set(before[t]) <= set(after[t]) for t in names)
    assert upkeep.add_missing_members(spark, mart).count() == 0
    assert after == {t: _rows(table(t)) for t in names}


def test_erasure_matches_sql_and_keeps_no_copy(spark, sf001, odd, monkeypatch):
    roots, new_folder = [], storage.run_folder
    monkeypatch.setattr(storage, "run_folder",
                        lambda *args: roots.append(new_folder(*args)) or roots[-1])
    for folder in (sf001, odd):
        assert_same_rows(upkeep.customer_data_erasure(spark, folder), folder,
                         upkeep.CUSTOMER_DATA_ERASURE_SQL)
    for root in roots:
        for layer, table in upkeep.CUSTOMER_TABLES.items():
            folder = refresh.layer_folders(root)[layer]
            assert readers.read_table(spark, folder, table).count()
            assert not sinks.older_copies(spark, folder, table)


def test_who_is_inactive(spark):
    day = dt.date(2014, 1, 1)
    orders = [("Internet", 1, day), ("Internet", 2, day - dt.timedelta(10)),
              ("Internet", 3, day - dt.timedelta(11)), ("Reseller", 4, day),
              ("Internet", 5, dt.date(2030, 1, 1)), ("Internet", 99, day + dt.timedelta(5))]
    fact = spark.createDataFrame(orders, "channel string, party_key long, order_date date")
    days = spark.createDataFrame([(day + dt.timedelta(i),) for i in range(-20, 20)], "date date")
    customers = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, None)], "customer_key long")
    found = upkeep.customer_activity(fact, days, customers, keep_days=10)
    assert {r.customer_key: r.erased for r in found.collect()} == {
        1: False, 2: False, 3: True, 4: True, 5: True}


def test_erased_values_leave_all_layers(spark, layers):
    figures = _rows(readers.read_mart(spark, f"{layers}/mart", "dim_cliente").select(
        "customer_key", "income_band", "city", "country"))
    report, older = upkeep.erase_inactive_customers(spark, layers)
    erased = report.where("erased").select("customer_key")
    assert 0 < erased.count() < report.count()
    assert len(older) == 3
    tables = [p for p in glob.glob(f"{layers}/**/dim_cliente*", recursive=True)
              + glob.glob(f"{layers}/**/dim_customer*", recursive=True)
              if not p.endswith(".json") and not any(p in o for o in older)]
    assert len(tables) == 3
    for path in tables:
        stored = spark.read.parquet(path)
        personal = [c for c in stored.columns if c in upkeep.PERSONAL]
        assert stored.join(erased, "customer_key").where(
            F.coalesce(*[F.col(c).cast("string") for c in personal]).isNotNull()).count() == 0
    published = _rows(report)
    for stage in ("trusted", "refined"):
        refresh.run_stage(spark, stage, "", layers)
    assert published == _rows(upkeep.erase_inactive_customers(spark, layers)[0])
    assert figures == _rows(readers.read_mart(spark, f"{layers}/mart", "dim_cliente").select(
        "customer_key", "income_band", "city", "country"))
