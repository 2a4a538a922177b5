"""Corrections of a published mart: the report, the tables afterwards, and repeated runs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.plans import corrections, merging
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers
from tests.oracle import assert_same_rows

TABLES = ["fato_vendas", "analytics_sazonalidade", "analytics_curva_abc"]


def _rows(spark, folder, table, *left_out):
    return sorted(readers.read_mart(spark, folder, table).drop(*left_out).collect(), key=str)


def test_report_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(corrections.mart_correction_refresh(spark, folder), folder,
                         corrections.MART_CORRECTION_REFRESH_SQL)


def test_corrected_tables_equal_those_built_anew(spark, odd, scratch):
    w = SalesWarehouse(spark, odd)
    lines = merging.revision_lines(w)
    batch = lines.where("revision_number > 1")
    corrections.publish_correctable(spark, lines.where("revision_number <= 1"), w.product_dim,
                                    f"{scratch}/mart")
    corrections.publish_correctable(spark, lines, w.product_dim, f"{scratch}/anew")
    corrections.apply_corrections(spark, f"{scratch}/mart", batch)
    once = {t: _rows(spark, f"{scratch}/mart", t) for t in TABLES}
    for table in TABLES:
        assert _rows(spark, f"{scratch}/mart", table, "sale_key") == _rows(
            spark, f"{scratch}/anew", table, "sale_key")
    keys = [r.sale_key for r in once["fato_vendas"]]
    assert len(set(keys)) == len(keys)
    corrections.apply_corrections(spark, f"{scratch}/mart", batch)
    assert once == {t: _rows(spark, f"{scratch}/mart", t) for t in TABLES}


def test_lines_that_leave_their_year(spark, sf001, scratch):
    w = SalesWarehouse(spark, sf001)
    line = merging.revision_lines(w).where("channel = 'Internet' AND year = 2013").limit(1)

    def version(number, revision, year, revenue):
        return line.withColumns({
            "sales_order_number": F.lit(number), "revision_number": F.lit(revision),
            "year": F.lit(year).cast("int"), "quarter": F.lit(year and 2).cast("int"),
            "order_date": F.to_date(F.lit(year and f"{year}-05-01")),
            "sales_amount": F.lit(revenue).cast("decimal(19,4)"),
            "profit": F.lit(1).cast("decimal(19,4)")})

    first = version("SO1", 1, 2011, 10).union(version("SO2", 1, 2012, 20)).union(
        version("SO3", 1, 2013, 30))
    later = version("SO1", 2, 2012, 11).union(version("SO2", 3, None, 21)).union(
        version("SO4", 2, 2014, 40))
    corrections.publish_correctable(spark, first, w.product_dim, scratch)
    report = corrections.apply_corrections(spark, scratch, later).orderBy("year").collect()
    assert [tuple(r) for r in report] == [
        (2011, 2, "Internet", 0, *map(Decimal, (10, 0, 1, 0))),
        (2012, 2, "Internet", 1, *map(Decimal, (20, 11, 1, 1))),
        (2014, 2, "Internet", 1, *map(Decimal, (0, 40, 0, 1)))]
    fact = readers.read_mart(spark, scratch, "fato_vendas").orderBy("order_number").collect()
    assert [(r.order_number, r.year, int(r.revenue)) for r in fact] == [
        ("SO1", 2012, 11), ("SO2", None, 21), ("SO3", 2013, 30), ("SO4", 2014, 40)]
    assert [r.sale_key for r in fact[:3]] == [1, 2, 3]
