"""Hand-built rows covering the line, dimension and ABC rules, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from orderstar.functions import dates, labels, measures
from orderstar.operators import analytics, conform, extract, ordering, star
from orderstar.sources import schemas


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_date_from_key(spark):
    got = _one(spark, dates.date_from_key("k"),
               [(20120229,), (20130229,), (-1,), (None,), (20130230,), (123,), (20131301,)],
               "k int")
    assert got == [dt.date(2012, 2, 29), None, None, None, None, None, None]


def test_labels_and_flags(spark):
    row = spark.createDataFrame([(2013, 3, 1), (2013, 12, 4), (2014, 1, None)],
                                "y int, m int, q int").select(
        dates.year_month_label("y", "m"), dates.year_quarter_label("y", "q"),
        dates.q4_flag("q")).collect()
    assert [tuple(r) for r in row] == [("2013-03", "2013 Q1", 0), ("2013-12", "2013 Q4", 1),
                                       ("2014-01", None, 0)]


def test_round_half_even(spark):
    got = _one(spark, measures.round_half_even("x"), [(0.125,), (0.375,), (1.015,), (None,)],
               "x double")
    assert got == [0.12, 0.38, 1.01, None]


def test_list_margin(spark):
    data = [(Decimal("100"), Decimal("60")), (None, Decimal("60")), (Decimal("0"), Decimal("60")),
            (Decimal("100"), None), (Decimal("-5"), Decimal("1"))]
    got = _one(spark, measures.list_margin_pct("p", "c"), data,
               "p decimal(19,4), c decimal(19,4)")
    assert got == [40.0, 0.0, 0.0, None, 0.0]


def test_full_name_and_income_band(spark):
    # made-up names for the test, with tabs, no-break spaces and a missing part
    data = [(" Ana\t", " Reis "), ("Ana", None), (" Zoë", "Lima "), ("a  b", "C")]
    got = _one(spark, labels.full_name("f", "l"), data, "f string, l string")
    assert got == ["Ana Reis", None, "Zoë Lima", "a  b C"]
    # made-up names wrapped in no-break, ideographic, em and control white space
    odd_blanks = [(" Eva\r\n", "Luz　"), ("\x1fIan\x85", " Sá ")]
    got = _one(spark, labels.full_name("f", "l"), odd_blanks, "f string, l string")
    assert got == [f.strip() + " " + last.strip() for f, last in odd_blanks]
    incomes = [(Decimal(v),) if v is not None else (None,)
               for v in ["0", "29999.99", "30000", "60000", "100000", "-1", None]]
    got = _one(spark, labels.income_band("i"), incomes, "i decimal(19,4)")
    assert got == ["Baixa", "Baixa", "Média", "Alta", "Premium", None, None]


RAW_LINE = ("product_key bigint, order_date_key int, customer_key bigint, "
            "sales_territory_key bigint, sales_order_number string, "
            "sales_order_line_number int, order_quantity int, unit_price decimal(19,4), "
            "discount_amount decimal(19,4), product_standard_cost decimal(19,4), "
            "total_product_cost decimal(19,4), sales_amount decimal(19,4), "
            "tax_amt decimal(19,4), freight decimal(19,4), order_date timestamp_ntz, "
            "ship_date timestamp_ntz")


def _dec(v):
    return None if v is None else Decimal(v)


def _line(order, line, product, party, key, qty, sales, cost, tax, freight):
    d = _dec
    return (product, key, party, 1, order, line, qty, d("1"), d("0"), d("1"), d(cost),
            d(sales), d(tax), d(freight), dt.datetime(2000, 1, 1), dt.datetime(2013, 2, 1))


@pytest.fixture(scope="module")
def golden(spark):
    """Six lines over both channels: a bad date, a null-measure line, an unknown product
    and a buyer key present as both customer and reseller."""
    internet = spark.createDataFrame([
        _line("SO1", 1, 1, 7, 20130115, 2, "500", "300", "40", "10"),
        _line("SO1", 2, 2, 7, 20130115, 1, "100", "20", "8", "2"),
        _line("SO2", 1, 1, 8, 20130230, 1, "300", "150", "24", "6"),
    ], RAW_LINE)
    reseller_schema = RAW_LINE.replace("customer_key bigint,",
                                       "reseller_key bigint, employee_key bigint,")
    rows = [
        _line("SO3", 1, 2, 7, 20130210, 5, "50", "60", "4", "1"),
        _line("SO4", 1, 3, 7, 20131105, None, None, "30", None, None),
        _line("SO5", 1, 99, 9, 20131220, 0, "50", "25", "4", "1"),
    ]
    reseller = spark.createDataFrame(
        [r[:3] + (None,) + r[3:] for r in rows], reseller_schema)
    i = conform.internet_lines(internet)
    r = conform.reseller_lines(reseller)
    unified = conform.with_sale_key(conform.union_channels(i, r))
    fact = star.sales_fact(unified, star.channel_dimension(spark))
    products = spark.createDataFrame(
        [(k, f"P{k}", "Cat", "Sub") for k in (1, 2, 3, 4)],
        "product_key bigint, product_name string, category string, subcategory string")
    return fact, products


def test_line_measures_and_keys(golden):
    fact, _ = golden
    rows = {r.sale_key: r for r in fact.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    got = [(r.order_number, r.channel, r.profit, r.margin_pct, r.unit_ticket, r.net_revenue,
            r.order_date, r.channel_key) for _, r in sorted(rows.items())]
    assert got == [
        ("SO1", "Internet", Decimal("200.0000"), 40.0, 250.0, Decimal("450.0000"),
         dt.date(2013, 1, 15), 1),
        ("SO1", "Internet", Decimal("80.0000"), 80.0, 100.0, Decimal("90.0000"),
         dt.date(2013, 1, 15), 1),
        ("SO2", "Internet", Decimal("150.0000"), 50.0, 300.0, Decimal("270.0000"), None, 1),
        ("SO3", "Reseller", Decimal("-10.0000"), -20.0, 10.0, Decimal("45.0000"),
         dt.date(2013, 2, 10), 2),
        ("SO4", "Reseller", Decimal("-30.0000"), 0.0, 0.0, Decimal("0.0000"),
         dt.date(2013, 11, 5), 2),
        ("SO5", "Reseller", Decimal("25.0000"), 50.0, 0.0, Decimal("45.0000"),
         dt.date(2013, 12, 20), 2),
    ]


def test_abc_lands_on_thresholds(golden):
    fact, products = golden
    abc = analytics.abc_curve(fact, products).orderBy("rank").collect()
    got = [(r.product_key, r.revenue, r.share_pct, r.cum_share_pct, r.abc_class, r.rank,
            r.product_name) for r in abc]
    assert got == [
        (1, Decimal("800.0000"), 80.0, 80.0, "A", 1, "P1"),
        (2, Decimal("150.0000"), 15.0, 95.0, "B", 2, "P2"),
        (99, Decimal("50.0000"), 5.0, 100.0, "C", 3, None),
        (3, Decimal("0.0000"), 0.0, 100.0, "C", 4, "P3"),
    ]


def test_abc_ties_and_zero_total(spark):
    products = spark.createDataFrame([], "product_key bigint, product_name string, "
                                         "category string, subcategory string")
    schema = "product_key bigint, revenue decimal(19,4)"
    for data, want in [
        ([(1, Decimal("90")), (2, Decimal("10"))], [(1, "B"), (2, "C")]),
        ([(2, Decimal("50")), (1, Decimal("50"))], [(1, "A"), (2, "C")]),
        ([(1, Decimal("0")), (2, Decimal("0"))], [(1, "C"), (2, "C")]),
        # more returns than sales: the shares are -10 % and 100 %
        ([(1, Decimal("10")), (2, Decimal("-110"))], [(1, "A"), (2, "C")]),
    ]:
        abc = analytics.abc_curve(spark.createDataFrame(data, schema), products)
        rows = abc.orderBy("rank").collect()
        assert [(r.product_key, r.abc_class) for r in rows] == want
        if data[0][1] == 0:
            assert all(r.share_pct is None and r.cum_share_pct is None for r in rows)


def test_seasonality_and_headline(golden):
    fact, _ = golden
    season = {(r.period, r.channel): (r.revenue, r.profit, r.line_count, r.mean_unit_ticket,
                                      r.mean_margin_pct)
              for r in analytics.quarterly_seasonality(fact).collect()}
    assert season == {
        ("2013 Q1", "Internet"): (Decimal("600.0000"), Decimal("280.0000"), 2, 175.0, 60.0),
        ("2013 Q1", "Reseller"): (Decimal("50.0000"), Decimal("-10.0000"), 1, 10.0, -20.0),
        ("2013 Q4", "Reseller"): (Decimal("50.0000"), Decimal("-5.0000"), 2, 0.0, 25.0),
    }
    head = analytics.headline_kpis(fact).first()
    assert (head.line_count, head.revenue, head.profit, head.mean_margin_pct,
            head.mean_unit_ticket) == (6, Decimal("1000.0000"), Decimal("415.0000"), 33.33,
                                       110.0)
    wm = {r.channel: r.weighted_margin_pct for r in analytics.weighted_margin(fact).collect()}
    assert wm[None] == pytest.approx(41.5)
    ov = {r.channel: r.order_value for r in analytics.order_value(fact).collect()}
    assert ov[None] == pytest.approx(200.0)
    ch = {r.channel: (r.revenue, r.profit, r.mean_margin_pct)
          for r in analytics.channel_summary(fact).collect()}
    assert ch == {"Internet": (Decimal("900.0000"), Decimal("430.0000"), 56.67),
                  "Reseller": (Decimal("100.0000"), Decimal("-15.0000"), 10.0)}


def test_dense_sequence_matches_single_window(spark):
    # repeated keys, nulls and identical rows across many range partitions
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).alias("a"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 13).alias("b"),
        (F.col("id") % 7).alias("c")).repartition(13)
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    got = ordering.dense_sequence(df, order, "n")
    from pyspark.sql import Window
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    stats = got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(stats) == (1, 5000, 5000)


def test_running_total_matches_single_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 3000).select(
        F.col("id").alias("k"), ((F.col("id") * 7919) % 1000 - 200).cast("decimal(19,4)")
        .alias("v")).repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = ordering.ranked_running_total(df, order, "v", "rank", "run", "total")
    w = Window.orderBy(*order)
    want = df.select("k", "v", F.row_number().over(w).cast("int").alias("rank"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert got.select("k", "v", "rank", "run").exceptAll(want).count() == 0
    assert got.select("total").distinct().count() == 1


def test_product_flat_keeps_every_product(spark):
    product = spark.createDataFrame(
        [(1, "A", 10, "x", None, None, None, None, None, None, None, None, 1, float("nan")),
         (2, "B", 99, "y", None, None, None, None, None, None, None, None, 1, 1.5),
         (3, "C", None, "z", None, None, None, None, None, None, None, None, 1, None)],
        schemas.source_schema("dim_product"))
    sub = spark.createDataFrame([(10, 10, "S", 5)], schemas.source_schema("dim_product_subcategory"))
    cat = spark.createDataFrame([(6, 6, "K")], schemas.source_schema("dim_product_category"))
    flat = {r.product_key: r for r in extract.product_flat(product, sub, cat).collect()}
    assert flat[1].product_subcategory_key == 10 and flat[1].product_category_key is None
    assert flat[2].product_subcategory_key is None and flat[3].subcategory_name is None
    trusted = {r.product_key: r for r in conform.product(
        extract.product_flat(product, sub, cat)).collect()}
    assert trusted[1].weight is None and trusted[2].weight == 1.5
    assert trusted[2].category_name == "Sem Categoria" and trusted[2].model_name == "y"
    assert trusted[1].color == "N/A" and trusted[1].status == "Current"


def test_promotion_bounds_zero_filled(spark):
    promo = spark.createDataFrame(
        [(1, 1, "No Discount", "t", "c", 0.0, dt.datetime(2010, 1, 1, 12), None, None, None)],
        schemas.source_schema("dim_promotion"))
    row = conform.promotion(extract.promotion(promo)).first()
    assert (row.min_qty, row.max_qty, row.start_date, row.end_date) == (
        0, 0, dt.date(2010, 1, 1), None)


def test_territory_names_are_stripped(spark):
    df = spark.createDataFrame([Row(**{" region ": "N", "key": 1})])
    assert conform.territory(df).columns == ["region", "key"]


def test_approx_buyers_close_to_exact(spark, sf01):
    from orderstar.plans import reports
    from orderstar.plans.model import SalesWarehouse
    approx = {(r.year, r.quarter, r.channel): (r.buyers, r.orders)
              for r in reports.approx_distinct_buyers(spark, sf01).collect()}
    lines = SalesWarehouse(spark, sf01).star_lines.where(F.col("order_date").isNotNull())
    exact = {(r.year, r.quarter, r.channel): (r.b, r.o, r.n) for r in lines.groupBy(
        "year", "quarter", "channel").agg(
        F.count_distinct("party_key").alias("b"), F.count_distinct("order_number").alias("o"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    close = 0
    for key, (b, o) in approx.items():
        eb, eo, n = exact[key]
        assert b <= n and o <= n
        close += abs(b - eb) <= 0.05 * eb and abs(o - eo) <= 0.05 * eo
    assert close >= 0.95 * len(approx)


def test_target_vs_actual_with_supplied_targets(golden, spark):
    fact, _ = golden
    targets = spark.createDataFrame(
        [(2013, 1, Decimal("500")), (2013, 2, Decimal("0")), (2014, 1, Decimal("10"))],
        "year int, month int, target decimal(19,4)")
    got = {(r.year, r.month): (r.actual, r.target, r.variance, r.attainment_pct)
           for r in analytics.target_vs_actual(fact, targets).collect()}
    assert got[(2013, 1)] == (Decimal("600.0000"), Decimal("500.0000"), Decimal("100.0000"),
                              120.0)
    assert got[(2013, 2)][3] is None and got[(2014, 1)][0] == Decimal("0.0000")
    assert got[(2013, 11)][1] is None


def test_dense_sequence_with_a_third_identical_rows(spark):
    from pyspark.sql import Window
    hot = spark.range(0, 2000).select(F.lit(1).alias("a"), F.lit("x").alias("b"))
    rest = spark.range(0, 4000).select((F.col("id") % 50).alias("a"),
                                       (F.col("id") % 3).cast("string").alias("b"))
    df = hot.unionByName(rest).repartition(8)
    order = [F.col("a").asc(), F.col("b").asc()]
    got = ordering.dense_sequence(df, order, "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequence_by_text_matches_single_window(spark):
    from pyspark.sql import Window
    i = F.col("id")
    df = spark.range(0, 30000).select(
        F.when(i % 7 > 0, F.when(i % 2 == 0, "a").otherwise("b")).alias("channel"),
        F.when(i % 11 > 0, F.concat(F.lit("Sé"), (i * 7919 % 5000).cast("string"))).alias("number"),
        (i % 3).alias("line")).repartition(5)
    rest = [F.col("line").asc_nulls_first()]
    got = ordering.sequence_by_text(df, "channel", "number", rest, "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy(
        F.col("channel").asc_nulls_first(), F.col("number").asc_nulls_first(), *rest)).cast("long"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    # a group too large for one task is left to the sort by ranges
    assert ordering.sequence_by_text(df, "channel", "number", rest, "n", largest_group=100) is None


def test_sale_key_needs_no_stored_copy_of_the_lines(spark, sf001):
    from orderstar.plans.model import SalesWarehouse
    files = SalesWarehouse(spark, sf001).unified.inputFiles()
    assert files and all(sf001 in f for f in files)


def test_date_from_key_agrees_with_python_calendar(spark):
    import random
    rng = random.Random(7)
    keys = ([rng.randint(10000101, 99991231) for _ in range(1000)]
            + [rng.randint(19000101, 21001231) for _ in range(1000)]
            + [y * 10000 + m * 100 + d for y, m, d in
               ((rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32))
                for _ in range(1000))])

    def expected(k):
        if not 10000101 <= k <= 99991231:
            return None
        try:
            return dt.date(k // 10000, (k // 100) % 100, k % 100)
        except ValueError:
            return None

    got = spark.createDataFrame([(k,) for k in keys], "k int").select(
        "k", dates.date_from_key("k").alias("d")).collect()
    assert all(r.d == expected(r.k) for r in got)


def test_export_safe_formats_days_and_keeps_nulls(spark):
    from orderstar.sources import sinks
    df = spark.createDataFrame(
        [(1, dt.date(2013, 3, 5), dt.datetime(2013, 3, 5, 23, 59), Decimal("1.5")),
         (2, None, None, None)],
        "k int, d date, t timestamp_ntz, m decimal(19,4)")
    out = sinks.export_safe(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "string", "string", "decimal(19,4)"]
    rows = sorted(out.collect())
    assert tuple(rows[0]) == (1, "2013-03-05", "2013-03-05", Decimal("1.5000"))
    assert tuple(rows[1]) == (2, None, None, None)


def test_null_profile_of_empty_and_full_tables(spark):
    from orderstar.operators import quality
    empty = spark.createDataFrame([], "a int, b string")
    full = spark.createDataFrame([(1, None), (2, "x"), (None, None), (4, "")], "a int, b string")
    rows = {(r.table_name, r.column_name): (r.null_count, r.null_pct)
            for r in quality.null_profile({"empty": empty, "full": full}).collect()}
    assert rows == {("full", "a"): (1, 25.0), ("full", "b"): (2, 50.0)}
