"""Analytic tables and KPIs over the star fact.

Every function takes the star fact (``sales_fact`` output, with or without
``sale_key``) and, where needed, published dimensions. Aggregations run before
dimension lookups wherever the result allows it, so the fact is reduced to one
row per key (with map-side partial aggregation absorbing hot keys) before any
join; one-row totals are scalar subqueries, never cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions import dates, labels, measures
from orderstar.operators.ordering import ranked_running_total


def _money_sum(c: str, alias: str | None = None) -> Column:
    return measures.as_total_money(F.sum(c)).alias(alias or c)


def _dated(fact: DataFrame) -> DataFrame:
    """Lines with a valid order date (year, month and quarter are then set)."""
    return fact.where(F.col("order_date").isNotNull())


# --- ABC (Pareto) curve --------------------------------------------------------

def product_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per non-null product key over all its lines."""
    return (fact.where(F.col("product_key").isNotNull())
            .groupBy("product_key")
            .agg(_money_sum("revenue")))


def abc_curve(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by revenue and classify them A, B or C by their running
    (inclusive) share of total revenue. Ties on revenue go to the lower key."""
    ranked = ranked_running_total(
        product_revenue(fact),
        [F.col("revenue").desc(), F.col("product_key").asc()],
        "revenue", rank_name="rank", running_name="cum_revenue", total_name="total_revenue")
    names = products.select("product_key", "product_name", "category", "subcategory")
    return (ranked.join(names, "product_key", "left")
            .select(
                "product_key", "revenue",
                measures.pct_of("revenue", "total_revenue").alias("share_pct"),
                measures.pct_of("cum_revenue", "total_revenue").alias("cum_share_pct"),
                labels.abc_class("cum_revenue", "total_revenue").alias("abc_class"),
                "rank", "product_name", "category", "subcategory"))


def abc_class_summary(abc: DataFrame) -> DataFrame:
    """Per class: products, revenue and summed share (rounded half to even)."""
    return abc.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("product_count"),
        _money_sum("revenue"),
        measures.round_half_even(F.sum("share_pct")).alias("share_pct"))


def abc_published_summary(abc: DataFrame) -> DataFrame:
    """Per class of a published curve: products, revenue, mean cumulative share."""
    return (abc.groupBy("abc_class")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 _money_sum("revenue"),
                 F.avg("cum_share_pct").alias("mean_cum_share_pct"))
            .orderBy("abc_class"))


def abc_catalog_share(abc: DataFrame, products: DataFrame) -> DataFrame:
    """Share of the whole product catalogue that falls in each class."""
    catalog = products.select(F.count(F.lit(1))).scalar()
    return (abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("product_count"))
            .select("abc_class", "product_count", catalog.alias("catalog_count"))
            .withColumn("catalog_share_pct",
                        measures.pct_of("product_count", "catalog_count")))


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products with name and category (a top-n report).

    ``orderBy().limit()`` becomes a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so no task sees more than that.
    """
    order = [F.col("revenue").desc(), F.col("product_key").asc()]
    top = product_revenue(fact).orderBy(*order).limit(n)
    names = products.select("product_key", "product_name", "category", "subcategory")
    return (top.join(names, "product_key", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "product_key", "revenue", "product_name", "category",
                    "subcategory"))


# --- Seasonality and headline figures -------------------------------------------

def quarterly_seasonality(fact: DataFrame) -> DataFrame:
    """Per year, quarter and channel: revenue, profit, line count and mean line
    ratios (rounded half to even). Lines without an order date are left out."""
    return (_dated(fact).groupBy("year", "quarter", "channel")
            .agg(_money_sum("revenue"), _money_sum("profit"),
                 F.count(F.lit(1)).alias("line_count"),
                 measures.round_half_even(F.avg("unit_ticket")).alias("mean_unit_ticket"),
                 measures.round_half_even(F.avg("margin_pct")).alias("mean_margin_pct"))
            .withColumn("period", dates.year_quarter_label("year", "quarter")))


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One row: lines, revenue, profit, mean line margin and mean unit ticket."""
    return fact.agg(
        F.count(F.lit(1)).alias("line_count"),
        _money_sum("revenue"), _money_sum("profit"),
        measures.round_half_even(F.avg("margin_pct")).alias("mean_margin_pct"),
        measures.round_half_even(F.avg("unit_ticket")).alias("mean_unit_ticket"))


def channel_summary(fact: DataFrame) -> DataFrame:
    """Per channel: revenue, profit and mean line margin (rounded half to even)."""
    return fact.groupBy("channel").agg(
        _money_sum("revenue"), _money_sum("profit"),
        measures.round_half_even(F.avg("margin_pct")).alias("mean_margin_pct"))


def channel_row_counts(fact: DataFrame) -> DataFrame:
    """Lines per channel plus a total row whose channel is null."""
    return _with_total(fact.groupBy("channel").agg(F.count(F.lit(1)).alias("line_count")))


def _with_total(per_channel: DataFrame) -> DataFrame:
    """``per_channel`` and one more row, channel null, with the sums of its other
    columns. An empty table has that row too, with counts of 0."""
    fields = per_channel.schema.fields[1:]
    sums = [F.coalesce(F.sum(f.name), F.lit(0)) if isinstance(f.dataType, T.LongType)
            else F.sum(f.name) for f in fields]
    total = per_channel.agg(*[s.cast(f.dataType).alias(f.name) for s, f in zip(sums, fields)])
    return per_channel.union(total.select(F.lit(None).cast("string").alias("channel"), "*"))


def weighted_margin(fact: DataFrame) -> DataFrame:
    """Total profit over total revenue, per channel and overall (channel null)."""
    return (_with_total(fact.groupBy("channel")
                        .agg(_money_sum("revenue"), _money_sum("profit")))
            .withColumn("weighted_margin_pct", measures.pct_of("profit", "revenue")))


def order_value(fact: DataFrame) -> DataFrame:
    """Revenue per distinct (channel, order number), per channel and overall."""
    return (_with_total(fact.groupBy("channel")
                        .agg(_money_sum("revenue"),
                             F.count_distinct("order_number").alias("order_count")))
            .withColumn("order_value",
                        F.when(F.col("order_count") > 0,
                               F.col("revenue").cast("double") / F.col("order_count"))))


def _monthly(fact: DataFrame, keys: list[str], with_orders: bool = False) -> DataFrame:
    """Revenue and profit per (year, month, keys) of dated lines, plus distinct
    orders when asked for (a distinct count costs an extra aggregation step)."""
    aggs = [_money_sum("revenue"), _money_sum("profit")]
    if with_orders:
        aggs.append(F.count_distinct("order_number").alias("order_count"))
    return (_dated(fact).groupBy("year", "month", *keys).agg(*aggs)
            .withColumn("_month", dates.month_index("year", "month")))


def _previous_month(value: str, keys: list[str]) -> Column:
    """``value`` of the immediately preceding calendar month of the same keys, or null.

    The frame covers exactly month index - 1, so a gap month breaks the chain.
    The monthly table has one row per month and key, bounded by the calendar.
    """
    w = Window.partitionBy(*keys).orderBy("_month").rangeBetween(-1, -1)
    return F.sum(value).over(w)


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of dated lines and growth against the previous month."""
    m = _monthly(fact, [])
    return (m.withColumn("prev_revenue", _previous_month("revenue", []))
            .withColumn("mom_growth_pct", measures.pct_of(
                F.col("revenue") - F.col("prev_revenue"), "prev_revenue"))
            .select("year", "month", "revenue", "prev_revenue", "mom_growth_pct"))


def executive_overview_monthly(fact: DataFrame) -> DataFrame:
    """Per month and channel: revenue, profit, weighted margin, distinct orders
    and growth against the same channel's previous calendar month."""
    m = _monthly(fact, ["channel"], with_orders=True)
    prev = _previous_month("revenue", ["channel"])
    return m.select(
        "year", "month", "channel", "revenue", "profit",
        measures.pct_of("profit", "revenue").alias("weighted_margin_pct"),
        "order_count",
        measures.pct_of(F.col("revenue") - prev, prev).alias("mom_growth_pct"))


def year_over_year_growth(fact: DataFrame, y0: int = 2011, y1: int = 2013) -> DataFrame:
    """Revenue of years ``y0`` and ``y1`` (0 when none) and the growth between them."""
    def year_revenue(y: int) -> Column:
        return F.coalesce(measures.as_total_money(
            F.sum(F.when(F.col("year") == y, F.col("revenue")))),
            F.lit(0).cast("decimal(38,4)"))
    # the key column is stored in the source, so this filter reaches the scan
    key = F.col("time_key")
    compared = fact.where(key.between(y0 * 10000, y0 * 10000 + 9999)
                          | key.between(y1 * 10000, y1 * 10000 + 9999))
    out = compared.agg(year_revenue(y0).alias("revenue_y0"), year_revenue(y1).alias("revenue_y1"))
    return out.select(
        F.lit(y0).alias("y0"), F.lit(y1).alias("y1"), "revenue_y0", "revenue_y1",
        measures.pct_of(F.col("revenue_y1") - F.col("revenue_y0"), "revenue_y0")
        .alias("growth_pct"))


def quarter_share_peak(seasonality: DataFrame) -> DataFrame:
    """Each quarter's share of its year (channels summed) and the year's peak quarter."""
    q = seasonality.groupBy("year", "quarter").agg(_money_sum("revenue"))
    year = Window.partitionBy("year")
    rank = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("quarter").asc())
    return q.select(
        "year", "quarter", "revenue",
        measures.pct_of("revenue", F.sum("revenue").over(year)).alias("share_of_year_pct"),
        F.when(F.row_number().over(rank) == 1, 1).otherwise(0).alias("is_peak"))


def target_vs_actual(fact: DataFrame, targets: DataFrame | None = None,
                     uplift: str = "1.10") -> DataFrame:
    """Monthly actual revenue against a revenue target, with variance and attainment.

    ``targets`` holds (year, month, target) rows supplied by the caller. Without
    it, stand-in targets are ``uplift`` x the revenue of the same month a year
    earlier (no target when that month has no lines). Months with actual lines
    or a target appear; a month without lines has an actual of 0.
    """
    m = (_dated(fact).groupBy("year", "month").agg(_money_sum("revenue", "actual"))
         .select(dates.month_index("year", "month").alias("_month"), "actual"))
    if targets is None:
        targets = m.select(
            (F.col("_month") + 12).alias("_month"),
            (F.col("actual") * F.lit(uplift).cast("decimal(3,2)")).cast("decimal(38,4)")
            .alias("target"))
    else:
        targets = targets.select(dates.month_index("year", "month").alias("_month"),
                                 F.col("target").cast("decimal(38,4)").alias("target"))
    both = m.join(targets, "_month", "full")
    return both.select(
        F.floor(F.col("_month") / 12).cast("int").alias("year"),
        (F.col("_month") % 12 + 1).cast("int").alias("month"),
        F.coalesce("actual", F.lit(0).cast("decimal(38,4)")).alias("actual"),
        "target",
    ).withColumns({
        "variance": (F.col("actual") - F.col("target")).cast("decimal(38,4)"),
        "attainment_pct": measures.pct_of("actual", "target"),
    })


# --- Breakdowns by dimension ------------------------------------------------------

def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, lines, weighted and mean line margin per category and channel.

    Lines are first reduced to one row per (product, channel), so the join
    with the product dimension sees each product once however hot it is.
    """
    per_product = fact.groupBy("product_key", "channel").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("line_count"), F.sum("margin_pct").alias("_margin_sum"))
    cats = products.select("product_key", "category")
    joined = per_product.join(cats, "product_key", "left")
    return (joined.groupBy("category", "channel")
            .agg(_money_sum("revenue"), _money_sum("profit"),
                 F.sum("line_count").alias("line_count"),
                 F.sum("_margin_sum").alias("_margin_sum"))
            .select("category", "channel", "revenue", "profit", "line_count",
                    measures.pct_of("profit", "revenue").alias("weighted_margin_pct"),
                    measures.round_half_even(F.col("_margin_sum") / F.col("line_count"))
                    .alias("mean_margin_pct")))


_ROLLUP_LEVELS = {0: "region", 1: "country", 3: "group", 7: "total"}


def territory_revenue_rollup(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue, profit and lines by territory group, country and region with
    subtotals and a grand total; unmatched territory keys give null attributes."""
    per_key = fact.groupBy("territory_key").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("line_count"))
    joined = per_key.join(territories, "territory_key", "left")
    rolled = (joined.rollup("territory_group", "country", "region")
              .agg(_money_sum("revenue"), _money_sum("profit"),
                   F.sum("line_count").alias("line_count"),
                   F.grouping_id().alias("_gid"))
              .where("_gid < 7"))
    total = joined.agg(_money_sum("revenue"), _money_sum("profit"),
                       F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
                       F.lit(7).cast("long").alias("_gid"))  # also over an empty fact
    rolled = rolled.unionByName(total, allowMissingColumns=True)
    level_expr = None
    for gid, name in _ROLLUP_LEVELS.items():
        cond = F.col("_gid") == gid
        level_expr = F.when(cond, name) if level_expr is None else level_expr.when(cond, name)
    return rolled.select(level_expr.alias("level"), "territory_group", "country", "region",
                         "revenue", "profit", "line_count")


def income_band_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Internet revenue and buyers per customer income band (null band included)."""
    per_buyer = (fact.where(F.col("channel") == "Internet")
                 .groupBy("party_key")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    bands = customers.select(F.col("customer_key").alias("party_key"), "income_band")
    lines = (per_buyer.join(bands, "party_key", "left")
             .groupBy("income_band")
             .agg(F.count("party_key").alias("buyer_count"),
                  _money_sum("revenue"), _money_sum("profit")))
    lines = lines.withColumnRenamed("income_band", "_line_band")
    members = (customers.groupBy("income_band").agg(F.count(F.lit(1)).alias("customer_count"))
               .withColumnRenamed("income_band", "_member_band"))
    joined = members.join(lines, F.col("_member_band").eqNullSafe(F.col("_line_band")), "full")
    zero = F.lit(0).cast("decimal(38,4)")
    return joined.select(
        F.coalesce("_member_band", "_line_band").alias("income_band"),
        F.coalesce("customer_count", F.lit(0)).alias("customer_count"),
        F.coalesce("buyer_count", F.lit(0)).alias("buyer_count"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("profit", zero).alias("profit"))


def business_type_revenue(fact: DataFrame, resellers: DataFrame) -> DataFrame:
    """Reseller revenue, profit and weighted margin per business type; lines of
    unknown resellers fall under a null type."""
    per_reseller = (fact.where(F.col("channel") == "Reseller")
                    .groupBy("party_key")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    types = resellers.select(F.col("reseller_key").alias("party_key"), "business_type")
    return (per_reseller.join(types, "party_key", "left")
            .groupBy("business_type")
            .agg(F.count("party_key").alias("reseller_count"),
                 _money_sum("revenue"), _money_sum("profit"))
            .withColumn("weighted_margin_pct", measures.pct_of("profit", "revenue")))


def approx_distinct_buyers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and orders per year, quarter
    and channel. Estimates are bounded by the group's line count, which the
    exact distinct count can never exceed."""
    g = _dated(fact).groupBy("year", "quarter", "channel").agg(
        F.approx_count_distinct("party_key", rsd).alias("buyers"),
        F.approx_count_distinct("order_number", rsd).alias("orders"),
        F.count(F.lit(1)).alias("_lines"))
    return g.select("year", "quarter", "channel",
                    F.least("buyers", "_lines").alias("buyers"),
                    F.least("orders", "_lines").alias("orders"))


def party_enriched(fact: DataFrame, customers: DataFrame, resellers: DataFrame) -> DataFrame:
    """Every sale with its buyer's name, city and country: customers for Internet
    rows, resellers for Reseller rows (the key ranges overlap, so the lookup
    key is the pair channel + party key)."""
    parties = customers.select(
        F.lit("Internet").alias("channel"), F.col("customer_key").alias("party_key"),
        F.col("customer_name").alias("party_name"), F.col("city").alias("party_city"),
        F.col("country").alias("party_country"),
    ).unionByName(resellers.select(
        F.lit("Reseller").alias("channel"), F.col("reseller_key").alias("party_key"),
        F.col("reseller_name").alias("party_name"), F.col("city").alias("party_city"),
        F.col("country").alias("party_country")))
    return (fact.join(parties, ["channel", "party_key"], "left")
            .select("sale_key", "channel", "party_key", "party_name", "party_city",
                    "party_country", "revenue"))


def promotion_revenue(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Lines, revenue and discount per promotion key found on lines; keys absent
    from the promotion table keep a null name. ``lines`` holds promotion_key,
    sales_amount and discount_amount of both channels, zero-filled."""
    per_key = lines.groupBy("promotion_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        _money_sum("sales_amount", "revenue"),
        _money_sum("discount_amount", "discount"))
    names = promotions.select("promotion_key", "promotion_name")
    return per_key.join(names, "promotion_key", "left").select(
        "promotion_key", "promotion_name", "line_count", "revenue", "discount")


# --- Shipping and cohorts ----------------------------------------------------------

def ship_lag_profile(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per channel, year and quarter of dated lines:
    lines, shipped lines, mean and longest lag over shipped lines, and lines
    shipped before their order date (a data-quality signal)."""
    lag = F.datediff("ship_date", "order_date")
    return (_dated(fact).groupBy("channel", "year", "quarter")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count("ship_date").alias("shipped_lines"),
                 measures.round_half_even(F.avg(lag)).alias("mean_ship_days"),
                 F.max(lag).alias("max_ship_days"),
                 F.count_if(lag < 0).alias("early_shipments")))


def customer_cohort_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Internet revenue by the buyer's first-purchase year (cohort) and order year.

    Lines are reduced to one row per (buyer, order year) before the customer
    lookup; buyers missing from the dimension form a null cohort.
    """
    per_buyer = (_dated(fact).where(F.col("channel") == "Internet")
                 .groupBy("party_key", "year")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    cohorts = customers.select(F.col("customer_key").alias("party_key"),
                               F.year("date_first_purchase").alias("cohort_year"))
    return (per_buyer.join(cohorts, "party_key", "left")
            .groupBy("cohort_year", "year")
            .agg(F.count("party_key").alias("buyer_count"),
                 _money_sum("revenue"), _money_sum("profit")))


def promotion_effectiveness(lines: DataFrame, promotions: DataFrame,
                            baseline: str = "No Discount") -> DataFrame:
    """Lines, units, revenue, profit and weighted margin per promotion type,
    channel and year, with the margin gap to the ``baseline`` promotion type of
    the same channel and year (null without a baseline).

    ``lines`` holds trusted line measures with promotion_key, channel and year.
    Lines are reduced per (promotion, channel, year) before the promotion
    lookup; keys missing from the promotion table fall under a null type.
    """
    per_key = (lines.where(F.col("year").isNotNull())
               .groupBy("promotion_key", "channel", "year")
               .agg(F.count(F.lit(1)).alias("line_count"),
                    F.sum("order_quantity").alias("units"),
                    F.sum("sales_amount").alias("revenue"), F.sum("profit").alias("profit")))
    types = promotions.select("promotion_key", "promotion_type")
    by_type = (per_key.join(types, "promotion_key", "left")
               .groupBy("promotion_type", "channel", "year")
               .agg(F.sum("line_count").alias("line_count"),
                    F.sum("units").cast("bigint").alias("units"),
                    _money_sum("revenue"), _money_sum("profit"))
               .withColumn("weighted_margin_pct", measures.pct_of("profit", "revenue")))
    is_base = F.col("promotion_type") == baseline
    base = Window.partitionBy("channel", "year")
    base_margin = F.max(F.when(is_base, F.col("weighted_margin_pct"))).over(base)
    return by_type.withColumn("margin_gap_pct", F.col("weighted_margin_pct") - base_margin)


def reseller_concentration(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per year: resellers with lines, reseller revenue, and the share of it held
    by the ``top`` resellers by revenue (ties broken by the lower key).

    Dated Reseller lines are first reduced to one row per (year, reseller), so
    the ranking window only ever holds one row per reseller of a year.
    """
    per_reseller = (_dated(fact).where(F.col("channel") == "Reseller")
                    .groupBy("year", "party_key")
                    .agg(F.sum("revenue").alias("revenue")))
    order = Window.partitionBy("year").orderBy(F.col("revenue").desc(),
                                               F.col("party_key").asc_nulls_last())
    ranked = per_reseller.withColumn("_rank", F.row_number().over(order))
    return (ranked.groupBy("year")
            .agg(F.count("party_key").alias("reseller_count"),
                 _money_sum("revenue"),
                 measures.as_total_money(
                     F.sum(F.when(F.col("_rank") <= top, F.col("revenue")))).alias("top_revenue"))
            .withColumn("top_share_pct", measures.pct_of("top_revenue", "revenue")))


def product_line_mix(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, profit, weighted margin and each line's share of its channel's
    quarterly revenue, per product line, channel, year and quarter of dated lines.

    Lines are reduced per (product, channel, year, quarter) before the product
    lookup; unknown or missing products fall under a null product line.
    """
    per_product = (_dated(fact).groupBy("product_key", "channel", "year", "quarter")
                   .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    lines = products.select("product_key", "product_line")
    mix = (per_product.join(lines, "product_key", "left")
           .groupBy("product_line", "channel", "year", "quarter")
           .agg(_money_sum("revenue"), _money_sum("profit")))
    quarter = Window.partitionBy("channel", "year", "quarter")
    return mix.select(
        "product_line", "channel", "year", "quarter", "revenue", "profit",
        measures.pct_of("profit", "revenue").alias("weighted_margin_pct"),
        measures.pct_of("revenue", F.sum("revenue").over(quarter)).alias("channel_share_pct"))


def customer_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per year and income band: customers buying on the Internet that year,
    how many of them buy again the next year, and that share.

    Dated Internet lines are reduced to one row per (customer, year); a
    customer's next-year purchase is an equi-join on (customer, year + 1), so
    no customer's lines are ever paired with each other. Customers missing
    from the dimension fall under a null band. ``next_year_months`` counts the
    next year's months with lines; without any, nobody could return yet, so
    ``returning`` and the share are null.
    """
    lines = _dated(fact).where(F.col("channel") == "Internet")
    active = lines.select("party_key", "year").distinct()
    months = lines.groupBy((F.col("year") - 1).alias("year")).agg(
        F.count_distinct("month").cast("int").alias("next_year_months"))
    next_year = active.select("party_key", (F.col("year") - 1).alias("year"),
                              F.lit(True).alias("_returns"))
    bands = customers.select(F.col("customer_key").alias("party_key"), "income_band")
    return (active.join(next_year, ["party_key", "year"], "left")
            .join(bands, "party_key", "left")
            .groupBy("year", "income_band")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_returns").alias("_returning"))
            .join(months, "year", "left")
            .select("year", "income_band", "customers",
                    F.when(F.col("next_year_months") > 0, F.col("_returning")).alias("returning"),
                    F.coalesce("next_year_months", F.lit(0)).alias("next_year_months"))
            .withColumn("retention_pct", measures.pct_of("returning", "customers")))
