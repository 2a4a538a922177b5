"""Questions behind the figures: what drives growth, who buys, what sells together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import measures
from orderstar.operators.ordering import ranked_running_total
from orderstar.sources.storage import cut_lineage

# Days between orders that a reseller's declared frequency code stands for.
EXPECTED_GAP_DAYS = {"A": 365, "S": 182, "Q": 91}


def _on_calendar_days(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    days = calendar.select(F.col("date").alias("order_date")).distinct()
    return lines.join(days, "order_date", "left_semi")


def reseller_order_frequency(lines: DataFrame, resellers: DataFrame, calendar: DataFrame,
                             tolerance: float = 1.5) -> DataFrame:
    """Each reseller's declared order frequency beside the gaps between its order days.

    ``is_stale`` says that the median gap and the declared one differ by more than
    ``tolerance`` times; it is null when either is unknown. Lines are reduced to
    one row per reseller and day first, so a reseller never has more rows than the
    calendar has days.
    """
    days = _on_calendar_days(lines.select("reseller_key", "order_date").distinct(), calendar)
    before = F.lag("order_date").over(Window.partitionBy("reseller_key").orderBy("order_date"))
    gaps = (days.withColumn("_gap", F.date_diff("order_date", before))
            .groupBy("reseller_key")
            .agg(F.count(F.lit(1)).alias("order_days"), F.median("_gap").alias("median_gap_days")))
    code = F.col("order_frequency")
    expected = F.coalesce(*[F.when(code == c, F.lit(d)) for c, d in EXPECTED_GAP_DAYS.items()])
    gap, want = F.col("median_gap_days"), F.col("expected_gap_days")
    return (resellers.select("reseller_key", "order_frequency")
            .join(gaps, "reseller_key", "left")
            .select("reseller_key", "order_frequency",
                    F.coalesce("order_days", F.lit(0)).cast("bigint").alias("order_days"),
                    "median_gap_days", expected.alias("expected_gap_days"))
            .withColumn("is_stale", (gap > want * tolerance) | (want > gap * tolerance)))


# Products are dealt into this many groups, counted by as many tasks. Small tasks can
# hold their pairs in memory.
_PRODUCT_GROUPS = 256


def product_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of products bought together in one order, per channel, with support and lift.

    The pairs of an order grow with the square of its products, so pairs are never
    moved. Each basket goes to the groups that its products belong to, and a group
    counts all pairs whose smaller product it holds. Several tasks share a very large order.
    """
    basket = ["channel", "sales_order_number"]
    items = (lines.where(F.col("product_key").isNotNull()).select(*basket, "product_key")
             .repartition(*basket).distinct())
    per_product = items.groupBy("channel", "product_key").agg(F.count(F.lit(1)).alias("baskets"))
    per_channel = (items.groupBy(*basket).agg(F.lit(1).alias("_one"))
                   .groupBy("channel").agg(F.count(F.lit(1)).alias("_all")))

    def group(product: Column) -> Column:
        return F.pmod(F.hash(product["product_key"]), F.lit(_PRODUCT_GROUPS))

    products = F.col("products")
    pairs = (items.join(per_product, ["channel", "product_key"])
             .groupBy(*basket)
             .agg(F.array_sort(F.collect_list(F.struct("product_key", "baskets"))).alias("products"))
             .where(F.size(products) > 1)
             .select("channel", "products",
                     F.explode(F.array_distinct(F.transform(products, group))).alias("group"))
             .repartition(_PRODUCT_GROUPS, "channel", "group")
             .select("channel", "group", "products", F.explode(
                 F.filter(products, lambda p: group(p) == F.col("group"))).alias("a"))
             .select("channel", "group", "a", F.explode(F.slice(
                 products, F.array_position(products, F.col("a")) + 1, F.size(products))).alias("b"))
             .groupBy("channel", "group", F.col("a.product_key").alias("product_a"),
                      F.col("b.product_key").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("baskets_both"), F.first("a.baskets").alias("baskets_a"),
                  F.first("b.baskets").alias("baskets_b")))
    both, every = F.col("baskets_both").cast("double"), F.col("_all").cast("double")
    return pairs.join(F.broadcast(per_channel), "channel").select(
        "channel", "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b",
        (both / every * 100).alias("support_pct"),
        (both * every / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def growth_drivers(lines: DataFrame, products: DataFrame, y0: int = 2011,
                   y1: int = 2013) -> DataFrame:
    """Revenue of two years per channel and category, split into lost and new products
    and, for those that continue, a volume and a price index.

    Versions of a product (one alternate key) count as one. A product continues if
    its quantity is positive in both years. The filter on the date key reaches the
    scan; lines are reduced to one row per channel and product before the lookup.
    """
    def total(column: str, year: int):
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col(column))), F.lit(0))

    key = F.col("order_date_key")
    in_years = key.between(y0 * 10000, y0 * 10000 + 9999) | key.between(
        y1 * 10000, y1 * 10000 + 9999)
    per_key = (lines.where(in_years & F.col("year").isin(y0, y1))
               .groupBy("channel", "product_key")
               .agg(total("order_quantity", y0).alias("q0"), total("order_quantity", y1).alias("q1"),
                    total("sales_amount", y0).alias("r0"), total("sales_amount", y1).alias("r1")))
    names = products.select("product_key", "product_alternate_key", "category_name")
    version = F.when(F.col("product_alternate_key").isNull(), F.col("product_key"))
    per_product = (per_key.join(names, "product_key", "left")
                   .groupBy("channel", "category_name", "product_alternate_key",
                            version.alias("_unnamed"))
                   .agg(*[F.sum(c).alias(c) for c in ("q0", "q1", "r0", "r1")]))
    goes_on = (F.col("q0") > 0) & (F.col("q1") > 0)
    valued = F.col("q1").cast("double") * F.col("r0").cast("double") / F.col("q0").cast("double")

    def money(column):
        return measures.as_total_money(F.coalesce(F.sum(column), F.lit(0)))

    sums = per_product.groupBy("channel", "category_name").agg(
        money(F.col("r0")).alias("revenue_y0"), money(F.col("r1")).alias("revenue_y1"),
        money(F.when(~goes_on, F.col("r0"))).alias("lost_revenue"),
        money(F.when(~goes_on, F.col("r1"))).alias("new_revenue"),
        F.coalesce(F.sum(F.when(goes_on, valued)), F.lit(0.0)).alias("_volume"))
    kept0 = (F.col("revenue_y0") - F.col("lost_revenue")).cast("double")
    kept1 = (F.col("revenue_y1") - F.col("new_revenue")).cast("double")
    return sums.select(
        "channel", "category_name", "revenue_y0", "revenue_y1", "lost_revenue", "new_revenue",
        F.when(kept0 != 0, F.col("_volume") / kept0 * 100).alias("volume_index"),
        F.when(F.col("_volume") != 0, kept1 / F.col("_volume") * 100).alias("price_index"))


CUBE_DIMENSIONS = ["year", "channel", "category", "country"]


def _over_subsets(places: Column) -> Column:
    """For ``places``, an array of structs of the cube's dimensions: the different rows of the
    cube that they count for. Dimensions outside a row's ``grouped_by`` are null."""
    def rows(subset: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform(places, lambda place: F.struct(
            F.lit(",".join(subset)).alias("grouped_by"),
            *[(place[d] if d in subset else F.nullif(place[d], place[d])).alias(d)
              for d in CUBE_DIMENSIONS])))

    subsets = [s for n in range(5) for s in combinations(CUBE_DIMENSIONS, n)]
    return F.concat(*map(rows, subsets))


def sales_cube(fact: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """The dashboard's figures for every combination of year, channel, category and country.

    ``grouped_by`` names the dimensions of a row; the others are null. Distinct
    orders and buyers can't be added up over rows. But those found in the same
    combinations count for the same rows of the cube, so they are first counted per set
    of combinations. Only these few sets are spread over the cube. The grand total is
    there without any lines too.
    """
    rows = (fact.where(F.col("order_date").isNotNull())
            .join(products.select("product_key", "category"), "product_key", "left")
            .join(territories.select("territory_key", "country"), "territory_key", "left"))
    place = F.struct(*CUBE_DIMENSIONS)
    figures = ["line_count", "order_count", "buyer_count", "revenue", "profit"]

    def members(key: str, found: DataFrame, count: str) -> DataFrame:
        places = F.sort_array(F.collect_set(place)).alias("places")
        return (found.groupBy("channel", key).agg(places)
                .groupBy("places").agg(F.count(F.lit(1)).alias(count)))

    sums = rows.groupBy(*CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit")).select(F.array(place).alias("places"), "line_count",
                                                "revenue", "profit")
    parts = (sums.unionByName(members("order_number", rows, "order_count"), True)
             .unionByName(members("party_key", rows.where("party_key IS NOT NULL"), "buyer_count"),
                          True))
    spread = parts.select(F.explode(_over_subsets(F.col("places"))).alias("row"), *figures).select(
        "row.*", *figures)
    nothing = fact.sparkSession.range(1).select(F.lit("").alias("grouped_by"))
    every = spread.unionByName(nothing, True).groupBy("grouped_by", *CUBE_DIMENSIONS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])
    return every.select(
        "grouped_by", *CUBE_DIMENSIONS, *[F.col(c).cast("bigint").alias(c) for c in figures[:3]],
        *[measures.as_total_money(F.col(c)).alias(c) for c in ("revenue", "profit")],
    ).withColumn("weighted_margin_pct", measures.pct_of("profit", "revenue"))


def buyer_scores(lines: DataFrame, calendar: DataFrame, classes: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to ``classes`` of every buyer.

    A score is 1 plus the whole part of ``classes`` times the share of the channel's
    buyers with a strictly lower value. It only depends on a few cut values per
    channel. These come from one distributed order of the distinct values with
    their numbers of buyers, so that no task ranks a whole channel.
    """
    buyers = cut_lineage(
        _on_calendar_days(lines.where(F.col("party_key").isNotNull()), calendar)
        .groupBy("channel", "party_key")
        .agg(F.max("order_date").alias("last_order_date"),
             F.count_distinct("sales_order_number").alias("order_count"),
             measures.as_total_money(F.sum("sales_amount")).alias("revenue")))
    rated = {"recency": F.unix_date("last_order_date"), "frequency": F.col("order_count"),
             "monetary": F.col("revenue")}
    rated = {name: value.cast("decimal(38,4)") for name, value in rated.items()}
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), v.alias("value"))
                                 for n, v in rated.items()]))
    counted = (buyers.select("channel", values.alias("v")).groupBy("channel", "v.measure", "v.value")
               .agg(F.count(F.lit(1)).alias("buyers")))
    ordered = ranked_running_total(
        counted, [F.col("channel"), F.col("measure"), F.col("value")], "buyers",
        running_name="_up_to")
    group = ["channel", "measure"]
    ends = ordered.groupBy(*group).agg(F.max("_up_to").alias("_end"), F.sum("buyers").alias("_all"))
    up_to = F.col("_up_to") - F.col("_end") + F.col("_all")  # buyers with this value or less
    cuts = ordered.join(F.broadcast(ends), group).groupBy("channel").agg(*[
        F.array(*[F.min(F.when((F.col("measure") == n) & (up_to * classes >= F.col("_all") * k),
                               F.col("value"))) for k in range(1, classes)]).alias(f"_{n}")
        for n in rated])

    def score(name: str):
        return (F.size(F.filter(f"_{name}", lambda cut: cut < rated[name])) + 1).cast(
            "int").alias(f"{name}_score")

    return buyers.join(F.broadcast(cuts), "channel").select(
        "channel", "party_key", "last_order_date", "order_count", "revenue",
        *[score(n) for n in rated])


def revenue_forecast(lines: DataFrame, calendar: DataFrame, least_months: int = 24) -> DataFrame:
    """Revenue of the twelve months after each channel's last one.

    Least squares with one level per calendar month and a common slope: the slope
    comes from the deviations from each calendar month's means, and the levels
    follow from it. Lines are reduced to months first, a few dozen per channel.
    Channels with under ``least_months`` months of history have no forecast.
    """
    index = F.col("year") * 12 + F.col("month") - 1
    monthly = (_on_calendar_days(lines, calendar).groupBy("channel", index.alias("at"))
               .agg(F.sum("sales_amount").cast("double").alias("revenue")))
    spans = monthly.groupBy("channel").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    spans = spans.where(F.col("last") - F.col("first") + 1 >= least_months)
    history = (spans.withColumn("at", F.explode(F.sequence("first", "last")))
               .join(monthly, ["channel", "at"], "left")
               .select("channel", "last", F.pmod("at", F.lit(12)).alias("season"),
                       (F.col("at") - F.col("first")).cast("double").alias("t"), "first",
                       F.coalesce("revenue", F.lit(0.0)).alias("y")))
    season = Window.partitionBy("channel", "season")
    centred = history.withColumns({"mean_t": F.avg("t").over(season),
                                   "mean_y": F.avg("y").over(season)})
    dt, dy = F.col("t") - F.col("mean_t"), F.col("y") - F.col("mean_y")
    slopes = centred.groupBy("channel").agg((F.sum(dt * dy) / F.sum(dt * dt)).alias("slope"))
    seasons = centred.select("channel", "season", "first", "last", "mean_t", "mean_y").distinct()
    # the one month of the next twelve that falls into each season
    ahead = F.col("last") + 1 + F.pmod(F.col("season") - F.col("last") - 1, F.lit(12))
    level = F.col("mean_y") + F.col("slope") * (F.col("ahead") - F.col("first") - F.col("mean_t"))
    return seasons.join(slopes, "channel").withColumn("ahead", ahead).select(
        "channel", F.floor(F.col("ahead") / 12).cast("int").alias("year"),
        (F.pmod("ahead", F.lit(12)) + 1).cast("int").alias("month"),
        level.alias("forecast_revenue"))
