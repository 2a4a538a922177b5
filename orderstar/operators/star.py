"""Refined layer: the star schema's dimensions and fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.sources import schemas

# The channel dimension: key, channel, sales model, description, margin profile.
CHANNEL_ROWS = [
    (1, "Internet", "B2C", "Venda direta ao consumidor via canal digital",
     "Alta margem / Menor volume"),
    (2, "Reseller", "B2B", "Venda por revendedor autorizado (atacado/distribuição)",
     "Baixa margem / Alto volume"),
]


def channel_dimension(spark: SparkSession) -> DataFrame:
    """The two-row channel dimension (a fixed literal table)."""
    fields = schemas.mart_schema("dim_canal").fields
    rows = ", ".join(f"({key}, " + ", ".join(f"'{text}'" for text in texts) + ")"
                     for key, *texts in CHANNEL_ROWS)
    names = ", ".join(f.name for f in fields)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS channels({names})").select(
        *[F.col(f.name).cast(f.dataType) for f in fields])


def time_dimension(calendar: DataFrame) -> DataFrame:
    """Days of the trusted calendar; fiscal, weekday-number and day-of-year columns dropped."""
    return calendar.select(
        F.col("date_key").alias("time_key"),
        F.col("full_date").alias("date"),
        F.col("day_number_of_month").alias("day_of_month"),
        "day_name",
        F.col("week_number").alias("week"),
        "month_name",
        F.col("month_number").alias("month"),
        "quarter", "semester", "year", "year_month", "year_quarter", "is_q4",
    )


def product_dimension(product: DataFrame) -> DataFrame:
    """Published products: labels filled, list margin, no hierarchy keys."""
    return product.select(
        "product_key", "product_name",
        F.col("model_name").alias("model"),
        "product_line", "color", "size", "standard_cost", "list_price",
        F.col("subcategory_name").alias("subcategory"),
        F.col("category_name").alias("category"),
        "status", "list_margin_pct",
    )


def customer_dimension(customer: DataFrame) -> DataFrame:
    """Published customers: full name, income band and filled location."""
    return customer.select(
        "customer_key",
        F.col("full_name").alias("customer_name"),
        "gender", "birth_date", "education", "occupation", "yearly_income", "income_band",
        F.col("number_cars_owned").alias("cars_owned"),
        "house_owner_flag", "city", "state", "country", "postal_code",
        F.col("sales_territory_key").alias("territory_key"),
        "date_first_purchase",
    )


def reseller_dimension(reseller: DataFrame) -> DataFrame:
    """Published resellers with filled location and business type."""
    return reseller.select(
        "reseller_key", "reseller_name", "business_type", "number_employees",
        "product_line", "city", "state", "country", "postal_code",
    )


def territory_dimension(territory: DataFrame) -> DataFrame:
    """Published territories without the alternate key."""
    return territory.select(
        F.col("sales_territory_key").alias("territory_key"),
        "region", "country", "territory_group",
    )


_FACT_RENAMES = {
    "order_date_key": "time_key",
    "sales_territory_key": "territory_key",
    "sales_order_number": "order_number",
    "sales_order_line_number": "line_number",
    "order_quantity": "quantity",
    "discount_amount": "discount",
    "product_standard_cost": "standard_cost",
    "total_product_cost": "total_cost",
    "sales_amount": "revenue",
    "tax_amt": "tax",
}


def sales_fact(unified: DataFrame, channels: DataFrame | None,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """The star fact: unified lines renamed, with the channel key resolved.

    ``unified`` may come with or without ``sale_key``; aggregates that do not
    need the surrogate key should pass lines without it and skip its sort.
    No row is dropped: a channel missing from the dimension gets a null key.
    Without ``channels`` there is no channel key and no join. Columns named in
    ``carry`` are kept as well.
    """
    wanted = [c for c, _ in schemas.MART_COLUMNS["fato_vendas"]]
    if channels is None:
        wanted.remove("channel_key")
        keys, joined = [], unified
    else:
        lookup = F.broadcast(channels.select("channel_key", F.col("channel").alias("_channel")))
        keys = ["channel_key"]
        joined = unified.join(lookup, unified["channel"] == F.col("_channel"), "left")
    if "sale_key" not in unified.columns:
        wanted = [c for c in wanted if c != "sale_key"]
    renamed = joined.select(*[F.col(c).alias(_FACT_RENAMES.get(c, c))
                              for c in unified.columns], *keys)
    return renamed.select(*wanted, *carry)
