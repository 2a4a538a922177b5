"""Raw extracts: the eight source views the landing job writes.

Each function takes typed source DataFrames and returns the raw table with
the columns and order of ``schemas.RAW_COLUMNS``. Dimension lookups are left
outer joins, so no source row is dropped or repeated (the looked-up keys are
unique in their dimension). The looked-up tables (geography, subcategories,
categories) are small lookup tables; no broadcast is forced, so Spark's size
check (and AQE at run time) broadcasts them while they are small and falls
back to a shuffle join if they ever grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources import schemas

_LINE_KEYS_INTERNET = ["product_key", "order_date_key", "customer_key", "sales_territory_key"]
_LINE_KEYS_RESELLER = [
    "product_key", "order_date_key", "reseller_key", "employee_key", "sales_territory_key"]
_LINE_REST = [
    "sales_order_number", "sales_order_line_number", *schemas.SALES_MEASURES,
    "order_date", "ship_date",
]

DEFAULT_FIRST_YEAR = 2010
DEFAULT_LAST_YEAR = 2014


def internet_sales(fact_internet_sales: DataFrame) -> DataFrame:
    """Consumer order lines projected to the sixteen analytic columns; nothing filtered."""
    return fact_internet_sales.select(*_LINE_KEYS_INTERNET, *_LINE_REST)


def reseller_sales(fact_reseller_sales: DataFrame) -> DataFrame:
    """Reseller order lines projected to the seventeen analytic columns; nothing filtered."""
    return fact_reseller_sales.select(*_LINE_KEYS_RESELLER, *_LINE_REST)


def product_flat(product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their subcategory and category; hierarchy keys come from the
    matched rows, so they are null when the product's key matches nothing."""
    sub = subcategory.select(
        F.col("product_subcategory_key").alias("_sub_key"),
        F.col("product_subcategory_key").alias("sub_product_subcategory_key"),
        F.col("english_product_subcategory_name").alias("subcategory_name"),
        F.col("product_category_key").alias("_cat_ref"),
    )
    cat = category.select(
        F.col("product_category_key").alias("_cat_key"),
        F.col("english_product_category_name").alias("category_name"),
    )
    joined = (product
              .join(sub, product["product_subcategory_key"] == sub["_sub_key"], "left")
              .join(cat, F.col("_cat_ref") == F.col("_cat_key"), "left"))
    return joined.select(
        "product_key", "product_alternate_key",
        F.col("english_product_name").alias("product_name"),
        "color", "size", "product_line", "model_name",
        F.col("english_description").alias("product_description"),
        "status", "standard_cost", "list_price", "days_to_manufacture", "weight",
        F.col("sub_product_subcategory_key").alias("product_subcategory_key"),
        "subcategory_name",
        F.col("_cat_key").alias("product_category_key"),
        "category_name",
    )


def _geography(geography: DataFrame) -> DataFrame:
    return geography.select(
        F.col("geography_key").alias("_geo_key"),
        "city",
        F.col("state_province_name").alias("state"),
        F.col("english_country_region_name").alias("country"),
        "postal_code",
        F.col("sales_territory_key").alias("_geo_territory"),
    )


def customer_geo(customer: DataFrame, geography: DataFrame) -> DataFrame:
    """Customers with city, state, country, postal code and territory of their geography."""
    geo = _geography(geography)
    joined = customer.join(geo, customer["geography_key"] == geo["_geo_key"], "left")
    return joined.select(
        "customer_key", "customer_alternate_key", "first_name", "last_name", "gender",
        "birth_date",
        F.col("english_education").alias("education"),
        F.col("english_occupation").alias("occupation"),
        "yearly_income", "total_children", "number_children_at_home", "number_cars_owned",
        "house_owner_flag", "commute_distance", "date_first_purchase",
        "city", "state", "country", "postal_code",
        F.col("_geo_territory").alias("sales_territory_key"),
    )


def reseller_geo(reseller: DataFrame, geography: DataFrame) -> DataFrame:
    """Resellers with city, state, country and postal code of their geography."""
    geo = _geography(geography)
    joined = reseller.join(geo, reseller["geography_key"] == geo["_geo_key"], "left")
    return joined.select(
        "reseller_key", "reseller_alternate_key", "reseller_name", "business_type",
        "number_employees", "order_frequency", "product_line", "address_line1",
        "city", "state", "country", "postal_code",
    )


def territory(sales_territory: DataFrame) -> DataFrame:
    """Sales territories with region, country and group."""
    return sales_territory.select(
        "sales_territory_key", "sales_territory_alternate_key",
        F.col("sales_territory_region").alias("region"),
        F.col("sales_territory_country").alias("country"),
        F.col("sales_territory_group").alias("territory_group"),
    )


def calendar_range(date: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                   last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Calendar and fiscal attributes of the days of years ``first_year``..``last_year``.

    Week and fiscal values are passed through, never recomputed.
    """
    return date.where(F.col("calendar_year").between(first_year, last_year)).select(
        "date_key",
        F.col("full_date_alternate_key").alias("full_date"),
        "day_number_of_week",
        F.col("english_day_name_of_week").alias("day_name"),
        "day_number_of_month", "day_number_of_year",
        F.col("week_number_of_year").alias("week_number"),
        F.col("english_month_name").alias("month_name"),
        F.col("month_number_of_year").alias("month_number"),
        F.col("calendar_quarter").alias("quarter"),
        F.col("calendar_year").alias("year"),
        F.col("calendar_semester").alias("semester"),
        "fiscal_quarter", "fiscal_year", "fiscal_semester",
    )


def promotion(promo: DataFrame) -> DataFrame:
    """Promotions with their names, type, category, dates and quantity bounds."""
    return promo.select(
        "promotion_key", "promotion_alternate_key",
        F.col("english_promotion_name").alias("promotion_name"),
        F.col("english_promotion_type").alias("promotion_type"),
        F.col("english_promotion_category").alias("promotion_category"),
        "discount_pct", "start_date", "end_date", "min_qty", "max_qty",
    )


def raw_tables(src: dict[str, DataFrame], first_year: int = DEFAULT_FIRST_YEAR,
               last_year: int = DEFAULT_LAST_YEAR) -> dict[str, DataFrame]:
    """All eight raw extracts from the eleven source tables, keyed by raw table name."""
    return {
        "fact_internet_sales": internet_sales(src["fact_internet_sales"]),
        "fact_reseller_sales": reseller_sales(src["fact_reseller_sales"]),
        "dim_product": product_flat(src["dim_product"], src["dim_product_subcategory"],
                                    src["dim_product_category"]),
        "dim_customer": customer_geo(src["dim_customer"], src["dim_geography"]),
        "dim_reseller": reseller_geo(src["dim_reseller"], src["dim_geography"]),
        "dim_territory": territory(src["dim_sales_territory"]),
        "dim_date": calendar_range(src["dim_date"], first_year, last_year),
        "dim_promotion": promotion(src["dim_promotion"]),
    }
