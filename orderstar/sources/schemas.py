"""Declared schemas of every table the warehouse reads or writes.

Each table is a list of ``(column, type)`` pairs so that the same declaration
serves three purposes: reading Parquet with a fixed schema (no inference),
checking a source before it is landed, and documenting column order.
``money`` is ``decimal(19,4)``; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TOTAL_MONEY = T.DecimalType(38, 4)

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": MONEY,
    "total_money": TOTAL_MONEY,
}


def _cols(spec: str) -> list[tuple[str, str]]:
    """Turn ``"a int, b string"`` into ``[("a", "int"), ("b", "string")]``."""
    out = []
    for part in spec.split(","):
        name, type_name = part.split()
        out.append((name, type_name))
    return out


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A Spark schema from ``(column, type)`` pairs; every column nullable."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


# --- Source tables of the operational database -------------------------------

SOURCE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "fact_internet_sales": _cols(
        "sales_order_number string, sales_order_line_number int, revision_number int, "
        "product_key bigint, order_date_key int, due_date_key int, ship_date_key int, "
        "customer_key bigint, promotion_key bigint, sales_territory_key bigint, "
        "order_quantity int, unit_price money, extended_amount money, "
        "unit_price_discount_pct double, discount_amount money, product_standard_cost money, "
        "total_product_cost money, sales_amount money, tax_amt money, freight money, "
        "order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz"
    ),
    "fact_reseller_sales": _cols(
        "sales_order_number string, sales_order_line_number int, revision_number int, "
        "product_key bigint, order_date_key int, due_date_key int, ship_date_key int, "
        "reseller_key bigint, employee_key bigint, promotion_key bigint, "
        "sales_territory_key bigint, order_quantity int, unit_price money, "
        "extended_amount money, unit_price_discount_pct double, discount_amount money, "
        "product_standard_cost money, total_product_cost money, sales_amount money, "
        "tax_amt money, freight money, carrier_tracking_number string, "
        "customer_po_number string, order_date timestamp_ntz, due_date timestamp_ntz, "
        "ship_date timestamp_ntz"
    ),
    "dim_product": _cols(
        "product_key bigint, product_alternate_key string, product_subcategory_key bigint, "
        "english_product_name string, color string, size string, product_line string, "
        "model_name string, english_description string, status string, standard_cost money, "
        "list_price money, days_to_manufacture int, weight double"
    ),
    "dim_product_subcategory": _cols(
        "product_subcategory_key bigint, product_subcategory_alternate_key bigint, "
        "english_product_subcategory_name string, product_category_key bigint"
    ),
    "dim_product_category": _cols(
        "product_category_key bigint, product_category_alternate_key bigint, "
        "english_product_category_name string"
    ),
    "dim_customer": _cols(
        "customer_key bigint, geography_key bigint, customer_alternate_key string, "
        "first_name string, middle_name string, last_name string, birth_date date, "
        "marital_status string, gender string, email_address string, yearly_income money, "
        "total_children int, number_children_at_home int, english_education string, "
        "english_occupation string, house_owner_flag string, number_cars_owned int, "
        "address_line1 string, date_first_purchase date, commute_distance string"
    ),
    "dim_geography": _cols(
        "geography_key bigint, city string, state_province_code string, "
        "state_province_name string, country_region_code string, "
        "english_country_region_name string, postal_code string, sales_territory_key bigint"
    ),
    "dim_reseller": _cols(
        "reseller_key bigint, geography_key bigint, reseller_alternate_key string, "
        "reseller_name string, business_type string, number_employees int, "
        "order_frequency string, product_line string, address_line1 string, "
        "annual_sales money, year_opened int"
    ),
    "dim_sales_territory": _cols(
        "sales_territory_key bigint, sales_territory_alternate_key bigint, "
        "sales_territory_region string, sales_territory_country string, "
        "sales_territory_group string"
    ),
    "dim_date": _cols(
        "date_key bigint, full_date_alternate_key date, day_number_of_week int, "
        "english_day_name_of_week string, day_number_of_month int, day_number_of_year int, "
        "week_number_of_year int, english_month_name string, month_number_of_year int, "
        "calendar_quarter int, calendar_year int, calendar_semester int, fiscal_quarter int, "
        "fiscal_year int, fiscal_semester int"
    ),
    "dim_promotion": _cols(
        "promotion_key bigint, promotion_alternate_key bigint, english_promotion_name string, "
        "english_promotion_type string, english_promotion_category string, "
        "discount_pct double, start_date timestamp_ntz, end_date timestamp_ntz, "
        "min_qty int, max_qty int"
    ),
}

SOURCE_TABLES = list(SOURCE_COLUMNS)

# --- Raw layer: what the landing job writes ----------------------------------

SALES_MEASURES = [
    "order_quantity", "unit_price", "discount_amount", "product_standard_cost",
    "total_product_cost", "sales_amount", "tax_amt", "freight",
]

RAW_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "fact_internet_sales": _cols(
        "product_key bigint, order_date_key int, customer_key bigint, "
        "sales_territory_key bigint, sales_order_number string, sales_order_line_number int, "
        "order_quantity int, unit_price money, discount_amount money, "
        "product_standard_cost money, total_product_cost money, sales_amount money, "
        "tax_amt money, freight money, order_date timestamp_ntz, ship_date timestamp_ntz"
    ),
    "fact_reseller_sales": _cols(
        "product_key bigint, order_date_key int, reseller_key bigint, employee_key bigint, "
        "sales_territory_key bigint, sales_order_number string, sales_order_line_number int, "
        "order_quantity int, unit_price money, discount_amount money, "
        "product_standard_cost money, total_product_cost money, sales_amount money, "
        "tax_amt money, freight money, order_date timestamp_ntz, ship_date timestamp_ntz"
    ),
    "dim_product": _cols(
        "product_key bigint, product_alternate_key string, product_name string, color string, "
        "size string, product_line string, model_name string, product_description string, "
        "status string, standard_cost money, list_price money, days_to_manufacture int, "
        "weight double, product_subcategory_key bigint, subcategory_name string, "
        "product_category_key bigint, category_name string"
    ),
    "dim_customer": _cols(
        "customer_key bigint, customer_alternate_key string, first_name string, "
        "last_name string, gender string, birth_date date, education string, "
        "occupation string, yearly_income money, total_children int, "
        "number_children_at_home int, number_cars_owned int, house_owner_flag string, "
        "commute_distance string, date_first_purchase date, city string, state string, "
        "country string, postal_code string, sales_territory_key bigint"
    ),
    "dim_reseller": _cols(
        "reseller_key bigint, reseller_alternate_key string, reseller_name string, "
        "business_type string, number_employees int, order_frequency string, "
        "product_line string, address_line1 string, city string, state string, "
        "country string, postal_code string"
    ),
    "dim_territory": _cols(
        "sales_territory_key bigint, sales_territory_alternate_key bigint, region string, "
        "country string, territory_group string"
    ),
    "dim_date": _cols(
        "date_key bigint, full_date date, day_number_of_week int, day_name string, "
        "day_number_of_month int, day_number_of_year int, week_number int, "
        "month_name string, month_number int, quarter int, year int, semester int, "
        "fiscal_quarter int, fiscal_year int, fiscal_semester int"
    ),
    "dim_promotion": _cols(
        "promotion_key bigint, promotion_alternate_key bigint, promotion_name string, "
        "promotion_type string, promotion_category string, discount_pct double, "
        "start_date timestamp_ntz, end_date timestamp_ntz, min_qty int, max_qty int"
    ),
}

RAW_TABLES = list(RAW_COLUMNS)

# --- Trusted layer ------------------------------------------------------------

_LINE_TAIL = (
    "sales_order_number string, sales_order_line_number int, order_quantity int, "
    "unit_price money, discount_amount money, product_standard_cost money, "
    "total_product_cost money, sales_amount money, tax_amt money, freight money, "
    "order_date date, ship_date date, profit money, margin_pct double, unit_ticket double, "
    "net_revenue money, channel string, year int, month int, quarter int"
)

TRUSTED_LINE_COLUMNS = {
    "Internet": _cols(
        "product_key bigint, order_date_key int, customer_key bigint, "
        "sales_territory_key bigint, " + _LINE_TAIL
    ),
    "Reseller": _cols(
        "product_key bigint, order_date_key int, reseller_key bigint, employee_key bigint, "
        "sales_territory_key bigint, " + _LINE_TAIL
    ),
}

TRUSTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "fato_vendas": _cols(
        "sale_key bigint, product_key bigint, order_date_key int, party_key bigint, "
        "sales_territory_key bigint, " + _LINE_TAIL
    ),
    "dim_product": RAW_COLUMNS["dim_product"] + [("list_margin_pct", "double")],
    "dim_customer": RAW_COLUMNS["dim_customer"]
    + [("full_name", "string"), ("income_band", "string")],
    "dim_reseller": RAW_COLUMNS["dim_reseller"],
    "dim_territory": RAW_COLUMNS["dim_territory"],
    "dim_date": RAW_COLUMNS["dim_date"]
    + [("year_month", "string"), ("year_quarter", "string"), ("is_q4", "int")],
    "dim_promotion": _cols(
        "promotion_key bigint, promotion_alternate_key bigint, promotion_name string, "
        "promotion_type string, promotion_category string, discount_pct double, "
        "start_date date, end_date date, min_qty int, max_qty int"
    ),
}

TRUSTED_TABLES = list(TRUSTED_COLUMNS)

# --- Mart (refined layer) -----------------------------------------------------

MART_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_tempo": _cols(
        "time_key bigint, date date, day_of_month int, day_name string, week int, "
        "month_name string, month int, quarter int, semester int, year int, "
        "year_month string, year_quarter string, is_q4 int"
    ),
    "dim_produto": _cols(
        "product_key bigint, product_name string, model string, product_line string, "
        "color string, size string, standard_cost money, list_price money, "
        "subcategory string, category string, status string, list_margin_pct double"
    ),
    "dim_cliente": _cols(
        "customer_key bigint, customer_name string, gender string, birth_date date, "
        "education string, occupation string, yearly_income money, income_band string, "
        "cars_owned int, house_owner_flag string, city string, state string, "
        "country string, postal_code string, territory_key bigint, "
        "date_first_purchase date"
    ),
    "dim_revendedor": _cols(
        "reseller_key bigint, reseller_name string, business_type string, "
        "number_employees int, product_line string, city string, state string, "
        "country string, postal_code string"
    ),
    "dim_territorio": _cols(
        "territory_key bigint, region string, country string, territory_group string"
    ),
    "dim_canal": _cols(
        "channel_key int, channel string, sales_model string, description string, "
        "margin_profile string"
    ),
    "fato_vendas": _cols(
        "sale_key bigint, time_key int, product_key bigint, party_key bigint, "
        "territory_key bigint, channel_key int, order_number string, line_number int, "
        "quantity int, unit_price money, discount money, standard_cost money, "
        "total_cost money, revenue money, tax money, freight money, profit money, "
        "margin_pct double, unit_ticket double, net_revenue money, channel string, "
        "year int, month int, quarter int, order_date date, ship_date date"
    ),
    "analytics_curva_abc": _cols(
        "product_key bigint, revenue total_money, share_pct double, cum_share_pct double, "
        "abc_class string, rank int, product_name string, category string, "
        "subcategory string"
    ),
    "analytics_sazonalidade": _cols(
        "year int, quarter int, channel string, revenue total_money, profit total_money, "
        "line_count bigint, mean_unit_ticket double, mean_margin_pct double, period string"
    ),
}

MART_TABLES = list(MART_COLUMNS)


def source_schema(name: str) -> T.StructType:
    """Declared schema of a source table."""
    return struct(SOURCE_COLUMNS[name])


def raw_schema(name: str) -> T.StructType:
    """Declared schema of a raw table."""
    return struct(RAW_COLUMNS[name])


def trusted_schema(name: str) -> T.StructType:
    """Declared schema of a trusted table."""
    return struct(TRUSTED_COLUMNS[name])


def mart_schema(name: str) -> T.StructType:
    """Declared schema of a published mart table."""
    return struct(MART_COLUMNS[name])
