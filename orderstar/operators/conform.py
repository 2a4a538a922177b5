"""Trusted layer: typing, null defaults, line measures and the channel union.

All transforms are narrow (no shuffle) except the surrogate sale key, which
needs one global order (see ``ordering``).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions import dates, labels, measures
from orderstar.operators.ordering import dense_sequence, sequence_by_text
from orderstar.sources import schemas

INTERNET = "Internet"
RESELLER = "Reseller"

# Labels given to missing dimension attributes.
NO_SUBCATEGORY = "Sem Subcategoria"
NO_CATEGORY = "Sem Categoria"
NOT_APPLICABLE = "N/A"
CURRENT_STATUS = "Current"
UNKNOWN_CITY = "Desconhecida"
UNKNOWN_PLACE = "Desconhecido"
OTHER_BUSINESS = "Outros"

_MEASURE_TYPES = {
    "order_quantity": "int",
    **{m: schemas.MONEY for m in schemas.SALES_MEASURES if m != "order_quantity"},
}


def null_measure_count() -> Column:
    """Per-row number of null measures, before they are zero-filled."""
    return sum((F.col(m).isNull().cast("int") for m in schemas.SALES_MEASURES), F.lit(0))


def sales_lines(raw_lines: DataFrame, channel: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean and enrich raw order lines of one channel.

    The order date is re-derived from ``order_date_key`` (the source timestamp
    is ignored); measures are zero-filled before profit, margin, unit ticket
    and net revenue are computed. ``carry`` names extra input columns (such as
    ``revision_number``) kept unchanged at the end.
    """
    # One projection: the whole line transform is analysed once and fused by codegen.
    backend = (type(raw_lines).__module__, id(getattr(raw_lines.sparkSession, "_jvm", None)))
    return raw_lines.select(*_line_projection(channel, backend), *carry)


@lru_cache(maxsize=None)
def _line_projection(channel: str, backend: tuple) -> tuple[Column, ...]:
    """The trusted-line columns of a channel as unresolved expressions.

    They name input columns only, so they are built once per DataFrame
    implementation and JVM (``backend``) and reused by every plan; building
    them costs many calls into the JVM.
    """
    columns = [c for c, _ in schemas.TRUSTED_LINE_COLUMNS[channel]]
    filled = {m: measures.zero_filled(m, t) for m, t in _MEASURE_TYPES.items()}
    derived = {
        **{m: filled[m] for m in schemas.SALES_MEASURES},
        "ship_date": dates.calendar_day("ship_date"),
        "channel": F.lit(channel),
        **_computed(filled),
    }
    return tuple(F.col(c) if c not in derived else derived[c].alias(c) for c in columns)


def _computed(filled: dict[str, Column]) -> dict[str, Column]:
    """The columns of a trusted line that follow from its date key and ``filled`` measures."""
    order_date = dates.date_from_key("order_date_key")
    profit = measures.profit(filled["sales_amount"], filled["total_product_cost"])
    return {
        "order_date": order_date,
        "profit": profit,
        "margin_pct": measures.margin_pct(profit, filled["sales_amount"]),
        "unit_ticket": measures.unit_ticket(filled["sales_amount"], filled["order_quantity"]),
        "net_revenue": measures.net_revenue(filled["sales_amount"], filled["tax_amt"],
                                            filled["freight"]),
        "year": F.year(order_date),
        "month": F.month(order_date),
        "quarter": F.quarter(order_date),
    }


def internet_lines(raw_internet: DataFrame) -> DataFrame:
    """Trusted consumer lines, channel 'Internet'."""
    return sales_lines(raw_internet, INTERNET)


def reseller_lines(raw_reseller: DataFrame) -> DataFrame:
    """Trusted reseller lines, channel 'Reseller'."""
    return sales_lines(raw_reseller, RESELLER)


UNIFIED_LINE_COLUMNS = [c for c, _ in schemas.TRUSTED_COLUMNS["fato_vendas"] if c != "sale_key"]


def union_channels(internet: DataFrame, reseller: DataFrame) -> DataFrame:
    """Both channels' lines in one table; the buyer becomes ``party_key``
    (a customer for Internet rows, a reseller for Reseller rows) and the
    reseller's employee is dropped."""
    i = internet.withColumnRenamed("customer_key", "party_key").select(*UNIFIED_LINE_COLUMNS)
    r = reseller.withColumnRenamed("reseller_key", "party_key").select(*UNIFIED_LINE_COLUMNS)
    return i.unionByName(r)


def sale_key_order(columns: list[str] = UNIFIED_LINE_COLUMNS) -> list[Column]:
    """Internet before Reseller, then order number, line number and every other one of
    ``columns`` ascending with nulls first: a total order up to identical rows."""
    lead = ["channel", "sales_order_number", "sales_order_line_number"]
    rest = [c for c in columns if c not in lead]
    return [F.col(c).asc_nulls_first() for c in lead + rest]


def with_sale_key(unified: DataFrame, path: str | None = None) -> DataFrame:
    """Number the unified lines 1..N (``sale_key``) in ``sale_key_order``.

    The lines are sorted whenever the result is read. With ``path`` they are sorted once,
    and the result reads them from there. Columns that follow from others don't decide
    the order. They are left out of the sort and computed again from its result.
    """
    computed = _computed({m: F.col(m) for m in schemas.SALES_MEASURES})
    sorted_columns = [c for c in UNIFIED_LINE_COLUMNS if c not in computed]
    lines, order = unified.select(*sorted_columns), sale_key_order(sorted_columns)
    numbered = None if path else sequence_by_text(
        lines, "channel", "sales_order_number", order[2:], "sale_key")
    if numbered is None:  # to be stored, or with an order too large for one task
        numbered = dense_sequence(lines, order, "sale_key", path)
    return numbered.select("sale_key", *[
        computed[c].alias(c) if c in computed else c for c in UNIFIED_LINE_COLUMNS])


def product(raw_product: DataFrame) -> DataFrame:
    """Fill product labels with fixed defaults and add the list-price margin."""
    return raw_product.select(
        "product_key", "product_alternate_key", "product_name",
        F.coalesce("color", F.lit(NOT_APPLICABLE)).alias("color"),
        F.coalesce("size", F.lit(NOT_APPLICABLE)).alias("size"),
        F.coalesce("product_line", F.lit(NOT_APPLICABLE)).alias("product_line"),
        F.coalesce("model_name", "product_name").alias("model_name"),
        "product_description",
        F.coalesce("status", F.lit(CURRENT_STATUS)).alias("status"),
        "standard_cost", "list_price", "days_to_manufacture",
        F.when(~F.isnan("weight"), F.col("weight")).alias("weight"),
        "product_subcategory_key",
        F.coalesce("subcategory_name", F.lit(NO_SUBCATEGORY)).alias("subcategory_name"),
        "product_category_key",
        F.coalesce("category_name", F.lit(NO_CATEGORY)).alias("category_name"),
        measures.list_margin_pct("list_price", "standard_cost").alias("list_margin_pct"),
    )


def _fill_location() -> dict[str, Column]:
    return {
        "city": F.coalesce("city", F.lit(UNKNOWN_CITY)),
        "state": F.coalesce("state", F.lit(UNKNOWN_PLACE)),
        "country": F.coalesce("country", F.lit(UNKNOWN_PLACE)),
    }


def customer(raw_customer: DataFrame) -> DataFrame:
    """Add full name and income band; unknown locations get fixed labels."""
    out = raw_customer.withColumns(_fill_location())
    return out.withColumns({
        "full_name": labels.full_name("first_name", "last_name"),
        "income_band": labels.income_band("yearly_income"),
    })


def reseller(raw_reseller: DataFrame) -> DataFrame:
    """Unknown locations and business types get fixed labels."""
    out = raw_reseller.withColumns(_fill_location())
    return out.withColumn("business_type", F.coalesce("business_type", F.lit(OTHER_BUSINESS)))


def territory(raw_territory: DataFrame) -> DataFrame:
    """Territories unchanged except for white space stripped from column names."""
    return raw_territory.toDF(*[c.strip() for c in raw_territory.columns])


def calendar(raw_date: DataFrame) -> DataFrame:
    """Add ``year_month``, ``year_quarter`` and the fourth-quarter flag."""
    return raw_date.withColumns({
        "year_month": dates.year_month_label("year", "month_number"),
        "year_quarter": dates.year_quarter_label("year", "quarter"),
        "is_q4": dates.q4_flag("quarter"),
    })


def promotion(raw_promotion: DataFrame) -> DataFrame:
    """Promotion dates become days; missing quantity bounds become 0 (0 = unknown)."""
    return raw_promotion.withColumns({
        "start_date": dates.calendar_day("start_date"),
        "end_date": dates.calendar_day("end_date"),
        "min_qty": F.coalesce("min_qty", F.lit(0)).cast("int"),
        "max_qty": F.coalesce("max_qty", F.lit(0)).cast("int"),
    })


def trusted_dimensions(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six trusted dimensions from their raw extracts."""
    return {
        "dim_product": product(raw["dim_product"]),
        "dim_customer": customer(raw["dim_customer"]),
        "dim_reseller": reseller(raw["dim_reseller"]),
        "dim_territory": territory(raw["dim_territory"]),
        "dim_date": calendar(raw["dim_date"]),
        "dim_promotion": promotion(raw["dim_promotion"]),
    }
