"""Raw, trusted and published tables equal their SQL statements."""

from __future__ import annotations

import pytest

from orderstar.plans import audits, conforming, landing, publishing
from tests.oracle import assert_plan_is_jvm_only, assert_same_rows

CASES = [
    (landing, "raw_internet_sales", landing.RAW_INTERNET_SALES_SQL),
    (landing, "raw_reseller_sales", landing.RAW_RESELLER_SALES_SQL),
    (landing, "raw_product_flat", landing.RAW_PRODUCT_FLAT_SQL),
    (landing, "raw_customer_geo", landing.RAW_CUSTOMER_GEO_SQL),
    (landing, "raw_reseller_geo", landing.RAW_RESELLER_GEO_SQL),
    (landing, "raw_territory", landing.RAW_TERRITORY_SQL),
    (landing, "raw_calendar_range", landing.RAW_CALENDAR_RANGE_SQL),
    (landing, "raw_promotion", landing.RAW_PROMOTION_SQL),
    (conforming, "trusted_internet_lines", conforming.TRUSTED_INTERNET_LINES_SQL),
    (conforming, "trusted_reseller_lines", conforming.TRUSTED_RESELLER_LINES_SQL),
    (conforming, "unified_sales_fact", conforming.UNIFIED_SALES_FACT_SQL),
    (conforming, "trusted_product", conforming.TRUSTED_PRODUCT_SQL),
    (conforming, "trusted_customer", conforming.TRUSTED_CUSTOMER_SQL),
    (conforming, "trusted_reseller", conforming.TRUSTED_RESELLER_SQL),
    (conforming, "trusted_territory", conforming.TRUSTED_TERRITORY_SQL),
    (conforming, "trusted_calendar", conforming.TRUSTED_CALENDAR_SQL),
    (conforming, "trusted_promotion", conforming.TRUSTED_PROMOTION_SQL),
    (conforming, "null_measure_cells", conforming.NULL_MEASURE_CELLS_SQL),
    (conforming, "channel_row_counts", conforming.CHANNEL_ROW_COUNTS_SQL),
    (conforming, "null_profile", conforming.NULL_PROFILE_SQL),
    (publishing, "dim_time_mart", publishing.DIM_TIME_MART_SQL),
    (publishing, "dim_product_mart", publishing.DIM_PRODUCT_MART_SQL),
    (publishing, "dim_customer_mart", publishing.DIM_CUSTOMER_MART_SQL),
    (publishing, "dim_reseller_mart", publishing.DIM_RESELLER_MART_SQL),
    (publishing, "dim_territory_mart", publishing.DIM_TERRITORY_MART_SQL),
    (publishing, "fact_sales_star", publishing.FACT_SALES_STAR_SQL),
    (publishing, "dimension_distinct_counts", publishing.DIMENSION_DISTINCT_COUNTS_SQL),
    (publishing, "calendar_year_span", publishing.CALENDAR_YEAR_SPAN_SQL),
    (publishing, "export_safe_mart", publishing.EXPORT_SAFE_MART_SQL),
    (publishing, "fact_year_partitions", publishing.FACT_YEAR_PARTITIONS_SQL),
    (audits, "duplicate_line_report", audits.DUPLICATE_LINE_REPORT_SQL),
    (audits, "sales_line_quarantine", audits.SALES_LINE_QUARANTINE_SQL),
    (audits, "orphan_key_audit", audits.ORPHAN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_table_matches_sql(spark, sf001, odd, module, name, sql):
    for folder in (sf001, odd):
        df = getattr(module, name)(spark, folder)
        assert_same_rows(df, folder, sql)
        assert_plan_is_jvm_only(df)


def test_numbering_sorts_no_column_that_follows_from_others(spark, sf001, scratch):
    from orderstar.operators import conform
    from orderstar.plans.model import SalesWarehouse
    lines = SalesWarehouse(spark, sf001).unified_lines
    numbered = conform.with_sale_key(lines, f"{scratch}/sorted")
    stored = spark.read.parquet(f"{scratch}/sorted").columns
    assert not {"order_date", "profit", "margin_pct", "unit_ticket", "net_revenue", "year", "month",
                "quarter"} & set(stored)
    assert numbered.drop("sale_key").exceptAll(lines).isEmpty()
    assert numbered.count() == lines.count()
