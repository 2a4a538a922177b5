"""Each report equals its SQL statement on the small and the odd test tables."""

from __future__ import annotations

import pytest

from orderstar.plans import reports
from tests.oracle import assert_plan_is_jvm_only, assert_same_rows

CASES = [
    ("abc_curve", reports.ABC_CURVE_SQL),
    ("abc_class_summary", reports.ABC_CLASS_SUMMARY_SQL),
    ("abc_published_summary", reports.ABC_PUBLISHED_SUMMARY_SQL),
    ("abc_catalog_share", reports.ABC_CATALOG_SHARE_SQL),
    ("top_products", reports.TOP_PRODUCTS_SQL),
    ("quarterly_seasonality", reports.QUARTERLY_SEASONALITY_SQL),
    ("headline_kpis", reports.HEADLINE_KPIS_SQL),
    ("channel_summary", reports.CHANNEL_SUMMARY_SQL),
    ("weighted_margin", reports.WEIGHTED_MARGIN_SQL),
    ("order_value", reports.ORDER_VALUE_SQL),
    ("monthly_revenue_growth", reports.MONTHLY_REVENUE_GROWTH_SQL),
    ("year_over_year_growth", reports.YEAR_OVER_YEAR_GROWTH_SQL),
    ("quarter_share_peak", reports.QUARTER_SHARE_PEAK_SQL),
    ("target_vs_actual", reports.TARGET_VS_ACTUAL_SQL),
    ("executive_overview_monthly", reports.EXECUTIVE_OVERVIEW_MONTHLY_SQL),
    ("category_margin", reports.CATEGORY_MARGIN_SQL),
    ("territory_revenue_rollup", reports.TERRITORY_REVENUE_ROLLUP_SQL),
    ("income_band_revenue", reports.INCOME_BAND_REVENUE_SQL),
    ("business_type_revenue", reports.BUSINESS_TYPE_REVENUE_SQL),
    ("promotion_revenue", reports.PROMOTION_REVENUE_SQL),
    ("fact_party_enriched", reports.FACT_PARTY_ENRICHED_SQL),
    ("ship_lag_profile", reports.SHIP_LAG_PROFILE_SQL),
    ("customer_cohort_revenue", reports.CUSTOMER_COHORT_REVENUE_SQL),
    ("promotion_effectiveness", reports.PROMOTION_EFFECTIVENESS_SQL),
    ("reseller_concentration", reports.RESELLER_CONCENTRATION_SQL),
    ("product_line_mix", reports.PRODUCT_LINE_MIX_SQL),
    ("customer_retention", reports.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        df = getattr(reports, name)(spark, folder)
        assert_same_rows(df, folder, sql, ordered=(name == "abc_published_summary"))
        assert_plan_is_jvm_only(df)
