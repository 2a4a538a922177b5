"""Scan properties of the plans: column pruning and filter pushdown reach Parquet."""

from __future__ import annotations

import re

from orderstar.plans import landing, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_headline_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.headline_kpis(spark, sf001))
    schemas = _read_schemas(plan)
    assert schemas, plan
    for s in schemas:
        # the headline needs the measures, never text columns it does not report
        assert "carrier_tracking_number" not in s and "customer_po_number" not in s
        assert "due_date" not in s and "promotion_key" not in s


def test_calendar_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(landing.raw_calendar_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(calendar_year), GreaterThanOrEqual(calendar_year,2010)" \
        in plan, plan


def test_seasonality_prunes_to_its_columns(spark, sf001):
    plan = _plan(reports.quarterly_seasonality(spark, sf001))
    for s in _read_schemas(plan):
        assert "product_key" not in s and "ship_date" not in s


def _join_inputs(plan: str) -> list[str]:
    """The operator lines directly below each join in an executed plan."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        # the two-row channel lookup is joined to lines by design (bounded broadcast)
        if ("SortMergeJoin" in line or "BroadcastHashJoin" in line) and "_channel" not in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for b in lines[i + 1:]:
                if len(b) - len(b.lstrip(" :+-")) <= depth:
                    break
                below.append(b)
            found.append("\n".join(below))
    return found


def test_breakdowns_aggregate_before_joining_dimensions(spark, sf001):
    from orderstar.plans import reports
    for df in (reports.category_margin(spark, sf001),
               reports.territory_revenue_rollup(spark, sf001),
               reports.income_band_revenue(spark, sf001)):
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        inputs = _join_inputs(plan)
        assert inputs, plan
        # every join reading the fact gets a per-key aggregate of it, never raw lines
        fact_joins = 0
        for below in inputs:
            rows = below.splitlines()
            scans = [i for i, r in enumerate(rows) if "fact_internet_sales" in r
                     or "fact_reseller_sales" in r]
            if not scans:
                continue
            fact_joins += 1
            assert any("HashAggregate" in r for r in rows[:scans[0]]), below[:800]
        assert fact_joins > 0, plan


def test_cube_does_not_multiply_the_lines(spark, sf001):
    from orderstar.operators import insights
    from orderstar.plans.model import SalesWarehouse
    w = SalesWarehouse(spark, sf001)
    plan = _plan(insights.sales_cube(w.star_lines, w.product_dim, w.territory_dim))
    assert "Expand" not in plan, plan


def test_pairs_of_products_are_not_moved(spark, sf001):
    from orderstar.plans import insights
    plan = _plan(insights.product_affinity(spark, sf001))
    above_pairs, made, _ = plan.partition("Generate explode(slice(")
    assert made and "Exchange" not in above_pairs, plan
