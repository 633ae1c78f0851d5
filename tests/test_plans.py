"""Physical plans: no Python in reports, pruned scans, filters pushed to Parquet."""

from __future__ import annotations

import pytest

from roastline.plans import orders, payroll, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.profit_analysis, reports.product_sales, reports.slow_moving_products, reports.category_sales,
     reports.member_level_sales, payroll.close_daily_pay, orders.salesperson_daily_sales],
    ids=lambda j: j.__name__,
)
def test_reports_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_profit_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.profit_analysis(spark, sf001))
    lines_scan = [l for l in plan.splitlines() if "order_lines.parquet" in l]
    assert lines_scan
    assert "ReadSchema: struct<product_id:bigint,quantity:decimal(18,3),subtotal:decimal(18,2)>" in lines_scan[0]


def test_date_filter_reaches_parquet(spark, sf001):
    plan = _plan(payroll.daily_commission(spark, sf001))
    scan = [l for l in plan.splitlines() if "shop_orders.parquet" in l][0]
    assert "PushedFilters" in scan and "order_date" in scan.split("PushedFilters")[1]
