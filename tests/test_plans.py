"""Physical plans of the relational jobs stay JVM-side: no Python
evaluation, no Cartesian products or nested-loop joins, and filters and
column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from ledgerline.plans import business, customers, dashboard, eda, products, quality, reports
from ledgerline.plans.common import clean_tables, landed_tables

RELATIONAL = [
    business.overall_kpis, business.revenue_by_customer_type, business.monthly_revenue,
    business.top_products, business.sales_by_employee, business.top_customers,
    business.category_margin, business.order_status_breakdown, business.top_cities,
    business.processing_time_by_type, business.mom_growth, business.repeat_buyer_segments,
    eda.eda_summary, eda.eda_category_margin, reports.report_monthly_total,
    reports.report_employees_total, reports.report_kpi_cards, dashboard.sliced_kpis,
    dashboard.sliced_monthly_trend, dashboard.customer_type_share, dashboard.top_city_share,
    dashboard.headline_leaders, customers.state_city_rollup, customers.monthly_cohort_retention,
    customers.order_value_outliers, products.returns_by_product, products.category_monthly_growth,
    quality.recompute_order_totals, quality.order_total_reconciliation,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return clean_tables(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize("fn", RELATIONAL, ids=lambda f: f.__name__)
def test_plan_stays_in_the_jvm(tables, fn):
    plan = _plan(fn(tables))
    assert not [word for word in FORBIDDEN if word in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(business.monthly_revenue(clean_tables(spark, f"{data_root}/sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("customer_name" not in s and "payment_method" not in s
                           for s in schemas)


def test_filters_reach_the_scan(spark, data_root):
    landed = landed_tables(spark, f"{data_root}/sf0.001")
    df = landed.order_headers.where("order_date >= '2025-01-01'").select("order_id")
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2025-01-01)]" \
        in _plan(df)


def test_monthly_trend_reads_no_dimension(tables):
    plan = _plan(eda.eda_monthly_trend(tables))
    assert "order_lines.parquet" in plan
    assert not [name for name in ("customers", "employees", "products") if f"{name}.parquet" in plan]
