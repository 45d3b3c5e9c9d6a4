"""Laws that hold between jobs: with valid references, revenue reconciles
across groupings; sales by rep plus unknown reps equal the total; results
do not depend on the number of shuffle partitions."""

from decimal import Decimal

import pytest

from ledgerline.operators.cleaning import CleanTables
from ledgerline.plans import business, dashboard, products, reports
from ledgerline.plans.common import clean_tables


@pytest.fixture(scope="module")
def valid(spark, data_root):
    """The sample without orders and lines whose references do not resolve."""
    t = clean_tables(spark, f"{data_root}/sf0.001")
    orders = t.orders.join(t.customers, "customer_id", "left_semi").join(t.employees, "employee_id", "left_semi").persist()
    items = t.order_items.join(orders, "order_id", "left_semi").join(t.products, "product_id", "left_semi").persist()
    return CleanTables(t.customers, t.employees, t.products, orders, items)


def _total(rows, col):
    return sum((getattr(r, col) or Decimal(0)) for r in rows)


def test_revenue_reconciles_across_groupings(valid):
    total = business.overall_kpis(valid).collect()[0].total_revenue
    assert _total(business.monthly_revenue(valid).collect(), "revenue") == total
    assert _total(business.category_margin(valid).collect(), "revenue") == total
    assert _total(business.revenue_by_customer_type(valid).collect(), "revenue") == total
    assert _total(dashboard.yoy_growth(valid).collect(), "revenue") == total
    assert _total(reports.report_employees(valid).collect(), "revenue") == total


def test_orders_add_across_months_and_reps(valid):
    kpis = business.overall_kpis(valid).collect()[0]
    assert sum(r.orders for r in business.monthly_revenue(valid).collect()) == kpis.total_orders
    assert sum(r.orders for r in reports.report_employees(valid).collect()) == kpis.total_orders


def test_rep_months_sum_to_monthly_report(valid):
    by_rep = {}
    for r in products.rep_monthly_performance(valid).collect():
        by_rep[r.order_month] = by_rep.get(r.order_month, Decimal(0)) + r.revenue
    monthly = {r.month: r.revenue for r in reports.report_monthly(valid).collect()}
    assert by_rep == monthly


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    jobs = [business.top_customers_job, dashboard.sliced_kpis_job,
            reports.report_monthly_total_job, products.category_monthly_growth_job]
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append([sorted(map(tuple, job(spark, data_dir).collect()),
                                   key=lambda r: tuple((v is None, str(v)) for v in r))
                            for job in jobs])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]
