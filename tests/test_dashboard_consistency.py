"""Composed dashboard jobs agree with the queries they are built from."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerline.plans import business, dashboard, eda
from ledgerline.plans.common import clean_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    return clean_tables(spark, f"{data_root}/{request.param}")


def test_leaderboard_numbers_the_top_customers(tables):
    board = dashboard.customer_leaderboard(tables, k=15).collect()
    top = business.top_customers(tables, k=15).collect()
    assert [r.position for r in board] == list(range(1, len(top) + 1))
    assert [(r.customer, r.type, r.city, r.revenue) for r in board] == \
        [(r.customer_name, r.customer_type, r.city, r.lifetime_value) for r in top]


def test_pct_of_leader(tables):
    rows = dashboard.product_pct_of_leader(tables).collect()
    top = business.top_products(tables, k=8).collect()
    assert [(r.product_name, r.category, r.revenue) for r in rows] == \
        [(r.product_name, r.category, r.revenue) for r in top]
    assert rows[0].pct_of_leader == 100
    for r in rows:
        approx = (Decimal(100) * r.revenue / rows[0].revenue).quantize(Decimal(1), ROUND_HALF_UP)
        assert abs(int(approx) - r.pct_of_leader) <= 1


def test_headline_leaders_are_first_rows(tables):
    got = {r.dimension: (r.leader, r.value) for r in dashboard.headline_leaders(tables).collect()}
    city = business.top_cities(tables, 1).collect()[0]
    product = business.top_products(tables, 1).collect()[0]
    region = eda.eda_revenue_by_region(tables).collect()[0]
    category = business.category_margin(tables).collect()[0]
    assert got == {"city": (city.city, city.revenue),
                   "product": (product.product_name, product.revenue),
                   "region": (region.region, region.revenue),
                   "category": (category.category, Decimal(category.margin_pct).quantize(
                       Decimal("0.01")))}


def _compact(a: Decimal) -> str:
    def r(x, places):
        return str(x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))
    if a >= 10_000_000:
        return f"Rs. {r(a / 10_000_000, 2)} Cr"
    if a >= 100_000:
        return f"Rs. {r(a / 100_000, 1)} L"
    if a >= 1_000:
        return f"Rs. {r(a / 1_000, 0)} K"
    return f"Rs. {r(a, 0)}"


def test_compact_labels_match_monthly_revenue(tables):
    rows = dashboard.compact_revenue_labels(tables).collect()
    monthly = business.monthly_revenue(tables).collect()
    assert [(r.order_month, r.revenue) for r in rows] == \
        [(r.order_month, r.revenue) for r in monthly]
    for r in rows:
        assert r.month_label == f"{r.order_month[5:7]} {r.order_month[2:4]}"
        assert r.revenue_label == _compact(r.revenue)


def test_category_matrix_is_sorted_last(tables):
    plan = dashboard.category_matrix(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Sort ") < plan.index("Window ")
