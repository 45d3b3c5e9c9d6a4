"""Price audit, revenue effects, quiet customers and order features on small rows (made up
for the tests); the samples are compared with reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from builders import clean, default_dims
from ledgerline.plans.common import clean_tables
from ledgerline.plans.features import order_history_features, orders_with_products
from ledgerline.plans.overdue import overdue_customers
from ledgerline.plans.prices import price_list_audit, revenue_change_drivers


def _sales(*orders, **tables):
    """Tables with an order of one line for each dict of header and line columns."""
    header = ("customer_id", "order_date", "ship_date", "order_status")
    headers = [{"order_id": f"O{i}", **{k: v for k, v in o.items() if k in header}} for i, o in enumerate(orders)]
    lines = [{"order_item_id": f"L{i}", "order_id": f"O{i}", **{k: v for k, v in o.items() if k not in header}}
             for i, o in enumerate(orders)]
    return default_dims() | dict(order_headers=headers, order_lines=lines) | tables


def test_price_list_audit(spark):
    buyers = [dict(customer_id="W", customer_type="Wholesale"), dict(customer_id="R"), dict(customer_id="N", customer_type=None)]
    t = clean(spark, **_sales(
        dict(customer_id="W", unit_price=8.0, discount_pct=0.1),                    # on the list; a discount is no other price
        dict(customer_id="W", unit_price=10.0, quantity=3, discount_pct=0.05),      # retail price
        dict(customer_id="N", unit_price=8.0, quantity=2),                          # unknown type: retail
        dict(customer_id="R", unit_price=9.0, discount_pct=None),
        dict(customer_id="R", unit_price=None), dict(customer_id="lost", unit_price=1.0), dict(customer_id="R", product_id="lost", unit_price=1.0),
        dict(customer_id="R", unit_price=1.0, order_status="Cancelled"), customers=buyers))
    got = {r.order_item_id: (r.list_price, r.reason, r.difference) for r in price_list_audit(t).collect()}
    assert got == {"L1": (8, "other tier", Decimal("5.70")), "L2": (10, "other tier", -4), "L3": (10, "off list", None)}


def test_revenue_effects(spark):
    t = clean(spark, **_sales(
        dict(order_date="2021-05-01", quantity=10, unit_price=10.0),
        dict(order_date="2021-05-01", quantity=1, unit_price=4.0, product_id="gone"),
        dict(order_date="2021-05-01", quantity=5, unit_price=0.0, product_id="free"),
        # 2022 has no sales, so 2023 is compared with 2021.
        dict(order_date="2023-05-01", quantity=15, unit_price=12.0, discount_pct=0.1),
        dict(order_date="2023-05-01", quantity=5, unit_price=2.0, product_id="free"),
        dict(order_date="2023-05-01", quantity=1, unit_price=None, product_id="unpriced")))
    got = {(r.year, r.product_id): tuple(r)[3:] for r in revenue_change_drivers(t).collect()}
    assert got == {(2023, "P1"): (100, 162, 50, 30, -18, 0), (2023, "gone"): (4, 0, 0, 0, 0, -4), (2023, "free"): (0, 10, 0, 0, 0, 10)}


def test_revenue_effects_add_up(spark, data_root):
    for r in revenue_change_drivers(clean_tables(spark, f"{data_root}/sf0.01")).collect():
        assert abs(sum(tuple(r)[5:]) - (r.revenue - r.revenue_before)) <= Decimal("0.02")


def test_revenue_effects_of_very_large_amounts(spark):
    lines = [dict(order_date=f"{year}-01-01", quantity=1_000_000_000, unit_price=price) for year, price in ((2023, 3.0), (2024, 7.0)) for _ in range(200)]
    row, = revenue_change_drivers(clean(spark, **_sales(*lines))).collect()
    assert tuple(row)[3:] == (600_000_000_000, 1_400_000_000_000, 0, 800_000_000_000, 0, 0)


@pytest.mark.parametrize("quiet, listed", [(30, False), (31, True)])
def test_overdue_customers(spark, quiet, listed):
    first = date(2024, 1, 1)
    days = [0, 0, 5, 15, 30]                        # gaps of 5, 10 and 15 days; two orders on the first day
    orders = [dict(customer_id="lost", order_date=str(first + timedelta(d))) for d in days]
    latest = dict(customer_id="C1", order_date=str(first + timedelta(30 + quiet)))
    got = [tuple(r) for r in overdue_customers(clean(spark, **_sales(*orders, latest))).collect()]
    assert got == ([("lost", None, date(2024, 1, 31), 4, 10, quiet, 50)] if listed else [])


def test_features_know_nothing_of_later_days(spark, data_root):
    orders = orders_with_products(clean_tables(spark, f"{data_root}/sf0.001")).cache()
    whole = {r.order_id: r for r in order_history_features(orders).collect()}
    assert len(whole) == orders.count()
    for day in ("2024-06-03", "2025-09-15"):
        known = order_history_features(orders.where(f"order_date <= '{day}'")).where(f"order_date = '{day}'").collect()
        assert known and all(whole[r.order_id] == r for r in known)


def test_features_of_small_histories(spark):
    t = clean(spark, **_sales(
        dict(order_date="2024-01-01", ship_date="2024-01-05", order_status="Returned", unit_price=7.0),
        dict(order_date="2024-01-01", order_status="Cancelled", ship_date="2024-01-02"),
        dict(order_date="2024-01-05", ship_date=None),                     # the first order ships today: not known yet
        dict(order_date="2024-01-06", ship_date=None),
        dict(order_date="2024-01-06", ship_date=None, customer_id=None)))
    got = {r.order_id: tuple(r)[4:] for r in order_history_features(orders_with_products(t)).collect()}
    assert got == {"O0": (0, None, 0, 0, 0, None), "O1": (0, None, 0, 0, 0, None), "O2": (2, 4, 0, 0, 0, None),
                   "O3": (3, 1, 1, 1, 7, 100), "O4": (0, None, 0, 0, 0, 100)}


@pytest.mark.parametrize("job", [price_list_audit, revenue_change_drivers, overdue_customers,
                                 lambda t: order_history_features(orders_with_products(t))])
def test_no_orders_no_rows(spark, job):
    assert job(clean(spark)).count() == 0
