"""Credit exposure, recommendations, customer history, return drivers and invoices on
small rows (made up for the tests); the samples are compared with reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from builders import BASE, clean, landed
from ledgerline.plans.common import clean_tables
from ledgerline.plans.credit import credit_exposure
from ledgerline.plans.history import customer_history
from ledgerline.plans.invoices import invoice_documents
from ledgerline.plans.recommendations import product_recommendations
from ledgerline.plans.returns import return_drivers


def _orders(*orders):
    """Tables with an order per (date, value), all by one customer on ten days' credit."""
    headers = [dict(order_id=f"O{i}", order_date=day, ship_date=None, payment_method="Credit Terms") for i, (day, _) in enumerate(orders)]
    lines = [dict(order_item_id=f"L{i}", order_id=f"O{i}", unit_price=value) for i, (_, value) in enumerate(orders)]
    return dict(customers=[dict(customer_id="C1", credit_terms_days=10.0)], products=[dict(product_id="P1")],
                order_headers=headers, order_lines=lines)


@pytest.mark.parametrize("orders, peak, day", [
    ([("2024-01-01", 50.0), ("2024-01-11", 60.0)], 60, date(2024, 1, 11)),  # paid on the day of the next order
    ([("2024-01-01", 50.0), ("2024-01-10", 60.0)], 110, date(2024, 1, 10)),
    ([("2024-01-01", 50.0), ("2024-02-01", 50.0)], 50, date(2024, 1, 1)),   # the earliest of equal peaks
    ([("2024-01-01", None)], 0, date(2024, 1, 1)),                          # no priced line
])
def test_credit_exposure(spark, orders, peak, day):
    row, = credit_exposure(clean(spark, **_orders(*orders))).collect()
    assert (row.credit_orders, row.peak_exposure, row.peak_date) == (len(orders), peak, day)


def test_no_credit_orders_no_rows(spark):
    t = _orders(("2024-01-01", 5.0))
    assert credit_exposure(clean(spark, **t | {"customers": [dict(customer_id="C1")]})).count() == 0
    assert credit_exposure(clean(spark)).count() == 0


def test_recommendations_leave_out_bought_products(spark):
    baskets = {"C1": "AB", "C2": "ABC", "C3": "AD", "C4": "E"}
    headers = [dict(order_id=c, customer_id=c) for c in baskets]
    lines = [dict(order_item_id=f"{c}{p}", order_id=c, product_id=p) for c, ps in baskets.items() for p in ps]
    t = clean(spark, products=[dict(product_id=p) for p in "ABCDE"], order_headers=headers, order_lines=lines)
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in product_recommendations(t).collect()}
    third = 0.333333
    assert got == {("C1", 1): ("C", round(1 / 3 + 1 / 2, 6)), ("C1", 2): ("D", third), ("C2", 1): ("D", third),
                   ("C3", 1): ("B", round(2 / 3, 6)), ("C3", 2): ("C", third)}


def test_history_opens_a_version_for_every_change(spark):
    details = [dict(city="Pune"), dict(city=" PUNE"), dict(city="Agra"), dict(city="Agra"), dict(city="Pune"),
               dict(city="Pune", credit_terms_days=None)]
    rows = landed(spark, customers=[dict(customer_id="C1", **d) for d in details]
                  + [dict(customer_id="C1", city="Lost", ingested_at=BASE + timedelta(minutes=2), source_file="a")], partitions=3)
    got = [(r.version, r.city, r.credit_terms_days, r.valid_from, r.valid_to) for r in customer_history(rows.customers).orderBy("version").collect()]
    times = [BASE + timedelta(minutes=m) for m in (0, 2, 4, 5)]
    assert got == [(1, "Pune", 0, times[0], times[1]), (2, "Agra", 0, times[1], times[2]), (3, "Pune", 0, times[2], times[3]),
                   (4, "Pune", None, times[3], None)]


def test_return_drivers_without_or_with_only_returns(spark):
    one = dict(customers=[dict(customer_id="C1")], employees=[dict(employee_id="E1")], products=[dict(product_id="P1")])
    for status, rate in (("Delivered", 0), ("Returned", 100)):
        rows = return_drivers(clean(spark, **one, order_headers=[dict(order_id="O1", order_status=status)])).collect()
        assert {r.dimension for r in rows} == {"customer_type", "state", "region", "payment_method", "processing_days"}
        assert {(r.return_rate_pct, r.z_score) for r in rows} == {(rate, None)}
    assert return_drivers(clean(spark)).count() == 0


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_invoices_list_every_line_of_live_orders(spark, data_root, sample):
    t = clean_tables(spark, f"{data_root}/{sample}")
    names = {r.product_id: r.product_name for r in t.products.collect()}
    buyers = {r.customer_id: (r.customer_name, r.city) for r in t.customers.collect()}
    lines = {}
    for r in sorted(t.order_items.collect(), key=lambda r: r.order_item_id):
        lines.setdefault(r.order_id, []).append((r.order_item_id, names.get(r.product_id), r.quantity, r.unit_price, r.discount_pct, r.line_total))
    want = {}
    for o in t.orders.collect():
        if o.order_status not in (None, "Cancelled") and o.order_id in lines:
            priced = [line[5] for line in lines[o.order_id] if line[5] is not None]
            total = sum(priced, Decimal(0)) if priced else None
            want[o.order_id] = (o.order_date, *buyers.get(o.customer_id, (None, None)), o.payment_method, lines[o.order_id],
                                total, None if total is None else f"{total:,.2f}")
    got = {r[0]: (*r[1:5], [tuple(line) for line in r.lines], r.total, r.total_text) for r in invoice_documents(t).collect()}
    assert got == want


def test_invoice_totals_as_printed(spark):
    prices = [1234567.8, 0.5, 999.0, -1234.5]
    t = clean(spark, order_headers=[dict(order_id=f"O{i}") for i in range(4)],
              order_lines=[dict(order_item_id=f"L{i}", order_id=f"O{i}", unit_price=p) for i, p in enumerate(prices)])
    got = [r.total_text for r in invoice_documents(t).orderBy("order_id").collect()]
    assert got == ["1,234,567.80", "0.50", "999.00", "-1,234.50"]
