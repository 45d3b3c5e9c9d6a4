"""Semantics that the sample tables do not exercise, on hand-built rows
(all values made up for the tests)."""

from decimal import Decimal

from ledgerline.operators.sales import report_fact, sales_fact
from ledgerline.plans import business, dashboard, eda, quality, reports
from builders import clean, default_dims


def _orders(*specs):
    return [dict(order_id=o, **kw) for o, kw in specs]


def test_returns_count_as_revenue_and_rates_use_all_orders(spark):
    t = clean(spark, **default_dims(),
              order_headers=_orders(("O1", {}), ("O2", {}), ("O3", dict(order_status="Returned")),
                                    ("O4", dict(order_status="Cancelled"))),
              order_lines=[dict(order_item_id=f"L{i}", order_id=f"O{i}") for i in range(1, 5)])
    assert business.overall_kpis(t).collect()[0].total_revenue == Decimal("30.00")
    assert dashboard.fulfilment_rates(t).collect()[0].return_rate_pct == Decimal("25.0")


def test_null_status_and_orphan_lines_stay_in_sales_fact_only(spark):
    t = clean(spark, **default_dims(),
              order_headers=_orders(("O1", dict(order_status=None))),
              order_lines=[dict(order_item_id="L1", order_id="O1"),
                           dict(order_item_id="L2", order_id="NOPE")])
    assert {r.order_item_id for r in sales_fact(t).collect()} == {"L1", "L2"}
    assert business.overall_kpis(t).collect()[0].total_orders == 0


def test_unknown_rep_kept_by_left_joins_dropped_by_inner(spark):
    t = clean(spark, **default_dims(),
              order_headers=_orders(("O1", dict(employee_id=None))),
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    assert sales_fact(t).count() == 1 and report_fact(t).count() == 0
    assert business.overall_kpis(t).collect()[0].total_orders == 1
    assert business.sales_by_employee(t).count() == 0
    assert eda.eda_revenue_by_region(t).count() == 0


def test_profit_rounded_per_line_versus_after_summing(spark):
    # price 10.01, cost 10.00, one unit: 0.01 per line; two lines at 0.005 need a discount.
    t = clean(spark, **dict(default_dims(), products=[dict(product_id="P1", unit_cost=10.0)]),
              order_headers=_orders(("O1", {})),
              order_lines=[dict(order_item_id=f"L{i}", order_id="O1", quantity=1,
                                unit_price=10.01, discount_pct=0.5) for i in (1, 2)])
    assert business.overall_kpis(t).collect()[0].total_profit == Decimal("0.01")
    assert eda.eda_summary(t).collect()[0].total_profit == Decimal("0.02")


def test_groups_by_labels_not_ids(spark):
    dims = default_dims()
    dims["customers"] = [dict(customer_id="C1", customer_name="Same"),
                         dict(customer_id="C2", customer_name="Same")]
    t = clean(spark, **dims,
              order_headers=_orders(("O1", dict(customer_id="C1")),
                                    ("O2", dict(customer_id="C2"))),
              order_lines=[dict(order_item_id="L1", order_id="O1"),
                           dict(order_item_id="L2", order_id="O2")])
    top = business.top_customers(t).collect()
    assert len(top) == 1 and top[0].total_orders == 2
    seg = business.repeat_buyer_segments(t).collect()
    assert [(r.segment, r.customer_count) for r in seg] == [("One-Time Buyer", 2)]


def test_growth_skips_missing_months_and_zero_previous(spark):
    specs = [("O1", "2024-01-05", 100.0), ("O3", "2024-03-05", 150.0),
             ("O4", "2024-04-05", 0.0), ("O5", "2024-05-05", 50.0)]
    t = clean(spark, **default_dims(),
              order_headers=_orders(*[(o, dict(order_date=d, ship_date=d)) for o, d, _ in specs]),
              order_lines=[dict(order_item_id=f"L{o}", order_id=o, unit_price=v)
                           for o, _, v in specs])
    got = [r.mom_growth_pct for r in business.mom_growth(t).collect()]
    assert got == [None, Decimal("50.0"), Decimal("-100.0"), None]


def test_order_without_lines_counts_in_headers_not_in_kpis(spark):
    t = clean(spark, **default_dims(), order_headers=_orders(("O1", {}), ("O2", {})),
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    assert business.overall_kpis(t).collect()[0].total_orders == 1
    assert eda.eda_summary(t).collect()[0].total_orders == 2
    assert business.processing_time_by_type(t).collect()[0].avg_processing_days == Decimal("2.00")


def test_cancelled_order_rebuilds_to_zero(spark):
    t = clean(spark, **default_dims(),
              order_headers=_orders(("O1", dict(order_status="Cancelled"))),
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    r = quality.recompute_order_totals(t).collect()[0]
    assert r.order_total == Decimal("0.00") and r.line_count == 1


def test_top_k_ties_break_on_labels(spark):
    prods = [dict(product_id=f"P{i:02d}", product_name=f"Item {i:02d}") for i in range(11)]
    t = clean(spark, customers=[dict(customer_id="C1")], employees=[dict(employee_id="E1")],
              products=prods, order_headers=_orders(("O1", {})),
              order_lines=[dict(order_item_id=f"L{i}", order_id="O1", product_id=f"P{i:02d}")
                           for i in range(11)])
    names = [r.product_name for r in business.top_products(t).collect()]
    assert names == [f"Item {i:02d}" for i in range(10)]


def test_empty_tables_give_one_kpi_row(spark):
    t = clean(spark)
    r = business.overall_kpis(t).collect()
    assert len(r) == 1 and r[0].total_orders == 0 and r[0].total_revenue is None


def test_retail_slice_shrinks_orders_too(spark):
    dims = default_dims()
    dims["customers"] = [dict(customer_id="C1", customer_type="Retail"),
                         dict(customer_id="C2", customer_type="Wholesale")]
    t = clean(spark, **dims,
              order_headers=_orders(("O1", dict(customer_id="C1")),
                                    ("O2", dict(customer_id="C2"))),
              order_lines=[dict(order_item_id="L1", order_id="O1"),
                           dict(order_item_id="L2", order_id="O2")])
    got = {(r.year, r.customer_type): r.orders for r in dashboard.sliced_kpis(t).collect()}
    assert got[(2024, "Retail")] == 1 and got[(None, None)] == 2


def test_totals_rows_sum_rounded_rows(spark):
    t = clean(spark, **default_dims(), order_headers=_orders(("O1", {})),
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    rows = reports.report_monthly_total(t).collect()
    assert rows[-1].month == "TOTAL" and rows[-1].revenue == Decimal("10.00")
    reps = reports.report_employees_total(t).collect()
    assert reps[-1].employee == "TOTAL" and reps[-1].region is None


def test_orders_without_product_ids_still_count_as_baskets(spark):
    from ledgerline.plans import products
    dims = default_dims()
    dims["products"] = [dict(product_id="P1"), dict(product_id="P2")]
    t = clean(spark, **dims,
              order_headers=[dict(order_id=o) for o in ("O1", "O2", "O3", "O4")],
              order_lines=[dict(order_item_id="A1", order_id="O1", product_id="P1"),
                           dict(order_item_id="A2", order_id="O1", product_id="P2"),
                           dict(order_item_id="B1", order_id="O2", product_id="P1"),
                           dict(order_item_id="C1", order_id="O3", product_id="P2"),
                           dict(order_item_id="D1", order_id="O4", product_id=None)])
    pairs = {(r.product_a, r.product_b): r for r in products.product_pairs(t, 0.25).collect()}
    assert pairs[("P1", "P2")].support_pct == Decimal("25.00")
    assert pairs[("P1", "P2")].confidence_pct == Decimal("50.00")
    sets = {tuple(r["items"]): r.support_pct
            for r in products.frequent_product_sets(t, 0.25).collect()}
    assert sets == {("P1",): Decimal("50.00"), ("P2",): Decimal("50.00"),
                    ("P1", "P2"): Decimal("25.00")}
