from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import (clean_customers, clean_order_lines, clean_orders,
                                           cleaning_audit)
from builders import landed

T0 = datetime(2024, 5, 1)


def test_keep_first_uses_landing_order_across_partitions(spark):
    rows = [dict(customer_id="C15", credit_terms_days=None, customer_type="Wholesale",
                 ingested_at=T0 + timedelta(days=3), source_file="b.csv"),
            dict(customer_id="C15", credit_terms_days=15.0, customer_type="Wholesale",
                 ingested_at=T0, source_file="a.csv"),
            dict(customer_id="C15", credit_terms_days=15.0, customer_type="Wholesale",
                 ingested_at=T0, source_file="a.csv")]
    out = clean_customers(landed(spark, customers=rows, partitions=3).customers).collect()
    assert len(out) == 1 and out[0].credit_terms_days == 15


def test_wholesale_median_is_exact_and_truncated(spark):
    rows = [dict(customer_id="W1", customer_type="Wholesale", credit_terms_days=30.0),
            dict(customer_id="W2", customer_type="Wholesale", credit_terms_days=45.0),
            dict(customer_id="W3", customer_type="Wholesale", credit_terms_days=None),
            dict(customer_id="R1", customer_type="Retail", credit_terms_days=None),
            dict(customer_id="X1", customer_type="wholesale", credit_terms_days=None)]
    out = {r.customer_id: r.credit_terms_days
           for r in clean_customers(landed(spark, customers=rows).customers).collect()}
    assert out == {"W1": 30, "W2": 45, "W3": 37, "R1": 0, "X1": 0}


def test_all_null_wholesale_terms_become_zero(spark):
    rows = [dict(customer_id="W1", customer_type="Wholesale", credit_terms_days=None)]
    out = clean_customers(landed(spark, customers=rows).customers).collect()
    assert out[0].credit_terms_days == 0


def test_city_is_tidied_and_other_text_passes_through(spark):
    rows = [dict(customer_id="C1", city="\tnavi-MUMBAI ", customer_type=" Retail")]
    r = clean_customers(landed(spark, customers=rows).customers).collect()[0]
    assert r.city == "Navi-Mumbai" and r.customer_type == " Retail"
    assert r.signup_date == date(2023, 1, 1)


def test_ship_date_repair_and_processing_days(spark):
    rows = [dict(order_id="A", order_date="2024-03-10", ship_date="2024-03-09"),
            dict(order_id="B", order_date="2024-03-10", ship_date="2024-03-10"),
            dict(order_id="C", order_date="2024-03-10", ship_date="2024-03-11"),
            dict(order_id="D", order_date="2024-03-10", ship_date=None),
            dict(order_id="E", order_total=-12.5, employee_id=None)]
    out = {r.order_id: r for r in clean_orders(landed(spark, order_headers=rows).order_headers)
           .collect()}
    assert [out[k].processing_days for k in "ABCD"] == [2, 2, 1, None]
    assert out["D"].ship_date is None
    assert out["E"].order_total == Decimal("12.50") and out["E"].employee_id == "UNKNOWN"


def test_quantity_repair_recomputes_every_line_total(spark):
    rows = [dict(order_item_id="L1", quantity=-3, unit_price=2.0, discount_pct=0.0,
                 line_total=99.0),
            dict(order_item_id="L2", quantity=0, unit_price=2.0),
            dict(order_item_id="L3", quantity=1, unit_price=None)]
    out = {r.order_item_id: r for r in clean_order_lines(landed(spark, order_lines=rows)
                                                         .order_lines).collect()}
    assert out["L1"].quantity == 3 and out["L1"].line_total == Decimal("6.00")
    assert out["L2"].quantity == 0 and out["L2"].line_total == Decimal("0.00")
    assert out["L3"].line_total is None


def test_cleaning_twice_changes_nothing(spark, data_root):
    from ledgerline.sources.landed import LandedTables
    lt = LandedTables.read(spark, f"{data_root}/sf0.001")
    once = clean_orders(lt.order_headers)
    relanded = (once.select(*[F.col(c).cast("string").alias(c) if c in ("order_date", "ship_date")
                              else F.col(c) for c in ["order_id", "customer_id", "employee_id",
                                                      "order_date", "ship_date", "order_status",
                                                      "payment_method"]],
                            F.col("order_total").cast("double").alias("order_total"),
                            F.lit("x").alias("source_file"), F.lit(1).alias("line_no"),
                            F.lit(T0).cast("timestamp_ntz").alias("ingested_at")))
    twice = clean_orders(relanded)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_audit_counts_every_rule(spark):
    lt = landed(spark,
                customers=[dict(customer_id="C1"), dict(customer_id="C1"),
                           dict(customer_id="C2", credit_terms_days=None)],
                order_headers=[dict(order_id="O1", order_total=-5.0, employee_id=None,
                                    ship_date="2024-03-01")],
                order_lines=[dict(order_item_id="L1", quantity=-2), dict(order_item_id="L1")])
    got = {(r.table_name, r.rule): r.rows_affected for r in cleaning_audit(lt).collect()}
    assert got == {("customers", "duplicate_rows"): 1, ("customers", "missing_credit_terms"): 1,
                   ("orders", "negative_total"): 1, ("orders", "missing_employee"): 1,
                   ("orders", "bad_ship_date"): 1, ("order_items", "duplicate_rows"): 1,
                   ("order_items", "negative_quantity"): 1}
