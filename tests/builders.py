"""Small landed tables built by the tests (all values made up for the tests)."""

from datetime import datetime, timedelta

from ledgerline.operators.cleaning import CleanTables
from ledgerline.schemas import LANDED
from ledgerline.sources.landed import LandedTables

BASE = datetime(2024, 1, 1, 9, 0, 0)

DEFAULTS = {
    "customers": dict(customer_name="Acme Traders", customer_type="Retail", city="Pune",
                      state="West State", signup_date="2023-01-01", credit_terms_days=0.0),
    "employees": dict(employee_name="Rep One", region="North", hire_date="2022-01-01"),
    "products": dict(product_name="Gloss Pouch - A4", category="Pouch", size="A4",
                     thickness="125 micron", unit_cost=6.0, retail_price=10.0,
                     wholesale_price=8.0),
    "order_headers": dict(customer_id="C1", employee_id="E1", order_date="2024-03-01",
                          ship_date="2024-03-03", order_status="Delivered",
                          payment_method="UPI", order_total=0.0),
    "order_lines": dict(order_id="O1", product_id="P1", quantity=1, unit_price=10.0,
                        discount_pct=0.0, line_total=10.0),
}
LANDING = {"customers", "order_headers", "order_lines"}


def rows_for(table, rows):
    out = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS[table])
        if table in LANDING:
            full.update(source_file=f"landing/{table}/f{i:04d}.csv", line_no=2,
                        ingested_at=BASE + timedelta(minutes=i))
        full.update(r)
        out.append(tuple(full.get(f.name) for f in LANDED[table].fields))
    return out


def landed(spark, customers=(), employees=(), products=(), order_headers=(), order_lines=(),
           partitions=1):
    given = dict(customers=customers, employees=employees, products=products,
                 order_headers=order_headers, order_lines=order_lines)
    frames = {t: spark.createDataFrame(rows_for(t, list(r)), LANDED[t]).repartition(partitions)
              for t, r in given.items()}
    return LandedTables(**frames)


def clean(spark, **kw):
    return CleanTables.from_landed(landed(spark, **kw))


def default_dims():
    return dict(customers=[dict(customer_id="C1")], employees=[dict(employee_id="E1")],
                products=[dict(product_id="P1")])
