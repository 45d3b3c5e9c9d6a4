"""Declared schemas for landed and clean tables.

Landed tables carry text dates and floating-point money as exported, plus
their landing metadata (file, line in file, landing time).  Clean tables use
dates and exact decimals.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(12, 2)
PRICE = DecimalType(10, 2)
FRACTION = DecimalType(5, 3)
TOTAL_MONEY = DecimalType(38, 2)

LANDING_COLUMNS = ("source_file", "line_no", "ingested_at")
# Landing order: the earliest landed row of a key wins.
LANDING_ORDER = ("ingested_at", "source_file", "line_no")


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


_LANDING = (("source_file", StringType()), ("line_no", IntegerType()),
            ("ingested_at", TimestampNTZType()))

LANDED_CUSTOMERS = _fields(
    ("customer_id", StringType()), ("customer_name", StringType()),
    ("customer_type", StringType()), ("city", StringType()), ("state", StringType()),
    ("signup_date", StringType()), ("credit_terms_days", DoubleType()), *_LANDING)

LANDED_EMPLOYEES = _fields(
    ("employee_id", StringType()), ("employee_name", StringType()),
    ("region", StringType()), ("hire_date", StringType()))

LANDED_PRODUCTS = _fields(
    ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("size", StringType()), ("thickness", StringType()),
    ("unit_cost", DoubleType()), ("retail_price", DoubleType()),
    ("wholesale_price", DoubleType()))

LANDED_ORDER_HEADERS = _fields(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("employee_id", StringType()), ("order_date", StringType()),
    ("ship_date", StringType()), ("order_status", StringType()),
    ("payment_method", StringType()), ("order_total", DoubleType()), *_LANDING)

LANDED_ORDER_LINES = _fields(
    ("order_item_id", StringType()), ("order_id", StringType()),
    ("product_id", StringType()), ("quantity", IntegerType()),
    ("unit_price", DoubleType()), ("discount_pct", DoubleType()),
    ("line_total", DoubleType()), *_LANDING)

LANDED = {
    "customers": LANDED_CUSTOMERS,
    "employees": LANDED_EMPLOYEES,
    "products": LANDED_PRODUCTS,
    "order_headers": LANDED_ORDER_HEADERS,
    "order_lines": LANDED_ORDER_LINES,
}

CLEAN_CUSTOMERS = _fields(
    ("customer_id", StringType()), ("customer_name", StringType()),
    ("customer_type", StringType()), ("city", StringType()), ("state", StringType()),
    ("signup_date", DateType()), ("credit_terms_days", IntegerType()))

CLEAN_EMPLOYEES = _fields(
    ("employee_id", StringType()), ("employee_name", StringType()),
    ("region", StringType()), ("hire_date", DateType()))

CLEAN_PRODUCTS = _fields(
    ("product_id", StringType()), ("product_name", StringType()),
    ("category", StringType()), ("size", StringType()), ("thickness", StringType()),
    ("unit_cost", PRICE), ("retail_price", PRICE), ("wholesale_price", PRICE))

CLEAN_ORDERS = _fields(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("employee_id", StringType()), ("order_date", DateType()),
    ("ship_date", DateType()), ("order_status", StringType()),
    ("payment_method", StringType()), ("order_total", MONEY),
    ("processing_days", IntegerType()))

CLEAN_ORDER_ITEMS = _fields(
    ("order_item_id", StringType()), ("order_id", StringType()),
    ("product_id", StringType()), ("quantity", IntegerType()),
    ("unit_price", PRICE), ("discount_pct", FRACTION), ("line_total", MONEY))

CLEAN = {
    "customers": CLEAN_CUSTOMERS,
    "employees": CLEAN_EMPLOYEES,
    "products": CLEAN_PRODUCTS,
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
}

# Allowed values of the two enumerated columns; comparison is exact text.
CUSTOMER_TYPES = ("Wholesale", "Retail")
ORDER_STATUSES = ("Delivered", "Cancelled", "Returned")
