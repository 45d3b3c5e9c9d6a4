"""Invoices: one nested document per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import format_amount
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_orders
from ledgerline.plans.common import on_clean_tables
from ledgerline.schemas import TOTAL_MONEY


def invoice_documents(t: CleanTables) -> DataFrame:
    """One invoice per live order with lines: its customer, its lines in order of
    their ids, its total and the total as printed.

    Every line is listed, also two of one product or one of an unknown product (whose
    name is NULL).  Lines without a total are skipped in the sum; an order with none
    has no total.  The customer's name and city are NULL when the customer is unknown.
    """
    items = t.order_items.join(t.products.select("product_id", "product_name"), "product_id", "left")
    line = F.struct("order_item_id", "product_name", "quantity", "unit_price", "discount_pct", "line_total")
    per_order = items.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"),
                                              F.sum("line_total").cast(TOTAL_MONEY).alias("total"))
    buyers = t.customers.select("customer_id", "customer_name", "city")
    return (live_orders(t.orders).join(per_order, "order_id").join(buyers, "customer_id", "left")
            .select("order_id", "order_date", "customer_name", "city", "payment_method", "lines", "total",
                    format_amount("total").alias("total_text")))


invoice_documents_job = on_clean_tables(invoice_documents)
