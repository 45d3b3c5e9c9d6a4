"""The workbook's datasets: monthly, product, customer and rep sheets, the
KPI cards, and the sheets with closing TOTAL rows.

Margins come in two forms: ``margin_pct`` (100 x unrounded profit /
unrounded revenue, 1 place) and ``margin`` (rounded profit / rounded
revenue as a fraction, 3 places), as the sheets display them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_profit_rounded, money, ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import ranked_order, top_k
from ledgerline.operators.sales import live_orders, order_sales
from ledgerline.plans.business import (CUSTOMER_LABELS, customer_group_totals,
                                       monthly_totals, product_totals)
from ledgerline.plans.common import on_clean_tables

TOTAL = "TOTAL"


def report_monthly(t: CleanTables) -> DataFrame:
    """Orders, revenue, profit and margin fraction per month (known products)."""
    m = monthly_totals(t, products=True)
    return (m.select(F.col("order_month").alias("month"), "orders",
                     money("rev").alias("revenue"), money("prof").alias("profit"))
             .withColumn("margin", ratio("profit", "revenue", 3, 1, 10))
             .orderBy("month"))


def report_products(t: CleanTables) -> DataFrame:
    """Every (product, category) with units, revenue, profit and both margins."""
    g = product_totals(t)
    return (g.orderBy(*ranked_order("rev", ["product_name", "category"]))
             .select(F.col("product_name").alias("product"), "category", "units_sold",
                     money("rev").alias("revenue"), money("prof").alias("profit"),
                     ratio("prof", "rev", 1, 100, 10).alias("margin_pct"),
                     ratio(money("prof"), money("rev"), 3, 1, 10).alias("margin")))


def report_customers(t: CleanTables, k: int = 20) -> DataFrame:
    """The k customer label groups with the most live revenue."""
    return (top_k(customer_group_totals(t), "rev", CUSTOMER_LABELS, k)
            .select(F.col("customer_name").alias("customer"),
                    F.col("customer_type").alias("type"), "city", "orders",
                    money("rev").alias("revenue")))


def report_employees(t: CleanTables) -> DataFrame:
    """Live orders, revenue and profit per (rep name, region), known reps and
    products only."""
    g = order_sales(t, products=True, employees=True).groupBy("employee_name", "region").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("rev"),
        F.sum("profit").alias("prof"))
    return (g.orderBy(*ranked_order("rev", ["employee_name", "region"]))
             .select(F.col("employee_name").alias("employee"), "region", "orders",
                     money("rev").alias("revenue"), money("prof").alias("profit")))


def report_kpi_cards(t: CleanTables) -> DataFrame:
    """Headline cards over the report fact, plus the return rate over all
    clean orders."""
    returned = t.orders.agg(
        ratio(F.count_if(F.col("order_status") == "Returned"), F.count("*"), 3, 1, 10)).scalar()
    # The report fact summed per order, so customers and reps are looked up once per order.
    lines = (t.order_items.join(t.products.select("product_id", "unit_cost"), "product_id").groupBy("order_id")
             .agg(F.sum("line_total").alias("rev"), F.sum(line_profit_rounded()).alias("prof")))
    r = (live_orders(t.orders).join(lines, "order_id").join(t.customers, "customer_id", "left_semi")
         .join(t.employees, "employee_id", "left_semi")
         .agg(F.sum("rev").alias("rev"), F.sum("prof").alias("prof"), F.count("*").alias("orders")))
    return r.select(
        money("rev").alias("total_revenue"), money("prof").alias("total_profit"),
        ratio("prof", "rev", 3, 1, 10).alias("margin"),
        F.col("orders").alias("total_orders"),
        ratio("rev", "orders", 2).alias("avg_order_value"),
        returned.alias("return_rate"))


def report_monthly_total(t: CleanTables) -> DataFrame:
    """The monthly sheet plus a TOTAL row summing the rounded monthly rows.

    A rollup over the monthly result adds the grand total in the same
    aggregation; the margin is recomputed from the summed values."""
    m = report_monthly(t)
    r = m.rollup("month").agg(F.sum("orders").cast("bigint").alias("orders"),
                              F.sum("revenue").alias("revenue"),
                              F.sum("profit").alias("profit"),
                              F.grouping("month").alias("is_total"))
    return (r.select(F.when(F.col("is_total") == 1, F.lit(TOTAL)).otherwise(F.col("month"))
                     .alias("month"), "orders",
                     money("revenue").alias("revenue"), money("profit").alias("profit"),
                     ratio("profit", "revenue", 3, 1, 10).alias("margin"), "is_total")
             .orderBy("is_total", "month").drop("is_total"))


def report_employees_total(t: CleanTables) -> DataFrame:
    """The rep sheet plus one TOTAL row (NULL region) and no subtotals."""
    e = report_employees(t)
    g = e.groupingSets([["employee", "region"], []], "employee", "region").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"), F.grouping_id().alias("gid"))
    is_total = F.col("gid") > 0
    return (g.select(F.when(is_total, F.lit(TOTAL)).otherwise(F.col("employee")).alias("employee"),
                     F.when(is_total, F.lit(None)).otherwise(F.col("region")).alias("region"),
                     "orders", money("revenue").alias("revenue"),
                     money("profit").alias("profit"), is_total.alias("is_total"))
             .orderBy(F.col("is_total"), F.col("revenue").desc(),
                      F.col("employee").asc_nulls_last(), F.col("region").asc_nulls_last())
             .drop("is_total"))


report_monthly_job = on_clean_tables(report_monthly)
report_products_job = on_clean_tables(report_products)
report_customers_job = on_clean_tables(report_customers)
report_employees_job = on_clean_tables(report_employees)
report_kpi_cards_job = on_clean_tables(report_kpi_cards)
report_monthly_total_job = on_clean_tables(report_monthly_total)
report_employees_total_job = on_clean_tables(report_employees_total)
