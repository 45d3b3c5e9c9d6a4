"""The twelve business questions over live sales.

Money is summed exactly and rounded half away from zero at the end; ratios
use the unrounded sums.  Ranked results break ties on their group labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money, order_month, ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import ranked_order, share_of_total, top_k
from ledgerline.operators.sales import customer_sales, live_lines, live_orders, order_sales
from ledgerline.functions.pricing import line_profit
from ledgerline.plans.common import on_clean_tables


def overall_kpis(t: CleanTables) -> DataFrame:
    """One row: live orders with lines of known products, their revenue,
    average order value and profit.  Empty input gives 0 orders and NULLs."""
    per_order = order_sales(t, products=True)
    totals = per_order.agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
                           F.sum("profit").alias("profit"))
    return totals.select(
        F.col("orders").alias("total_orders"),
        money("revenue").alias("total_revenue"),
        ratio("revenue", "orders", 2).alias("avg_order_value"),
        money("profit").alias("total_profit"),
    )


def revenue_by_customer_type(t: CleanTables) -> DataFrame:
    """Live orders, revenue and average line value per customer type."""
    g = customer_sales(t).groupBy("customer_type").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("rev"),
        F.sum("priced_lines").alias("priced_lines"))
    return (g.orderBy(*ranked_order("rev", ["customer_type"]))
             .select("customer_type", "orders", money("rev").alias("revenue"),
                     ratio("rev", "priced_lines", 2).alias("avg_line_value")))


def monthly_totals(t: CleanTables, products: bool = False) -> DataFrame:
    """Unrounded live revenue (and profit with ``products``) and orders per
    ``order_month``; only months with lines."""
    per_order = order_sales(t, products=products).withColumn(
        "order_month", order_month("order_date"))
    measures = [F.sum("revenue").alias("rev"), F.count("*").alias("orders")]
    if products:
        measures.append(F.sum("profit").alias("prof"))
    return per_order.groupBy("order_month").agg(*measures)


def monthly_revenue(t: CleanTables) -> DataFrame:
    """Revenue and live order count per calendar month, months with sales only."""
    return (monthly_totals(t).orderBy("order_month")
            .select("order_month", money("rev").alias("revenue"), "orders"))


def product_totals(t: CleanTables) -> DataFrame:
    """Units, unrounded revenue and profit per (product_name, category)."""
    lines = live_lines(t, products=True)
    return lines.groupBy("product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_total").alias("rev"), F.sum(line_profit()).alias("prof"))


def top_products(t: CleanTables, k: int = 10) -> DataFrame:
    """The k (product_name, category) groups with the most live revenue."""
    return (top_k(product_totals(t), "rev", ["product_name", "category"], k)
            .select("product_name", "category", "units_sold",
                    money("rev").alias("revenue"), money("prof").alias("profit")))


def sales_by_employee(t: CleanTables) -> DataFrame:
    """Live orders and revenue per (employee_name, region); unknown reps drop out."""
    g = order_sales(t, employees=True).groupBy("employee_name", "region").agg(
        F.count("*").alias("orders_handled"), F.sum("revenue").alias("rev"))
    return (g.orderBy(*ranked_order("rev", ["employee_name", "region"]))
             .select("employee_name", "region", "orders_handled",
                     money("rev").alias("revenue_generated")))


def customer_group_totals(t: CleanTables) -> DataFrame:
    """Orders and unrounded revenue per label group (name, type, clean city);
    different ids with equal labels merge."""
    return customer_sales(t).groupBy("customer_name", "customer_type", "city").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("rev"))


CUSTOMER_LABELS = ["customer_name", "customer_type", "city"]


def top_customers(t: CleanTables, k: int = 10) -> DataFrame:
    """The k customer label groups with the highest live lifetime revenue."""
    return (top_k(customer_group_totals(t), "rev", CUSTOMER_LABELS, k)
            .select(*CUSTOMER_LABELS, F.col("orders").alias("total_orders"),
                    money("rev").alias("lifetime_value")))


def category_totals(t: CleanTables) -> DataFrame:
    lines = live_lines(t, products=True)
    return lines.groupBy("category").agg(F.sum("line_total").alias("rev"),
                                         F.sum(line_profit()).alias("prof"))


def category_margin(t: CleanTables) -> DataFrame:
    """Live revenue, profit and margin % per category, best margin first."""
    g = category_totals(t).withColumn("margin_pct", ratio("prof", "rev", 1, 100, 10))
    return (g.orderBy(F.col("margin_pct").desc_nulls_last(), F.col("category").asc_nulls_last())
             .select("category", money("rev").alias("revenue"), money("prof").alias("profit"),
                     "margin_pct"))


def order_status_breakdown(t: CleanTables) -> DataFrame:
    """Count and share of all clean orders per status as stored (NULL a group)."""
    g = t.orders.groupBy("order_status").agg(F.count("*").alias("order_count"))
    return (g.select("order_status", "order_count",
                     share_of_total("order_count").alias("pct_of_total"))
             .orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last()))


def city_totals(t: CleanTables) -> DataFrame:
    return customer_sales(t).groupBy("city", "state").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("rev"))


def top_cities(t: CleanTables, k: int = 10) -> DataFrame:
    """The k (clean city, state) groups with the most live revenue."""
    return (top_k(city_totals(t), "rev", ["city", "state"], k)
            .select("city", "state", "orders", money("rev").alias("revenue")))


def processing_time_by_type(t: CleanTables) -> DataFrame:
    """Mean processing days of live orders per customer type (no lines needed)."""
    per_customer = live_orders(t.orders).groupBy("customer_id").agg(
        F.sum("processing_days").alias("days"), F.count("processing_days").alias("n"))
    g = (per_customer.join(t.customers, "customer_id").groupBy("customer_type")
         .agg(F.sum("days").alias("days"), F.sum("n").alias("n")))
    return g.select("customer_type", ratio("days", "n", 2, 1, 10).alias("avg_processing_days"))


def growth_pct(value: str, order_col: str, partition: list[str] | None = None):
    """100 x (value - previous) / previous, previous being the value of the
    latest earlier row present (within ``partition``); NULL for the first
    row or a zero previous."""
    w = Window.partitionBy(*(partition or [])).orderBy(order_col)
    prev = F.lag(value).over(w)
    return ratio(F.col(value) - prev, prev, 1, 100, 10)


def mom_growth(t: CleanTables) -> DataFrame:
    """Monthly live revenue with the % change from the previous month present.

    The window runs over the monthly aggregate, one row per month."""
    m = monthly_totals(t)
    return (m.select("order_month", money("rev").alias("revenue"),
                     growth_pct("rev", "order_month").alias("mom_growth_pct"))
             .orderBy("order_month"))


def repeat_buyer_segments(t: CleanTables) -> DataFrame:
    """One-time versus repeat buyers (by customer id, NULL id one buyer):
    buyer counts and mean spend per buyer."""
    buyers = order_sales(t).groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("rev"))
    seg = buyers.withColumn(
        "segment", F.when(F.col("orders") == 1, "One-Time Buyer").otherwise("Repeat Buyer"))
    g = seg.groupBy("segment").agg(F.count("*").alias("customer_count"),
                                   F.sum("rev").alias("rev"), F.count("rev").alias("n"))
    return g.select("segment", "customer_count",
                    ratio("rev", "n", 2).alias("avg_spend_per_customer")).orderBy("segment")


overall_kpis_job = on_clean_tables(overall_kpis)
revenue_by_customer_type_job = on_clean_tables(revenue_by_customer_type)
monthly_revenue_job = on_clean_tables(monthly_revenue)
top_products_job = on_clean_tables(top_products)
sales_by_employee_job = on_clean_tables(sales_by_employee)
top_customers_job = on_clean_tables(top_customers)
category_margin_job = on_clean_tables(category_margin)
order_status_breakdown_job = on_clean_tables(order_status_breakdown)
top_cities_job = on_clean_tables(top_cities)
processing_time_by_type_job = on_clean_tables(processing_time_by_type)
mom_growth_job = on_clean_tables(mom_growth)
repeat_buyer_segments_job = on_clean_tables(repeat_buyer_segments)
