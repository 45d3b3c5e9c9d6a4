"""Exploratory aggregates over the analysis (sales) fact.

Unlike the business queries these use the left-joined fact: lines of
unknown orders, customers, products or reps stay in the totals, NULL
statuses count as not cancelled, and profit is summed from the per-line
rounded values.  Grouped results leave out NULL group keys.  Each query
joins only the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_profit_rounded, money, order_month, ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import ranked_order, share_of_total, top_k
from ledgerline.operators.sales import fact_lines, not_cancelled
from ledgerline.plans.common import on_clean_tables


def eda_summary(t: CleanTables) -> DataFrame:
    """Revenue, rounded-line profit, not-cancelled order headers, average
    order value (over order ids present in the fact) and margin."""
    fact = fact_lines(t, products=True).withColumn("profit", line_profit_rounded())
    header_orders = (t.orders.where(not_cancelled())
                     .agg(F.count_distinct("order_id")).scalar())
    totals = fact.agg(
        F.sum("line_total").alias("rev"), F.sum("profit").alias("prof"),
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("line_total"))).alias("order_rev"),
        F.count_distinct("order_id").alias("fact_orders"))
    return totals.select(
        money("rev").alias("total_revenue"), money("prof").alias("total_profit"),
        header_orders.cast("bigint").alias("total_orders"),
        ratio(F.coalesce("order_rev", F.lit(0)), "fact_orders", 2).alias("avg_order_value"),
        ratio("prof", "rev", 1, 100, 10).alias("margin_pct"))


def _revenue_by(t: CleanTables, dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Fact revenue per known ``label`` of a dimension.  Lines are summed per
    ``key`` first, so a very frequent key joins the dimension as one row."""
    per_key = fact_lines(t).groupBy(key).agg(F.sum("line_total").alias("rev"))
    return (per_key.join(dimension.where(F.col(label).isNotNull()).select(key, label), key)
            .groupBy(label).agg(F.sum("rev").alias("rev")))


def eda_revenue_by_type(t: CleanTables) -> DataFrame:
    """Fact revenue per known customer type, largest first."""
    g = _revenue_by(t, t.customers, "customer_id", "customer_type")
    return (g.orderBy(*ranked_order("rev", ["customer_type"]))
             .select("customer_type", money("rev").alias("revenue")))


def eda_top_products(t: CleanTables, k: int = 10) -> DataFrame:
    """The k product names (any category or thickness) with most fact revenue."""
    g = _revenue_by(t, t.products, "product_id", "product_name")
    return (top_k(g, "rev", ["product_name"], k)
            .select("product_name", money("rev").alias("revenue")))


def eda_monthly_trend(t: CleanTables) -> DataFrame:
    """Fact revenue per order month; lines without an order are left out."""
    dated = fact_lines(t).where(F.col("order_date").isNotNull())
    g = (dated.groupBy(order_month("order_date").alias("order_month"))
         .agg(F.sum("line_total").alias("rev")))
    return g.orderBy("order_month").select("order_month", money("rev").alias("revenue"))


def eda_revenue_by_region(t: CleanTables) -> DataFrame:
    """Fact revenue per rep region; sales without a known rep are left out."""
    g = _revenue_by(t, t.employees, "employee_id", "region")
    return (g.orderBy(*ranked_order("rev", ["region"]))
             .select("region", money("rev").alias("revenue")))


def eda_status_distribution(t: CleanTables) -> DataFrame:
    """Order count and share per non-NULL status of the clean orders."""
    g = (t.orders.where(F.col("order_status").isNotNull())
         .groupBy("order_status").agg(F.count("*").alias("order_count")))
    return (g.select("order_status", "order_count", share_of_total("order_count").alias("pct"))
             .orderBy(F.col("order_count").desc(), "order_status"))


def eda_category_margin(t: CleanTables) -> DataFrame:
    """Fact revenue, rounded-line profit and margin per category, lowest first."""
    fact = (fact_lines(t, products=True).where(F.col("category").isNotNull())
            .withColumn("profit", line_profit_rounded()))
    g = fact.groupBy("category").agg(F.sum("line_total").alias("rev"),
                                     F.sum("profit").alias("prof"))
    g = g.withColumn("margin_pct", ratio("prof", "rev", 1, 100, 10))
    return (g.orderBy(F.col("margin_pct").asc_nulls_last(), "category")
             .select("category", money("rev").alias("revenue"), money("prof").alias("profit"),
                     "margin_pct"))


eda_summary_job = on_clean_tables(eda_summary)
eda_revenue_by_type_job = on_clean_tables(eda_revenue_by_type)
eda_top_products_job = on_clean_tables(eda_top_products)
eda_monthly_trend_job = on_clean_tables(eda_monthly_trend)
eda_revenue_by_region_job = on_clean_tables(eda_revenue_by_region)
eda_status_distribution_job = on_clean_tables(eda_status_distribution)
eda_category_margin_job = on_clean_tables(eda_category_margin)
