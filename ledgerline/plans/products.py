"""Product, category, discount and rep analytics, and products bought
together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, order_month, ratio
from ledgerline.functions.pricing import line_profit
from ledgerline.operators.baskets import baskets, frequent_sets, pair_counts
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_lines, order_sales
from ledgerline.plans.business import growth_pct
from ledgerline.plans.common import on_clean_tables


def returns_by_product(t: CleanTables) -> DataFrame:
    """Per product id: live lines, lines and revenue in returned orders, and
    the return rate."""
    returned = F.col("order_status") == "Returned"
    g = live_lines(t, products=True).groupBy("product_id", "product_name", "category").agg(
        F.count("*").alias("lines"), F.count_if(returned).alias("returned_lines"),
        F.sum(F.when(returned, F.col("line_total"))).alias("rrev"))
    g = g.withColumn("return_rate_pct", ratio("returned_lines", "lines", 1, 100, 10))
    return (g.orderBy(F.col("return_rate_pct").desc_nulls_last(), "product_id")
             .select("product_id", "product_name", "category", "lines", "returned_lines",
                     money(F.coalesce("rrev", F.lit(0))).alias("returned_revenue"),
                     "return_rate_pct"))


# Discount bands by fraction: none (0), up to 5%, up to 10%, over 10%, unknown (NULL).
def discount_band(d="discount_pct") -> F.Column:
    c = F.col(d)
    return (F.when(c.isNull(), "unknown").when(c == 0, "none").when(c <= 0.05, "up to 5%")
            .when(c <= 0.10, "up to 10%").otherwise("over 10%"))


def discount_band_profit(t: CleanTables) -> DataFrame:
    """Live lines, revenue, profit and margin per discount band."""
    g = live_lines(t, products=True).groupBy(discount_band().alias("band")).agg(
        F.count("*").alias("lines"), F.sum("line_total").alias("rev"),
        F.sum(line_profit()).alias("prof"))
    return (g.select("band", "lines", money("rev").alias("revenue"),
                     money("prof").alias("profit"),
                     ratio("prof", "rev", 1, 100, 10).alias("margin_pct")).orderBy("band"))


def category_monthly_growth(t: CleanTables) -> DataFrame:
    """Monthly live revenue per category with growth on the category's
    previous month present."""
    g = live_lines(t, products=True).groupBy(
        "category", order_month("order_date").alias("order_month")).agg(
        F.sum("line_total").alias("rev"))
    return (g.select("category", "order_month", money("rev").alias("revenue"),
                     growth_pct("rev", "order_month", ["category"]).alias("mom_growth_pct"))
             .orderBy(F.col("category").asc_nulls_last(), "order_month"))


def rep_monthly_performance(t: CleanTables) -> DataFrame:
    """Live orders, revenue and profit per rep id and month, 'UNKNOWN' and
    unmatched rep ids kept as their own groups."""
    g = order_sales(t, products=True).groupBy(
        "employee_id", order_month("order_date").alias("order_month")).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("rev"),
        F.sum("profit").alias("prof"))
    return (g.select("employee_id", "order_month", "orders", money("rev").alias("revenue"),
                     money("prof").alias("profit"))
             .orderBy(F.col("employee_id").asc_nulls_last(), "order_month"))


def product_pairs(t: CleanTables, min_support: float = 0.005) -> DataFrame:
    """Ordered product pairs bought together in at least ``min_support`` of
    live orders with lines, with support and confidence.  Only pairs
    that occur among frequent products are counted."""
    pairs, singles, n = pair_counts(baskets(t), min_support)
    both = (pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                         "together")
            .unionByName(pairs.select(F.col("item_b").alias("product_a"),
                                      F.col("item_a").alias("product_b"), "together")))
    j = both.join(singles.select(F.col("item").alias("product_a"),
                                 F.col("orders").alias("orders_a")), "product_a")
    return (j.select("product_a", "product_b", "together", "orders_a",
                     ratio("together", n, 2, 100, 10).alias("support_pct"),
                     ratio("together", "orders_a", 2, 100, 10).alias("confidence_pct"))
             .orderBy("product_a", "product_b"))


def frequent_product_sets(t: CleanTables, min_support: float = 0.01) -> DataFrame:
    """Every product set (any size) in at least ``min_support`` of live orders."""
    sets, n = frequent_sets(baskets(t), min_support)
    return (sets.select("items", F.size("items").cast("int").alias("set_size"),
                        F.col("freq").alias("orders"),
                        ratio("freq", n, 2, 100, 10).alias("support_pct"))
                .orderBy("set_size", "items"))


returns_by_product_job = on_clean_tables(returns_by_product)
discount_band_profit_job = on_clean_tables(discount_band_profit)
category_monthly_growth_job = on_clean_tables(category_monthly_growth)
rep_monthly_performance_job = on_clean_tables(rep_monthly_performance)
product_pairs_job = on_clean_tables(product_pairs)
frequent_product_sets_job = on_clean_tables(frequent_product_sets)
