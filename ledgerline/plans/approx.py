"""Approximate answers for cheap dashboard refreshes: distinct buyers per
month (HyperLogLog++), order-value quantiles (Greenwald-Khanna summaries
behind ``percentile_approx``) and heavy products (sums by product)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, order_month
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_lines, order_sales
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans.common import on_clean_tables

# Relative standard deviation of the distinct-count sketch (1 %, so the
# estimate is well within 5 % of the exact count).
BUYERS_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 20000.
QUANTILE_ACCURACY = 20_000


def approx_buyers_by_month(t: CleanTables) -> DataFrame:
    """Estimated distinct buying customers and exact revenue per month."""
    g = order_sales(t).groupBy(order_month("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", BUYERS_RSD).cast("double").alias("buyers_estimate"),
        F.sum("revenue").alias("rev"))
    return g.select("order_month", "buyers_estimate", money("rev").alias("revenue")) \
            .orderBy("order_month")


def approx_order_value_quantiles(t: CleanTables) -> DataFrame:
    """Estimated median, 90th and 99th percentile of live order value per
    customer type, with the exact number of orders."""
    per_order = order_sales(t, customers=True).where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = per_order.groupBy("customer_type").agg(F.count("*").alias("orders"), q.alias("q"))
    return (g.select("customer_type", "orders", F.col("q")[0].alias("p50"),
                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
             .orderBy(F.col("customer_type").asc_nulls_last()))


# Products at or above this share of units are reported: every product above 1 %, none
# below 0.5 %.
HEAVY_SHARE = 0.0075


def approx_heavy_products(t: CleanTables) -> DataFrame:
    """Products holding a large share of live units, with estimated units.  Lines
    without a product count towards the total."""
    lines = live_lines(t)
    total = lines.agg(F.sum("quantity").cast("double")).scalar()
    est = heavy_hitters(lines, "product_id", "quantity")
    return (est.where(F.col("product_id").isNotNull()).where(F.col("estimate") >= total * HEAVY_SHARE)
               .select("product_id", F.col("estimate").alias("units_estimate"),
                       (F.col("estimate") * 100 / total).alias("share_pct_estimate"))
               .orderBy(F.col("units_estimate").desc(), "product_id"))


approx_buyers_by_month_job = on_clean_tables(approx_buyers_by_month)
approx_order_value_quantiles_job = on_clean_tables(approx_order_value_quantiles)
approx_heavy_products_job = on_clean_tables(approx_heavy_products)
