"""Customers who have gone quiet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import order_sales
from ledgerline.plans.common import on_clean_tables


def overdue_customers(t: CleanTables, min_order_days: int = 4, times_usual: int = 3) -> DataFrame:
    """Customers whose last order is longer ago than ``times_usual`` times their own usual
    gap between orders, largest revenue first, for the sales team to call.

    Several orders on one day are one order day; the usual gap is the median of the days
    between neighbouring order days, and a customer needs ``min_order_days`` of them.
    Today is the latest day on which any customer ordered.  Only live orders with lines
    count; a customer that is not in the customer table has no name.

    Orders are summed per customer and day first, so the largest account has no more rows
    than the calendar has days.
    """
    days = (order_sales(t).where("customer_id is not null").groupBy("customer_id", "order_date")
            .agg(F.sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.date_diff("order_date", F.lag("order_date").over(in_order))
    habits = (days.withColumn("gap", gap).groupBy("customer_id")
              .agg(F.max("order_date").alias("last_order_date"), F.count("*").alias("order_days"),
                   F.median("gap").alias("usual_gap"), F.sum("revenue").alias("revenue")))
    today = days.agg(F.max("order_date")).scalar()
    quiet = (habits.where(F.col("order_days") >= min_order_days)
             .withColumn("days_quiet", F.date_diff(today, "last_order_date"))
             .where(F.col("days_quiet") > times_usual * F.col("usual_gap")))
    return (quiet.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("customer_id", "customer_name", "last_order_date", "order_days",
                    F.col("usual_gap").cast("decimal(10,1)").alias("usual_gap_days"), "days_quiet",
                    money("revenue").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "customer_id"))


overdue_customers_job = on_clean_tables(overdue_customers)
