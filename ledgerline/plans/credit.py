"""What customers owe on credit terms, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import order_sales
from ledgerline.plans.common import on_clean_tables
from ledgerline.schemas import TOTAL_MONEY

CREDIT_PAYMENT = "Credit Terms"


def credit_exposure(t: CleanTables) -> DataFrame:
    """The most that each customer buying on credit terms has owed at one time, and
    the first day of it.

    A live credit order is owed in full from its date until its terms run out, and
    counts as paid on that last day.  Every order therefore adds its value on one day
    and takes it off on another; a running sum over a customer's days gives what is
    owed.  Orders are summed per customer and day before customers are joined and
    changes of one day are netted before the running sum, so the largest account has
    no more rows than the calendar has days.  An order without any priced line is owed
    at 0; a day counts only while an order is open.
    """
    placed = (order_sales(t).where(F.col("payment_method") == CREDIT_PAYMENT)
              .groupBy("customer_id", "order_date")
              .agg(F.sum(F.coalesce("revenue", F.lit(0))).alias("amount"), F.count("*").alias("orders")))
    terms = t.customers.where("credit_terms_days > 0").select(
        "customer_id", "customer_name", "credit_terms_days")

    def change(day, amount, orders, placed) -> Column:
        return F.struct(day.alias("day"), amount.alias("amount"), orders.alias("orders"), placed.alias("placed"))

    amount, orders = F.col("amount"), F.col("orders")
    both = F.array(change(F.col("order_date"), amount, orders, orders),
                   change(F.date_add("order_date", F.col("credit_terms_days")), -amount, -orders, orders * 0))
    changes = (placed.join(terms, "customer_id")
               .select("customer_id", "customer_name", "credit_terms_days", F.explode(both).alias("change"))
               .groupBy("customer_id", "customer_name", "credit_terms_days", "change.day")
               .agg(F.sum("change.amount").alias("amount"), F.sum("change.orders").alias("orders"),
                    F.sum("change.placed").alias("placed")))
    so_far = (Window.partitionBy("customer_id", "customer_name", "credit_terms_days").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    owed = changes.select("customer_id", "customer_name", "credit_terms_days", "day", "placed",
                          F.sum("amount").over(so_far).alias("owed"),
                          F.sum("orders").over(so_far).alias("open_orders"))
    # Of equal amounts the earliest day wins: the larger number of days before the epoch.
    peak = F.max(F.when(F.col("open_orders") > 0, F.struct("owed", (-F.unix_date("day")).alias("days_before"))))
    return (owed.groupBy("customer_id", "customer_name", "credit_terms_days")
            .agg(F.sum("placed").alias("credit_orders"), peak.alias("peak"))
            .select("customer_id", "customer_name", "credit_terms_days", "credit_orders",
                    F.col("peak.owed").cast(TOTAL_MONEY).alias("peak_exposure"),
                    F.date_from_unix_date(-F.col("peak.days_before")).alias("peak_date")))


credit_exposure_job = on_clean_tables(credit_exposure)
