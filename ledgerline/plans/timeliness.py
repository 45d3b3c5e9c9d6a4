"""How late data lands, and how much it restates closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money, order_month, parse_iso_date
from ledgerline.operators.cleaning import clean_order_lines, clean_orders
from ledgerline.operators.sales import is_live
from ledgerline.plans.common import on_landed_tables
from ledgerline.sources.landed import LandedTables

LATE_AFTER_DAYS = 7


def late_revenue_restatement(landed: LandedTables) -> DataFrame:
    """Per order month m: revenue known at close (rows landed before the
    first day of month m + 2) against final revenue.

    Keep-first cleaning picks the earliest landed row, so the clean table as
    of any cutoff holds exactly the clean rows whose kept row landed before
    it; one pass with the landing times of the kept rows answers every
    month's as-of question without re-cleaning per month.
    """
    orders = clean_orders(landed.order_headers, keep_landing=True).where(is_live())
    lines = clean_order_lines(landed.order_lines, keep_landing=True)
    j = lines.select("order_id", "line_total", F.col("landed_at").alias("line_landed")).join(
        orders.select("order_id", "order_date", F.col("landed_at").alias("order_landed")),
        "order_id")
    cutoff = F.add_months(F.trunc("order_date", "month"), 2).cast("timestamp_ntz")
    known = (F.col("line_landed") < cutoff) & (F.col("order_landed") < cutoff)
    g = j.groupBy(order_month("order_date").alias("order_month")).agg(
        F.sum(F.when(known, F.col("line_total"))).alias("at_close"),
        F.sum("line_total").alias("final"))
    at_close = money(F.coalesce("at_close", F.lit(0)))
    final = money(F.coalesce("final", F.lit(0)))
    return (g.select("order_month", at_close.alias("revenue_at_close"),
                     final.alias("revenue_final"),
                     (final - at_close).cast("decimal(38,2)").alias("late_revenue"))
             .orderBy("order_month"))


def landing_lag_profile(landed: LandedTables) -> DataFrame:
    """Per table and order month: landed rows, rows landing more than a week
    after the order date, and the largest lag in days."""
    headers = landed.order_headers.select(
        parse_iso_date("order_date").alias("order_date"), "ingested_at")
    order_dates = clean_orders(landed.order_headers).select("order_id", "order_date")
    lines = landed.order_lines.select("order_id", "ingested_at").join(order_dates, "order_id")

    def profile(name: str, df: DataFrame) -> DataFrame:
        lag = F.datediff(F.to_date("ingested_at"), "order_date")
        return (df.groupBy(order_month("order_date").alias("order_month"))
                .agg(F.count("*").alias("landed_rows"),
                     F.count_if(lag > LATE_AFTER_DAYS).alias("late_rows"),
                     F.max(lag).cast("int").alias("max_lag_days"))
                .select(F.lit(name).alias("table_name"), "order_month", "landed_rows",
                        "late_rows", "max_lag_days"))
    return (profile("order_headers", headers).unionByName(profile("order_lines", lines))
            .orderBy("table_name", "order_month"))


late_revenue_restatement_job = on_landed_tables(late_revenue_restatement)
landing_lag_profile_job = on_landed_tables(landing_lag_profile)
