"""Customer analytics: lifetime summaries, RFM scores, cohort retention,
unusual order values, payment habits and the state/city rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money, ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import global_positions
from ledgerline.operators.sales import customer_sales, live_orders, order_sales
from ledgerline.plans.common import on_clean_tables
from ledgerline.session import work_dir


def customer_lifetime_summary(t: CleanTables) -> DataFrame:
    """Per customer id with live sales of known products: first and last
    order, orders, revenue, profit and average order value.  Ids sharing a
    name stay apart."""
    g = customer_sales(t, products=True)
    return g.select("customer_id", "customer_name", "customer_type", "first_order_date",
                    "last_order_date", "orders", money("revenue").alias("revenue"),
                    money("profit").alias("profit"),
                    ratio("revenue", "orders", 2).alias("avg_order_value")).orderBy("customer_id")


def _quintile(position: str, n) -> F.Column:
    """1 + floor(5 (p - 1) / n): the score of 1-based position p of n."""
    return (F.lit(1) + F.floor((F.col(position) - 1) * 5 / n)).cast("int")


def customer_rfm_scores(t: CleanTables) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) for every buying customer id.

    Positions come from a distributed sort (``global_positions``), not a
    single-task window, so the job scales with the number of customers."""
    per_order = order_sales(t)
    latest = per_order.agg(F.max("order_date")).scalar()
    buyers = (per_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.max("order_date").alias("last"), F.count("*").alias("frequency"),
                   F.sum("revenue").alias("rev"))
              .select("customer_id", F.datediff(latest, "last").cast("int").alias("recency_days"),
                      "frequency", "rev"))
    # Materialise the per-customer rows once; the three rankings read them.
    work_dir(buyers.sparkSession)
    buyers = buyers.checkpoint(eager=True)
    n = buyers.agg(F.count("*")).scalar()
    cid = F.col("customer_id").asc()
    r = global_positions(buyers, [F.col("recency_days").desc(), cid], "_pr")
    f = global_positions(buyers.select("customer_id", "frequency"),
                         [F.col("frequency").asc(), cid], "_pf")
    m = global_positions(buyers.select("customer_id", "rev"),
                         [F.col("rev").asc_nulls_first(), cid], "_pm")
    j = r.join(f.select("customer_id", "_pf"), "customer_id").join(
        m.select("customer_id", "_pm"), "customer_id")
    return j.select("customer_id", "recency_days", "frequency",
                    money("rev").alias("monetary"), _quintile("_pr", n).alias("r_score"),
                    _quintile("_pf", n).alias("f_score"),
                    _quintile("_pm", n).alias("m_score")).orderBy("customer_id")


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def monthly_cohort_retention(t: CleanTables) -> DataFrame:
    """For each cohort (month of first live order), how many members buy in
    each later month and what share of the cohort that is."""
    active = (order_sales(t).where(F.col("customer_id").isNotNull())
              .select("customer_id", _month_index(F.col("order_date")).alias("m"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    j = active.join(first, "customer_id")
    counts = j.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    r = counts.join(sizes, "cohort")
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"),
                                   (F.col("cohort") % 12 + 1).cast("int"))
    return (r.select(cohort_month.alias("cohort_month"),
                     F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                     "active_customers",
                     ratio("active_customers", "cohort_size", 1, 100, 10).alias("retention_pct"))
             .orderBy("cohort_month", "months_since"))


def order_value_outliers(t: CleanTables, min_orders: int = 5, sigmas: int = 3) -> DataFrame:
    """Live orders whose value exceeds the customer's mean by more than three
    population standard deviations (customers with at least five orders).

    The test is exact: with S1 = sum, S2 = sum of squares and n orders,
    value > mean + k sd  <=>  n v - S1 > 0  and  (n v - S1)^2 > k^2 (n S2 - S1^2).

    Orders and statistics are checkpointed, so both sides of their join are
    plain exchanges and Spark can split an account with very many orders.
    """
    work_dir(t.orders.sparkSession)
    orders = (order_sales(t).where(F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", F.col("revenue").alias("v"))
              .where(F.col("v").isNotNull()).checkpoint())
    stats = (orders.groupBy("customer_id")
             .agg(F.count("*").alias("n"), F.sum("v").alias("s1"),
                  F.sum(F.col("v") * F.col("v")).alias("s2"))
             .where(F.col("n") >= min_orders).checkpoint())
    j = orders.join(stats, "customer_id")
    dev = F.col("n") * F.col("v") - F.col("s1")
    spread = F.col("n") * F.col("s2") - F.col("s1") * F.col("s1")
    flagged = j.where((dev > 0) & (spread > 0) & (dev * dev > F.lit(sigmas * sigmas) * spread))
    sd = F.sqrt(spread.cast("double")) / F.col("n").cast("double")
    z = (dev.cast("double") / F.col("n").cast("double")) / sd
    return (flagged.select("order_id", "customer_id", money("v").alias("order_value"),
                           ratio("s1", "n", 2).alias("customer_mean"),
                           F.round(z, 2).cast("decimal(10,2)").alias("z_score"))
                   .orderBy("customer_id", "order_id"))


def payment_method_by_type(t: CleanTables) -> DataFrame:
    """Live orders per payment method within each customer type, with the
    share inside the type."""
    per_customer = (live_orders(t.orders).groupBy("customer_id", "payment_method")
                    .agg(F.count("*").alias("orders")))
    g = (per_customer.join(t.customers, "customer_id")
         .groupBy("customer_type", "payment_method").agg(F.sum("orders").alias("orders")))
    within = F.sum("orders").over(Window.partitionBy("customer_type"))
    return (g.select("customer_type", "payment_method", "orders",
                     ratio("orders", within, 1, 100, 10).alias("share_pct"))
             .orderBy(F.col("customer_type").asc_nulls_last(), F.col("orders").desc(),
                      F.col("payment_method").asc_nulls_last()))


def state_city_rollup(t: CleanTables) -> DataFrame:
    """Live revenue and distinct orders by (state, city), per state and in
    total, in one rollup over one row per customer."""
    g = customer_sales(t).rollup("state", "city").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("rev"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return (g.select(level.alias("level"), "state", "city", "orders",
                     money("rev").alias("revenue"), "gid")
             .orderBy(F.col("gid").desc(), F.col("state").asc_nulls_last(),
                      F.col("city").asc_nulls_last()).drop("gid"))


customer_lifetime_summary_job = on_clean_tables(customer_lifetime_summary)
customer_rfm_scores_job = on_clean_tables(customer_rfm_scores)
monthly_cohort_retention_job = on_clean_tables(monthly_cohort_retention)
order_value_outliers_job = on_clean_tables(order_value_outliers)
payment_method_by_type_job = on_clean_tables(payment_method_by_type)
state_city_rollup_job = on_clean_tables(state_city_rollup)
