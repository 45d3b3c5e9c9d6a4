"""Dashboard measures: slices by year and customer type, shares, rates,
leaderboards and headline leaders.

The year/type slices are computed in one aggregation with grouping sets
over one row per customer and month, instead of one query per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import compact_inr, money, month_label, order_month, ratio, whole_units
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.ranking import ranked_order, share_of_total, top_k
from ledgerline.operators.sales import (customer_sales, fact_lines, is_live, live_orders, order_sales,
                                        slice_sales)
from ledgerline.plans.business import (category_totals, city_totals, customer_group_totals,
                                       monthly_revenue, product_totals, growth_pct, CUSTOMER_LABELS)
from ledgerline.plans.common import on_clean_tables
from ledgerline.session import work_dir

# Customer types that get their own dashboard slice.
SLICE_TYPES = ("Wholesale", "Retail")


def _slice_orders(t: CleanTables) -> DataFrame:
    """Live orders with known-product lines summed per customer and month: year,
    month, the customer's type (NULL when the customer is unknown), orders,
    revenue, profit."""
    per_customer = order_sales(t, products=True).groupBy(
        "customer_id", F.year("order_date").alias("year"),
        order_month("order_date").alias("order_month")).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"))
    return per_customer.join(t.customers.select("customer_id", "customer_type"),
                             "customer_id", "left")


def _slice_grid(t: CleanTables) -> DataFrame:
    """Every slice: each year of live orders and NULL (all years), each with
    'Wholesale', 'Retail' and NULL (all types), by exploding the type list."""
    years = (live_orders(t.orders).select(F.year("order_date").cast("int").alias("year"))
             .distinct().unionByName(t.orders.sparkSession.range(1).select(
                 F.lit(None).cast("int").alias("year"))))
    types = F.array(*[F.lit(v) for v in SLICE_TYPES], F.lit(None).cast("string"))
    return years.select("year", F.explode(types).alias("customer_type"))


def _sliced(df: DataFrame, extra: list[str], measures) -> DataFrame:
    """Aggregate per (year or all) x (type or all) [x extra] using grouping sets."""
    sets = [["year", "customer_type", *extra], ["year", *extra],
            ["customer_type", *extra], [*extra]]
    g = df.groupingSets(sets, "year", "customer_type", *extra).agg(
        *measures, F.grouping("year").alias("all_years"),
        F.grouping("customer_type").alias("all_types"))
    g = g.where((F.col("all_types") == 1) | F.col("customer_type").isin(*SLICE_TYPES))
    return g.select(
        F.when(F.col("all_years") == 0, F.col("year")).cast("int").alias("year"),
        F.when(F.col("all_types") == 0, F.col("customer_type")).alias("customer_type"),
        *[c for c in g.columns if c not in ("year", "customer_type", "all_years", "all_types")])


def sliced_kpis(t: CleanTables) -> DataFrame:
    """Revenue, profit, orders, margin and average order value for every
    slice of order year x customer type, including empty slices."""
    agg = _sliced(_slice_orders(t), [], [F.sum("revenue").alias("rev"),
                                         F.sum("profit").alias("prof"),
                                         F.sum("orders").alias("orders")])
    grid = _slice_grid(t)
    cond = (grid.year.eqNullSafe(agg.year)) & (grid.customer_type.eqNullSafe(agg.customer_type))
    j = grid.join(agg, cond, "left").select(grid.year, grid.customer_type, "rev", "prof", "orders")
    return (j.select("year", "customer_type", money("rev").alias("revenue"),
                     money("prof").alias("profit"),
                     F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                     ratio("prof", "rev", 1, 100, 10).alias("margin_pct"),
                     ratio("rev", "orders", 2).alias("avg_order_value"))
             .orderBy(F.col("year").asc_nulls_last(), F.col("customer_type").asc_nulls_last()))


def slice_kpis(t: CleanTables, year: int | None = None, customer_type: str | None = None
               ) -> DataFrame:
    """Headline KPIs of one slice: revenue, profit, orders, margin and
    average order value.  A type slice joins customers; the all-type slice
    does not, so sales of unknown customers count there."""
    per_order = order_sales(t, products=True, customers=customer_type is not None)
    g = slice_sales(per_order, year, customer_type).agg(
        F.sum("revenue").alias("rev"), F.sum("profit").alias("prof"),
        F.count("*").alias("orders"))
    return g.select(money("rev").alias("revenue"), money("prof").alias("profit"), "orders",
                    ratio("prof", "rev", 1, 100, 10).alias("margin_pct"),
                    ratio("rev", "orders", 2).alias("avg_order_value"))


def sliced_monthly_trend(t: CleanTables) -> DataFrame:
    """Monthly revenue and profit in whole units for every year x type slice."""
    agg = _sliced(_slice_orders(t), ["order_month"],
                  [F.sum("revenue").alias("rev"), F.sum("profit").alias("prof")])
    # A year slice only holds months of that year.
    agg = agg.where(F.col("year").isNull()
                    | (F.substring("order_month", 1, 4).cast("int") == F.col("year")))
    return (agg.select("year", "customer_type", "order_month",
                       whole_units("rev").alias("revenue"), whole_units("prof").alias("profit"))
               .orderBy(F.col("year").asc_nulls_last(), F.col("customer_type").asc_nulls_last(),
                        "order_month"))


def yoy_growth(t: CleanTables) -> DataFrame:
    """Live revenue per year with the % change from the previous year present."""
    y = (order_sales(t).groupBy(F.year("order_date").cast("int").alias("year"))
         .agg(F.sum("revenue").alias("rev")))
    return (y.select("year", money("rev").alias("revenue"),
                     growth_pct("rev", "year").alias("yoy_growth_pct")).orderBy("year"))


def _type_revenue_and_customers(t: CleanTables) -> DataFrame:
    """Per customer type of the customer table (NULL a group): live revenue
    (0 when none) and the number of customers, buyers or not."""
    counts = t.customers.groupBy("customer_type").agg(F.count("*").alias("customers"))
    rev = customer_sales(t).groupBy("customer_type").agg(
        F.sum("revenue").alias("rev"))
    j = counts.join(rev, counts.customer_type.eqNullSafe(rev.customer_type), "left")
    return j.select(counts.customer_type, F.coalesce("rev", F.lit(0)).alias("rev"), "customers")


def customer_type_share(t: CleanTables) -> DataFrame:
    """Per customer type: revenue and its share, customers and their share."""
    j = _type_revenue_and_customers(t)
    return (j.select("customer_type", money("rev").alias("revenue"),
                     share_of_total("rev").alias("revenue_pct"), "customers",
                     share_of_total("customers").alias("customer_pct"))
             .orderBy(F.col("revenue").desc(), F.col("customer_type").asc_nulls_last()))


def revenue_per_customer(t: CleanTables) -> DataFrame:
    """Live revenue per customer type divided by all customers of the type."""
    j = _type_revenue_and_customers(t)
    return (j.select("customer_type", money("rev").alias("revenue"), "customers",
                     ratio("rev", "customers", 2).alias("revenue_per_customer"))
             .orderBy(F.col("revenue").desc(), F.col("customer_type").asc_nulls_last()))


def fulfilment_rates(t: CleanTables) -> DataFrame:
    """Returned orders and delivery, return and cancellation rates over all
    clean orders (any status)."""
    s = F.col("order_status")
    g = t.orders.agg(F.count("*").alias("total_orders"),
                     F.count_if(s == "Returned").alias("returned_orders"),
                     F.count_if(s == "Delivered").alias("delivered"),
                     F.count_if(s == "Cancelled").alias("cancelled"))
    return g.select("total_orders", "returned_orders",
                    ratio("delivered", "total_orders", 1, 100, 10).alias("delivery_rate_pct"),
                    ratio("returned_orders", "total_orders", 1, 100, 10).alias("return_rate_pct"),
                    ratio("cancelled", "total_orders", 1, 100, 10).alias("cancellation_rate_pct"))


def category_matrix(t: CleanTables) -> DataFrame:
    """Per category: revenue, profit, margin and share of revenue."""
    # Sorted last: the share of the total deals rows out anew.
    g = category_totals(t).withColumn("revenue_share_pct", share_of_total("rev"))
    return (g.orderBy(*ranked_order("rev", ["category"]))
             .select("category", money("rev").alias("revenue"), money("prof").alias("profit"),
                     ratio("prof", "rev", 1, 100, 10).alias("margin_pct"), "revenue_share_pct"))


def customer_leaderboard(t: CleanTables, k: int = 15) -> DataFrame:
    """Numbered top-k customer label groups by live revenue."""
    top = top_k(customer_group_totals(t), "rev", CUSTOMER_LABELS, k)
    w = Window.orderBy(*ranked_order("rev", CUSTOMER_LABELS))
    return (top.select(F.row_number().over(w).alias("position"),
                       F.col("customer_name").alias("customer"),
                       F.col("customer_type").alias("type"), "city",
                       money("rev").alias("revenue"))
               .orderBy("position"))


def state_revenue_by_type(t: CleanTables) -> DataFrame:
    """Live revenue per customer state split into wholesale and retail."""
    ct = F.col("customer_type")
    g = customer_sales(t).groupBy("state").agg(
        F.sum(F.when(ct == "Wholesale", F.col("revenue"))).alias("w"),
        F.sum(F.when(ct == "Retail", F.col("revenue"))).alias("r"),
        F.sum("revenue").alias("total"))
    return (g.orderBy(*ranked_order("total", ["state"]))
             .select("state", money(F.coalesce("w", F.lit(0))).alias("wholesale_revenue"),
                     money(F.coalesce("r", F.lit(0))).alias("retail_revenue"),
                     money("total").alias("total_revenue")))


def rep_averages(t: CleanTables) -> DataFrame:
    """Overall live orders and revenue divided by the number of reps."""
    reps = t.employees.agg(F.count("*")).scalar()
    totals = order_sales(t, products=True).agg(F.count("*").alias("orders"),
                                              F.sum("revenue").alias("rev"))
    return totals.select(reps.alias("reps"),
                         ratio("orders", reps, 1, 1, 20).alias("avg_orders_per_rep"),
                         ratio("rev", reps, 2).alias("avg_revenue_per_rep"))


def processing_vs_target(t: CleanTables, target: int = 3) -> DataFrame:
    """Mean processing days of live orders against a target number of days."""
    g = live_orders(t.orders).agg(F.sum("processing_days").alias("days"),
                                  F.count("processing_days").alias("n"))
    on_target = F.when(F.col("n") > 0, F.col("days") <= F.col("n") * F.lit(target))
    return g.select(ratio("days", "n", 2, 1, 10).alias("avg_processing_days"),
                    F.lit(target).cast("int").alias("target_days"),
                    on_target.alias("on_target"))


def payment_method_mix(t: CleanTables) -> DataFrame:
    """Live orders and their share per payment method."""
    g = live_orders(t.orders).groupBy("payment_method").agg(F.count("*").alias("orders"))
    return (g.select("payment_method", "orders", share_of_total("orders").alias("share_pct"))
             .orderBy(F.col("orders").desc(), F.col("payment_method").asc_nulls_last()))


def seasonal_peaks(t: CleanTables) -> DataFrame:
    """Live revenue by month of year across years, ranked (ties share a rank)."""
    g = (order_sales(t).groupBy(F.month("order_date").cast("int").alias("month_of_year"))
         .agg(F.sum("revenue").alias("rev")))
    w = Window.orderBy(F.col("rev").desc_nulls_last())
    return (g.select("month_of_year", money("rev").alias("revenue"),
                     F.rank().over(w).cast("int").alias("revenue_rank"))
             .orderBy("revenue_rank", "month_of_year"))


def top_city_share(t: CleanTables, k: int = 5) -> DataFrame:
    """Share of all live revenue held by the k leading (city, state) groups."""
    cities = city_totals(t)
    top = top_k(cities, "rev", ["city", "state"], k).agg(F.sum("rev").alias("top"))
    total = cities.agg(F.sum("rev")).scalar()
    return top.select(money("top").alias("top_revenue"), money(total).alias("total_revenue"),
                      ratio("top", total, 1, 100, 10).alias("share_pct"))


def headline_leaders(t: CleanTables) -> DataFrame:
    """Leading city, product and region by revenue and best category by margin.

    Lines are read and joined to their orders once, and summed by customer, rep and
    product in one pass; the four leaders follow from those sums.  The region counts
    all sales that are not cancelled, the others live orders only."""
    work_dir(t.order_items.sparkSession)
    lines, live, revenue = fact_lines(t), F.coalesce(is_live(), F.lit(False)), F.col("line_total")
    kept_part = 1 - F.col("discount_pct")
    priced = live & F.col("unit_price").isNotNull()
    keys = ["customer_id", "employee_id", "product_id"]
    sums = (lines.groupingSets([[F.col(key)] for key in keys], *keys)
            .agg(F.grouping_id().alias("by"), F.count_if(live).alias("lines"), F.sum(revenue).alias("sales"),
                 F.sum(F.when(live, revenue)).alias("revenue"),
                 F.sum(F.when(live, F.col("unit_price") * F.col("quantity") * kept_part)).alias("price"),
                 F.sum(F.when(priced, F.col("quantity") * kept_part)).alias("units")).checkpoint())

    def per(key: str, dimension: DataFrame) -> DataFrame:
        by = (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - keys.index(key)))  # a bit for every key summed over
        return sums.where(F.col("by") == by).drop(*[k for k in keys if k != key]).join(dimension, key)

    def leader(df: DataFrame, dimension: str, name: str, value: str, labels: list[str], shown) -> DataFrame:
        return top_k(df, value, labels, 1).select(F.lit(dimension).alias("dimension"), F.col(name).alias("leader"),
                                                  shown.cast("decimal(38,2)").alias("value"))

    total = F.sum("revenue").alias("rev")
    sold = per("product_id", t.products.select("product_id", "product_name", "category", "unit_cost")).where("lines > 0")
    cities = per("customer_id", t.customers.select("customer_id", "city", "state")).where("lines > 0").groupBy("city", "state").agg(total)
    products = sold.groupBy("product_name", "category").agg(total)
    regions = per("employee_id", t.employees.where("region is not null").select("employee_id", "region")).groupBy("region").agg(F.sum("sales").alias("rev"))
    profit = F.sum(F.col("price") - F.col("unit_cost") * F.col("units"))
    categories = sold.groupBy("category").agg(total, profit.alias("prof")).withColumn("margin_pct", ratio("prof", "rev", 1, 100, 10))
    return (leader(cities, "city", "city", "rev", ["city", "state"], money("rev"))
            .unionByName(leader(products, "product", "product_name", "rev", ["product_name", "category"], money("rev")))
            .unionByName(leader(regions, "region", "region", "rev", ["region"], money("rev")))
            .unionByName(leader(categories, "category", "category", "margin_pct", ["category"], F.col("margin_pct"))))


def product_pct_of_leader(t: CleanTables, k: int = 8) -> DataFrame:
    """Top-k products with revenue as a whole-number % of the leader's."""
    top = top_k(product_totals(t), "rev", ["product_name", "category"], k)
    leader = F.max("rev").over(Window.partitionBy())
    return (top.select("product_name", "category", money("rev").alias("revenue"),
                       ratio("rev", leader, 0, 100, 10).cast("int").alias("pct_of_leader"),
                       "rev")
               .orderBy(*ranked_order("rev", ["product_name", "category"])).drop("rev"))


def compact_revenue_labels(t: CleanTables) -> DataFrame:
    """Monthly revenue with the short month label and compact rupee text."""
    m = monthly_revenue(t)
    return m.select("order_month", month_label("order_month").alias("month_label"),
                    "revenue", compact_inr("revenue").alias("revenue_label"))


sliced_kpis_job = on_clean_tables(sliced_kpis)
sliced_monthly_trend_job = on_clean_tables(sliced_monthly_trend)
yoy_growth_job = on_clean_tables(yoy_growth)
customer_type_share_job = on_clean_tables(customer_type_share)
revenue_per_customer_job = on_clean_tables(revenue_per_customer)
fulfilment_rates_job = on_clean_tables(fulfilment_rates)
category_matrix_job = on_clean_tables(category_matrix)
customer_leaderboard_job = on_clean_tables(customer_leaderboard)
state_revenue_by_type_job = on_clean_tables(state_revenue_by_type)
rep_averages_job = on_clean_tables(rep_averages)
processing_vs_target_job = on_clean_tables(processing_vs_target)
payment_method_mix_job = on_clean_tables(payment_method_mix)
seasonal_peaks_job = on_clean_tables(seasonal_peaks)
top_city_share_job = on_clean_tables(top_city_share)
headline_leaders_job = on_clean_tables(headline_leaders)
product_pct_of_leader_job = on_clean_tables(product_pct_of_leader)
compact_revenue_labels_job = on_clean_tables(compact_revenue_labels)
