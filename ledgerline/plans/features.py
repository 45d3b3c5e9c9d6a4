"""What was known of every order's customer and products on the day it was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import is_live
from ledgerline.plans.common import clean_tables
from ledgerline.plans.pipeline import publish_table
from ledgerline.schemas import TOTAL_MONEY
from ledgerline.session import run_folder

RETURNED = "Returned"


def orders_with_products(t: CleanTables) -> DataFrame:
    """One row per order of any status with its revenue (0 without priced lines) and the
    ids of its products."""
    per_order = t.order_items.groupBy("order_id").agg(
        F.sum("line_total").alias("revenue"), F.collect_set("product_id").alias("products"))
    return t.orders.join(per_order, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "ship_date", "order_status",
        F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
        F.coalesce("products", F.array().cast("array<string>")).alias("products"))


def _known_before(events: DataFrame, key: str, sums: list[str]) -> DataFrame:
    """Per ``key`` and day, the sums of all earlier days, and the last earlier day with an
    order.  Events are summed per day first, so no key has more rows than the calendar."""
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy(key, "day").agg(*[F.sum(name).alias(name) for name in sums])
    return daily.select(key, F.col("day").alias("order_date"),
                        F.max(F.when(F.col("placed") > 0, F.col("day"))).over(earlier).alias("last_day"),
                        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"past_{name}") for name in sums])


def _events() -> Column:
    """An order shows on the day it is placed, and how it ended on the day it ships."""
    returned = (F.col("order_status") == RETURNED).cast("int")
    none = F.lit(0)

    def event(day: str, placed: Column, shipped: Column, returned: Column, value: Column) -> Column:
        return F.struct(F.col(day).alias("day"), placed.alias("placed"), shipped.alias("shipped"),
                        returned.alias("returned"), value.cast(TOTAL_MONEY).alias("value"))

    placed = event("order_date", F.lit(1), none, none, none)
    ended = event("ship_date", none, F.lit(1), returned, F.col("revenue"))
    return F.explode(F.when(is_live() & F.col("ship_date").isNotNull(), F.array(placed, ended)).otherwise(F.array(placed)))


def order_history_features(orders: DataFrame) -> DataFrame:
    """One row per order of ``orders_with_products``: what its customer had ordered before
    that day, and how often its products had come back, without anything learnt later.

    An order's outcome is known once it has shipped, so shipped and returned orders count
    from the day after their ship date; earlier orders count whatever their status.
    ``product_return_pct`` is the share of returned orders among all shipped live orders
    that hold one of the order's products, counted once per product; NULL when there are
    none.  An order without a customer has counts of 0.

    Running sums go over the days of a customer or product, never over its orders, so a
    large account or a best-seller is no larger task than any other.
    """
    of_customers = (orders.where("customer_id is not null").select("customer_id", _events().alias("event"))
                    .select("customer_id", "event.*"))
    customers = _known_before(of_customers, "customer_id", ["placed", "shipped", "returned", "value"])
    holds = orders.select("order_id", "order_date", "ship_date", "order_status", "revenue",
                          F.explode("products").alias("product_id"))
    of_products = holds.select("product_id", _events().alias("event")).select("product_id", "event.*")
    products = _known_before(of_products, "product_id", ["placed", "shipped", "returned"]).select(
        "product_id", "order_date", "past_shipped", "past_returned")
    returns = (holds.select("order_id", "order_date", "product_id").join(products, ["product_id", "order_date"])
               .groupBy("order_id").agg(F.sum("past_shipped").alias("held"), F.sum("past_returned").alias("came_back")))

    def count(name: str) -> Column:
        return F.coalesce(f"past_{name}", F.lit(0)).cast("bigint")

    return (orders.select("order_id", "customer_id", "order_date", "order_status")
            .join(customers, ["customer_id", "order_date"], "left").join(returns, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "order_status", count("placed").alias("past_orders"),
                    F.date_diff("order_date", "last_day").alias("days_since_last"),
                    count("shipped").alias("shipped_orders"), count("returned").alias("returned_orders"),
                    F.coalesce("past_value", F.lit(0)).cast(TOTAL_MONEY).alias("shipped_value"),
                    ratio("came_back", "held", 2, 100, 10).alias("product_return_pct")))


def order_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features of every order to table ``order_history_features``, in place of
    the previous ones.  Orders are written with their products once, as three steps read them."""
    staged = run_folder(spark, "staging", "order_history")
    orders_with_products(clean_tables(spark, data_dir)).write.parquet(staged)
    return publish_table(order_history_features(spark.read.parquet(staged)), "order_history_features")
