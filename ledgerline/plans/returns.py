"""What goes with returned orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ratio
from ledgerline.operators.cleaning import CleanTables
from ledgerline.plans.common import on_clean_tables

RETURNED = "Returned"


def _kind(dimension: str, value) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), F.col(value).cast("string").alias("value"))


def return_drivers(t: CleanTables) -> DataFrame:
    """Return rate of all orders by customer type, state, sales region, payment
    method, processing days and product category, and how far it is from chance.

    ``z_score`` is the distance of the returned orders from what the overall rate
    would give, in standard deviations; NULL when no order or every order was returned.
    An order counts once in each category among its lines, and is left out of a
    dimension in which it has no value.

    Orders are counted once, for all dimensions together: each gives a key per
    dimension, with customer and rep ids in place of what is known of them.  Customers
    and reps then join counts, not orders, so a large account is one row.
    """
    categories = (t.order_items.join(t.products.select("product_id", "category"), "product_id")
                  .groupBy("order_id").agg(F.collect_set("category").alias("categories")))
    returned = F.coalesce(F.col("order_status") == RETURNED, F.lit(False))
    keys = F.concat(F.array(_kind("customer", "customer_id"), _kind("employee", "employee_id"),
                            _kind("payment_method", "payment_method"),
                            _kind("processing_days", "processing_days"),
                            F.struct(F.lit("all").alias("dimension"), F.lit("").alias("value"))),
                    F.transform(F.coalesce("categories", F.array().cast("array<string>")),
                                lambda c: F.struct(F.lit("category").alias("dimension"), c.alias("value"))))
    counts = (t.orders.join(categories, "order_id", "left")
              .select(returned.alias("returned"), F.explode(keys).alias("key"))
              .where("key.value is not null").groupBy("key.dimension", "key.value")
              .agg(F.count("*").alias("orders"), F.count_if("returned").alias("returned_orders")))

    def id_of(dimension: str) -> Column:
        return F.when(F.col("dimension") == dimension, F.col("value"))

    known = (counts.join(t.customers.select("customer_id", "customer_type", "state"),
                         id_of("customer") == F.col("customer_id"), "left")
             .join(t.employees.select("employee_id", "region"), id_of("employee") == F.col("employee_id"), "left"))
    named = (F.when(F.col("dimension") == "customer", F.array(_kind("customer_type", "customer_type"), _kind("state", "state")))
             .when(F.col("dimension") == "employee", F.array(_kind("region", "region")))
             .otherwise(F.array(F.struct("dimension", "value"))))
    values = (known.select("orders", "returned_orders", F.explode(named).alias("key"))
              .where("key.value is not null").groupBy("key.dimension", "key.value")
              .agg(F.sum("orders").alias("orders"), F.sum("returned_orders").alias("returned_orders")))
    # One row per value of a dimension is left: few enough for a window over all of them.
    everything = Window.partitionBy()

    def overall(count: str) -> Column:
        return F.max(F.when(F.col("dimension") == "all", F.col(count))).over(everything).cast("double")

    totals = values.withColumn("n", overall("orders")).withColumn("r", overall("returned_orders"))
    share = F.col("r") / F.col("n")
    spread = F.sqrt(F.col("orders") * share * (1 - share))
    z = F.when((F.col("r") > 0) & (F.col("r") < F.col("n")),
               F.round((F.col("returned_orders") - F.col("orders") * share) / spread, 2))
    return (totals.where("dimension != 'all'")
            .select("dimension", "value", "orders", "returned_orders",
                    ratio("returned_orders", "orders", 1, 100, 10).alias("return_rate_pct"),
                    z.cast("decimal(10,2)").alias("z_score"))
            .orderBy("dimension", "value"))


return_drivers_job = on_clean_tables(return_drivers)
