"""Prices charged against the price list, and what moved revenue from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_orders
from ledgerline.plans.common import on_clean_tables


def price_list_audit(t: CleanTables) -> DataFrame:
    """Lines of live orders charged at another price than the buyer's list price.

    Buyers of type 'Wholesale' have the wholesale price, all others the retail price.
    A line at the product's other price is marked 'other tier', which hints at a wrong
    customer type; any other price is 'off list'.  ``difference`` is what the line
    earned (or, when negative, cost) against the list after its discount; NULL when the
    discount is unknown.  Lines without a price, or whose buyer has no list price, are
    left out, as are those of unknown customers and products.

    Customers join orders, not lines, so lines are shuffled only once.
    """
    buyers = (live_orders(t.orders).join(t.customers.select("customer_id", "customer_type"), "customer_id")
              .select("order_id", "customer_id", "customer_type"))
    wholesale = F.col("customer_type").eqNullSafe("Wholesale")
    priced = (t.order_items.where("unit_price is not null")
              .join(t.products.select("product_id", "retail_price", "wholesale_price"), "product_id")
              .join(buyers, "order_id")
              .withColumn("list_price", F.when(wholesale, F.col("wholesale_price")).otherwise(F.col("retail_price")))
              .withColumn("other_price", F.when(wholesale, F.col("retail_price")).otherwise(F.col("wholesale_price"))))
    charged_more = (F.col("unit_price") - F.col("list_price")) * F.col("quantity") * (1 - F.col("discount_pct"))
    return priced.where(F.col("unit_price") != F.col("list_price")).select(
        "order_item_id", "order_id", "customer_id", "customer_type", "product_id", "quantity", "unit_price", "list_price",
        F.when(F.col("unit_price") == F.col("other_price"), "other tier").otherwise("off list").alias("reason"),
        money(charged_more).alias("difference"))


def _scaled(amount: str, to: str, of: str) -> Column:
    """``amount * to / of`` to 15 decimal places.

    The whole part is divided exactly and only the remainder as a fraction, so amounts
    up to 10**15 fit into Spark's 38 digits and ties stay ties when they are rounded."""
    product, divisor = F.col(amount) * F.col(to), F.col(of)
    return F.call_function("div", product, divisor) + F.round((product % divisor) / divisor, 15)


def revenue_change_drivers(t: CleanTables) -> DataFrame:
    """What changed live revenue from each year to the next one with sales, per product
    and customer type: units sold, list prices, discounts, or the product being new or gone.

    With units U, revenue before discounts G and revenue R, the volume effect is what
    the change in U alone would give, the price effect that of G per unit, and the
    discount effect the rest.  Where one of the years has no units or no amount before
    discounts, all of the change is the assortment effect.  Before rounding, the effects
    add up to the change in revenue.  Lines without a total are left out; unknown
    customers and products form groups of their own.

    Lines are summed per year, product and customer type while they meet their orders.
    Every sum then counts for its own year and, as the earlier one, for the next, so no
    year is joined with another.
    """
    buyers = (live_orders(t.orders).join(t.customers.select("customer_id", "customer_type"), "customer_id", "left")
              .select("order_id", F.year("order_date").alias("year"), "customer_type"))
    gross = F.col("quantity") * F.col("unit_price")
    years = (t.order_items.where("line_total is not null").join(buyers, "order_id")
             .groupBy("year", "product_id", "customer_type")
             .agg(F.sum("quantity").cast("decimal(15,0)").alias("units"), F.sum(gross).cast("decimal(17,2)").alias("gross"),
                  F.sum("line_total").cast("decimal(17,2)").alias("revenue")))
    # One row per year, product and customer type is left: few enough for a window over all of them.
    later = Window.partitionBy().orderBy("year").rangeBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spread = years.select("*", F.min("year").over(later).alias("next_year"), F.min("year").over(everything).alias("first_year"))

    uses = F.array(F.struct("year", F.lit(1).alias("side")), F.struct(F.col("next_year").alias("year"), F.lit(0).alias("side")))

    def on_side(name: str, side: int) -> Column:
        total = F.sum(F.when(F.col("use.side") == side, F.col(name)))
        return F.coalesce(total, F.lit(0)).cast(years.schema[name].dataType).alias(f"{name}{side}")

    pairs = (spread.withColumn("use", F.explode(uses)).where("use.year > first_year")
             .groupBy("use.year", "product_id", "customer_type")
             .agg(*[on_side(name, side) for name in ("units", "gross", "revenue") for side in (0, 1)]))
    both = F.expr("units0 != 0 and gross0 != 0 and units1 != 0 and gross1 != 0")
    by_volume, by_gross = _scaled("revenue0", "units1", "units0"), _scaled("revenue0", "gross1", "gross0")

    def effect(value: Column, otherwise=F.lit(0)) -> Column:
        return money(F.when(both, value).otherwise(otherwise))

    return pairs.select(
        "year", "product_id", "customer_type", money("revenue0").alias("revenue_before"), money("revenue1").alias("revenue"),
        effect(by_volume - F.col("revenue0")).alias("volume_effect"), effect(by_gross - by_volume).alias("price_effect"),
        effect(F.col("revenue1") - by_gross).alias("discount_effect"),
        effect(F.lit(0), F.col("revenue1") - F.col("revenue0")).alias("assortment_effect"))


price_list_audit_job = on_clean_tables(price_list_audit)
revenue_change_drivers_job = on_clean_tables(revenue_change_drivers)
