"""Live sales: the joins every revenue query starts from.

Shared definitions:
  * live orders are clean orders whose status is not exactly 'Cancelled';
    a NULL status is not live;
  * revenue is the sum of line totals, profit the sum of unrounded line
    profit, orders the number of distinct order ids;
  * joins are inner on ids, and each query joins only the tables it names.

Queries whose groups are attributes of the order (month, customer, rep,
payment method, ...) start from ``order_sales``: lines are summed per order
first, so the join to orders and every later shuffle carry one row per
order instead of one per line, and distinct-order counts become plain
counts.  Queries grouped by product attributes start from ``live_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_profit, line_profit_rounded, order_month
from ledgerline.operators.cleaning import CleanTables

CANCELLED = "Cancelled"


def is_live(status="order_status") -> Column:
    """True for any status other than exactly 'Cancelled'; NULL is not live."""
    s = F.col(status) if isinstance(status, str) else status
    return s != CANCELLED


def not_cancelled(status="order_status") -> Column:
    """Like ``is_live`` but NULL status is kept (the analysis fact's rule)."""
    s = F.col(status) if isinstance(status, str) else status
    return ~s.eqNullSafe(CANCELLED)


def slice_sales(df: DataFrame, year: int | None = None, customer_type: str | None = None,
                date_col: str = "order_date") -> DataFrame:
    """Rows of one dashboard slice; ``None`` means all years or all types.

    The year is a date range, not ``year(date) = y``, so the filter can be
    pushed to Parquet statistics or partition pruning."""
    from datetime import date

    if year is not None:
        df = df.where((F.col(date_col) >= F.lit(date(year, 1, 1)))
                      & (F.col(date_col) < F.lit(date(year + 1, 1, 1))))
    if customer_type is not None:
        df = df.where(F.col("customer_type") == customer_type)
    return df


def live_orders(orders: DataFrame) -> DataFrame:
    return orders.where(is_live())


def live_lines(t: CleanTables, *, products: bool = False, customers: bool = False,
               employees: bool = False) -> DataFrame:
    """Clean lines of live orders with their order columns, inner-joined to
    the named dimensions.  Small dimensions are left to AQE, which
    broadcasts them when their runtime size is under the threshold."""
    # Customers and reps belong to the order: they are looked up once per order, not per line.
    orders = live_orders(t.orders)
    if customers:
        orders = orders.join(t.customers, "customer_id")
    if employees:
        orders = orders.join(t.employees, "employee_id")
    df = t.order_items.join(orders, "order_id")
    if products:
        df = df.join(t.products, "product_id")
    return df


def order_sales(t: CleanTables, *, products: bool = False, customers: bool = False,
                employees: bool = False, live: bool = True) -> DataFrame:
    """One row per order with lines: the order's columns plus ``revenue``,
    ``profit`` (unrounded; needs ``products``), ``lines``, ``priced_lines``
    (lines with a non-NULL total) and ``units``.

    Lines are summed per order before the join, so the join to orders and
    any later grouping see one row per order.  With ``products`` only lines
    of known products count, as in an inner join.
    """
    items = t.order_items
    measures = [F.sum("line_total").alias("revenue"), F.count("*").alias("lines"),
                F.count("line_total").alias("priced_lines"),
                F.sum("quantity").alias("units")]
    if products:
        items = items.join(t.products.select("product_id", "unit_cost"), "product_id")
        measures.append(F.sum(line_profit()).alias("profit"))
    per_order = items.groupBy("order_id").agg(*measures)
    orders = live_orders(t.orders) if live else t.orders
    df = orders.join(per_order, "order_id")
    if customers:
        df = df.join(t.customers, "customer_id")
    if employees:
        df = df.join(t.employees, "employee_id")
    return df


def customer_sales(t: CleanTables, *, products: bool = False) -> DataFrame:
    """One row per known customer id with live sales: the customer's columns,
    first and last order date, ``orders``, ``revenue``, ``priced_lines`` and,
    with ``products``, ``profit``.

    Orders are summed per customer before the join, so an account with very
    many orders meets the customer table as a single row.
    """
    measures = [F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"), F.count("*").alias("orders"),
                F.sum("revenue").alias("revenue"), F.sum("priced_lines").alias("priced_lines")]
    if products:
        measures.append(F.sum("profit").alias("profit"))
    return (order_sales(t, products=products).groupBy("customer_id").agg(*measures)
            .join(t.customers, "customer_id"))


def fact_lines(t: CleanTables, *, products: bool = False, customers: bool = False,
               employees: bool = False) -> DataFrame:
    """Every clean line of an order that is not exactly 'Cancelled', left-joined
    to its order and to the named dimensions.

    Unmatched sides are NULL, so lines of unknown orders (NULL status) and of
    'UNKNOWN' reps stay.  The status filter runs after the order join: pushing
    it into the orders side would keep cancelled lines as orphans.
    """
    orders = t.orders
    if customers:
        orders = orders.join(t.customers.select("customer_id", "customer_name", "customer_type",
                                                "city", "state"), "customer_id", "left")
    if employees:
        orders = orders.join(t.employees.select("employee_id", "employee_name", "region"),
                             "employee_id", "left")
    df = t.order_items.join(orders, "order_id", "left").where(not_cancelled())
    if products:
        df = df.join(t.products.select("product_id", "product_name", "category", "size",
                                       "thickness", "unit_cost", "retail_price",
                                       "wholesale_price"), "product_id", "left")
    return df


def sales_fact(t: CleanTables) -> DataFrame:
    """The analysis fact: ``fact_lines`` with all dimensions, rounded line
    ``profit`` and ``order_month``."""
    df = fact_lines(t, products=True, customers=True, employees=True)
    return df.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price",
        "discount_pct", "line_total", "customer_id", "employee_id", "order_date",
        "ship_date", "order_status", "payment_method", "order_total", "processing_days",
        "customer_name", "customer_type", "city", "state", "product_name", "category",
        "size", "thickness", "unit_cost", "retail_price", "wholesale_price",
        "employee_name", "region",
        line_profit_rounded().alias("profit"),
        order_month("order_date").alias("order_month"),
    )


def report_fact(t: CleanTables) -> DataFrame:
    """The report fact: clean lines of live orders that match an order,
    customer, product and rep (all inner joins), with rounded line profit."""
    df = live_lines(t, products=True, customers=True, employees=True)
    return df.select(
        "order_id", "order_date", "order_status", "payment_method", "processing_days",
        "customer_name", "customer_type", "city", "state", "employee_name", "region",
        "product_name", "category", "size", "thickness", "quantity", "unit_price",
        "unit_cost", "discount_pct", "line_total",
        line_profit_rounded().alias("profit"),
    )
