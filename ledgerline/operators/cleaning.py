"""Cleaning: landed rows to one clean row per key.

Each key keeps its earliest landed row by (ingested_at, source_file,
line_no).  The keep-first step is a ranked window limited to one row per key;
Spark evaluates it partially before the shuffle (``WindowGroupLimit``), so a
key that landed many times sends one row per input partition, not all of
its copies, to the reducer.  Everything else is per-row projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import line_total, normalize_city, parse_iso_date
from ledgerline.schemas import (CLEAN, FRACTION, LANDING_ORDER, MONEY, PRICE)
from ledgerline.sources.landed import LandedTables

# Ship dates on or before the order date are replaced by order date + this.
SHIP_REPAIR_DAYS = 2
UNKNOWN_EMPLOYEE = "UNKNOWN"


def keep_first(df: DataFrame, keys, order_by=LANDING_ORDER, hash_prefix: bool = True
               ) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (exact copies collapse).

    With ``hash_prefix`` the window is also partitioned by a 64-bit hash of
    the keys.  The groups are the same, but the sort then starts with a
    well-spread number instead of ids that share long prefixes, which keeps
    Spark's prefix sort effective.  Turn it off when a later join on the
    keys should reuse this step's partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    parts = [F.xxhash64(*keys), *keys] if hash_prefix else keys
    w = Window.partitionBy(*parts).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def wholesale_median_terms(kept_customers: DataFrame) -> Column:
    """Exact median of the non-NULL credit terms of kept wholesale rows, as a
    scalar subquery.  ``median`` keeps one counter per distinct value and
    combines partial results across partitions, so its memory follows the
    number of distinct terms, not the number of customers."""
    return (kept_customers.where(F.col("customer_type") == "Wholesale")
            .agg(F.median("credit_terms_days")).scalar())


def clean_customers(landed: DataFrame) -> DataFrame:
    """One row per customer id with a tidy city, imputed terms and a typed
    signup date.  Missing wholesale terms take the wholesale median; any
    other missing terms become 0; terms are truncated to whole days."""
    kept = keep_first(landed, "customer_id")
    median = wholesale_median_terms(kept)
    terms = F.col("credit_terms_days")
    imputed = F.when(terms.isNull() & (F.col("customer_type") == "Wholesale"), median) \
               .otherwise(terms)
    return kept.select(
        "customer_id", "customer_name", "customer_type",
        normalize_city("city").alias("city"),
        "state",
        parse_iso_date("signup_date").alias("signup_date"),
        F.coalesce(imputed, F.lit(0.0)).cast("int").alias("credit_terms_days"),
    )


def repaired_ship_date(order_date: Column, ship_date: Column) -> Column:
    """A ship date on or before the order date becomes order date + 2 days."""
    return F.when(ship_date <= order_date, F.date_add(order_date, SHIP_REPAIR_DAYS)) \
            .otherwise(ship_date)


def clean_orders(landed: DataFrame, keep_landing: bool = False) -> DataFrame:
    """One row per order id: absolute totals, 'UNKNOWN' for a missing rep,
    typed dates, repaired ship dates and processing days.  Cancelled orders
    stay; ids, status and payment method pass through untouched.  With
    ``keep_landing`` the kept row's landing time stays as ``landed_at``."""
    # Plain order_id partitioning: the join of orders to per-order line
    # totals reuses it instead of shuffling orders again.
    kept = keep_first(landed, "order_id", hash_prefix=False)
    extra = [F.col("ingested_at").alias("landed_at")] if keep_landing else []
    ordered = parse_iso_date("order_date")
    shipped = repaired_ship_date(ordered, parse_iso_date("ship_date"))
    return (kept
            .select("order_id", "customer_id",
                    F.coalesce("employee_id", F.lit(UNKNOWN_EMPLOYEE)).alias("employee_id"),
                    ordered.alias("order_date"), shipped.alias("ship_date"),
                    "order_status", "payment_method",
                    F.abs(F.col("order_total").cast(MONEY)).alias("order_total"), *extra)
            .withColumn("processing_days", F.datediff("ship_date", "order_date")))


def clean_order_lines(landed: DataFrame, keep_landing: bool = False) -> DataFrame:
    """One row per line id with a positive quantity and a line total
    recomputed from quantity, price and discount (the landed total is
    ignored).  Order and product ids pass through even when unmatched.
    With ``keep_landing`` the kept row's landing time stays as ``landed_at``."""
    kept = keep_first(landed, "order_item_id")
    extra = [F.col("ingested_at").alias("landed_at")] if keep_landing else []
    return (kept
            .select("order_item_id", "order_id", "product_id",
                    F.abs("quantity").cast("int").alias("quantity"),
                    F.col("unit_price").cast(PRICE).alias("unit_price"),
                    F.col("discount_pct").cast(FRACTION).alias("discount_pct"), *extra)
            .withColumn("line_total", line_total()))


def clean_employees(landed: DataFrame) -> DataFrame:
    """The rep table with a typed hire date."""
    return landed.select("employee_id", "employee_name", "region",
                         parse_iso_date("hire_date").alias("hire_date"))


def clean_products(landed: DataFrame) -> DataFrame:
    """The catalogue with prices as exact 2-place decimals."""
    return landed.select("product_id", "product_name", "category", "size", "thickness",
                         *[F.col(c).cast(PRICE).alias(c)
                           for c in ("unit_cost", "retail_price", "wholesale_price")])


class CleanTables:
    """The five clean tables: customers, employees, products, orders and
    order_items (the clean order lines).

    Built from DataFrames, or with ``from_landed``, in which case each clean
    table is planned on first use and then reused, so a job plans only the
    cleaning it needs.
    """

    NAMES = tuple(CLEAN)
    _SOURCES = {"customers": ("customers", clean_customers),
                "employees": ("employees", clean_employees),
                "products": ("products", clean_products),
                "orders": ("order_headers", clean_orders),
                "order_items": ("order_lines", clean_order_lines)}

    def __init__(self, customers=None, employees=None, products=None, orders=None,
                 order_items=None, *, landed: LandedTables | None = None):
        self._frames = dict(customers=customers, employees=employees, products=products,
                            orders=orders, order_items=order_items)
        self._landed = landed

    @classmethod
    def from_landed(cls, landed: LandedTables) -> "CleanTables":
        return cls(landed=landed)

    def _get(self, name: str) -> DataFrame:
        if self._frames[name] is None and self._landed is not None:
            source, clean = self._SOURCES[name]
            self._frames[name] = clean(getattr(self._landed, source))
        return self._frames[name]

    customers = property(lambda self: self._get("customers"))
    employees = property(lambda self: self._get("employees"))
    products = property(lambda self: self._get("products"))
    orders = property(lambda self: self._get("orders"))
    order_items = property(lambda self: self._get("order_items"))

    def items(self):
        return [(name, self._get(name)) for name in self.NAMES]


def cleaning_audit(landed: LandedTables) -> DataFrame:
    """How many rows each cleaning rule changes, per table.

    One aggregate per table counts all its rules in a single pass; the
    duplicate counts are rows minus distinct ids, the others are taken over
    the rows each clean job keeps.
    """
    def rules(table: str, df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        names = list(counts)
        wide = df.agg(*[c.cast("bigint").alias(n) for n, c in counts.items()])
        return (wide.unpivot([], names, "rule", "rows_affected")
                .select(F.lit(table).alias("table_name"), "rule", "rows_affected"))

    customers = landed.customers
    kept_customers = keep_first(customers, "customer_id")
    kept_orders = keep_first(landed.order_headers, "order_id")
    lines = landed.order_lines
    kept_lines = keep_first(lines, "order_item_id")

    dup_customers = rules("customers", customers, {
        "duplicate_rows": F.count("*") - F.count_distinct("customer_id")})
    missing_terms = rules("customers", kept_customers, {
        "missing_credit_terms": F.count_if(F.col("credit_terms_days").isNull())})
    ordered = parse_iso_date("order_date")
    shipped = parse_iso_date("ship_date")
    orders = rules("orders", kept_orders, {
        "negative_total": F.count_if(F.col("order_total") < 0),
        "missing_employee": F.count_if(F.col("employee_id").isNull()),
        "bad_ship_date": F.count_if(shipped <= ordered),
    })
    dup_lines = rules("order_items", lines, {
        "duplicate_rows": F.count("*") - F.count_distinct("order_item_id")})
    negative_qty = rules("order_items", kept_lines, {
        "negative_quantity": F.count_if(F.col("quantity") < 0)})
    return (dup_customers.unionByName(missing_terms).unionByName(orders)
            .unionByName(dup_lines).unionByName(negative_qty))
