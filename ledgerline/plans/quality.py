"""Data-quality jobs over landed and clean tables: key, required-column,
domain and reference checks, table shapes, order-total reconciliation,
city spellings, conflicting customer copies and the cleaning audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import normalize_city
from ledgerline.operators.cleaning import CleanTables, cleaning_audit
from ledgerline.operators.sampling import sample_exact
from ledgerline.operators.validation import null_count, orphan_counts, surplus_keys
from ledgerline.plans.common import on_clean_tables, on_landed_tables
from ledgerline.schemas import CUSTOMER_TYPES, ORDER_STATUSES
from ledgerline.sources.landed import LandedTables

PRIMARY_KEYS = {"customers": "customer_id", "employees": "employee_id",
                "products": "product_id", "order_headers": "order_id",
                "order_lines": "order_item_id"}
REQUIRED = {"customers": "customer_name", "employees": "employee_name",
            "products": "product_name", "order_headers": "order_date",
            "order_lines": "quantity"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(landed: LandedTables) -> DataFrame:
    """Surplus rows per key column of each landed table (repeats and NULLs)."""
    return _union([
        getattr(landed, table).agg(surplus_keys(key).alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "violations")
        for table, key in PRIMARY_KEYS.items()])


def check_not_null(landed: LandedTables) -> DataFrame:
    """NULL count of each required column over all landed rows."""
    return _union([
        getattr(landed, table).agg(null_count(col).alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "violations")
        for table, col in REQUIRED.items()])


def check_domain(landed: LandedTables) -> DataFrame:
    """Each non-NULL customer type or order status outside its allowed list,
    with the number of landed rows carrying it."""
    def bad(table: str, df: DataFrame, col: str, allowed) -> DataFrame:
        c = F.col(col)
        return (df.where(c.isNotNull() & ~c.isin(*allowed)).groupBy(col)
                .agg(F.count("*").alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        c.alias("bad_value"), "rows"))
    return (bad("customers", landed.customers, "customer_type", CUSTOMER_TYPES)
            .unionByName(bad("order_headers", landed.order_headers, "order_status",
                             ORDER_STATUSES))
            .orderBy("table_name", "column_name", "bad_value"))


def check_foreign_key(landed: LandedTables) -> DataFrame:
    """References of clean orders and lines with no landed parent id."""
    t = CleanTables.from_landed(landed)
    specs = [("order_headers", t.orders, "customer_id", "customers", landed.customers),
             ("order_headers", t.orders, "employee_id", "employees", landed.employees),
             ("order_lines", t.order_items, "order_id", "order_headers", landed.order_headers),
             ("order_lines", t.order_items, "product_id", "products", landed.products)]
    return _union([
        orphan_counts(child, key, parent).select(
            F.lit(child_name).alias("child_table"), F.lit(key).alias("column_name"),
            F.lit(parent_name).alias("parent_table"), "violations", "missing_values")
        for child_name, child, key, parent_name, parent in specs])


def table_shapes(landed: LandedTables) -> DataFrame:
    """Row and column counts of each landed table and each clean table."""
    t = CleanTables.from_landed(landed)
    tables = [*landed.items(), ("clean_customers", t.customers),
              ("clean_orders", t.orders), ("clean_order_lines", t.order_items)]
    return _union([
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables])


def recompute_order_totals(t: CleanTables) -> DataFrame:
    """Order totals rebuilt from clean lines: 0 for cancelled orders or
    orders without lines, otherwise the sum of their line totals."""
    per_order = t.order_items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total"))
    j = t.orders.join(per_order, "order_id", "left")
    cancelled = F.col("order_status").eqNullSafe("Cancelled")
    total = F.when(cancelled | F.col("line_count").isNull(), F.lit(0)) \
             .otherwise(F.coalesce("lines_total", F.lit(0)))
    return j.select("order_id", "order_status",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    total.cast("decimal(38,2)").alias("order_total"))


def order_total_reconciliation(t: CleanTables) -> DataFrame:
    """Orders whose cleaned stored total is NULL or differs from the rebuilt one."""
    rebuilt = recompute_order_totals(t).select("order_id", F.col("order_total").alias("rebuilt"))
    j = t.orders.select("order_id", "order_status", "order_total").join(rebuilt, "order_id")
    stored = F.col("order_total")
    return (j.where(stored.isNull() | (stored != F.col("rebuilt")))
             .select("order_id", "order_status", stored.alias("stored_total"),
                     F.col("rebuilt").alias("rebuilt_total"),
                     (stored - F.col("rebuilt")).cast("decimal(38,2)").alias("difference")))


def city_spelling_map(landed: LandedTables) -> DataFrame:
    """Every landed city spelling, its cleaned form and how many rows use it."""
    g = (landed.customers.where(F.col("city").isNotNull())
         .groupBy(F.col("city").alias("raw_city")).agg(F.count("*").alias("rows")))
    return g.select("raw_city", normalize_city("raw_city").alias("city"), "rows") \
            .orderBy("city", "raw_city")


CUSTOMER_BUSINESS_COLUMNS = ("customer_name", "customer_type", "city", "state",
                             "signup_date", "credit_terms_days")


def customer_copy_conflicts(landed: LandedTables) -> DataFrame:
    """Customer ids landed more than once with differing business values,
    and the names of the columns that differ.

    A column differs when it holds two non-NULL values (min != max) or both
    NULL and non-NULL values; min, max and counts combine partially before
    the shuffle, so an id landed many times costs one row per partition.
    """
    aggs = [F.count("*").alias("copies")]
    for c in CUSTOMER_BUSINESS_COLUMNS:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n")]
    g = landed.customers.groupBy("customer_id").agg(*aggs).where(F.col("copies") > 1)

    def differs(c: str):
        n = F.col(f"{c}__n")
        return (F.col(f"{c}__min") != F.col(f"{c}__max")) | ((n > 0) & (n < F.col("copies")))

    names = F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(CUSTOMER_BUSINESS_COLUMNS)])
    diff = F.filter(names, lambda x: x.isNotNull())
    return (g.select("customer_id", "copies", diff.alias("differing_columns"))
             .where(F.size("differing_columns") > 0).orderBy("customer_id"))


def sample_orders_exact(t: CleanTables, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, orders) clean orders drawn with a seed, independent of
    how the data is split; a larger n returns a superset."""
    return sample_exact(t.orders, "order_id", n, seed)


def cleaning_audit_report(landed: LandedTables) -> DataFrame:
    """Rows changed by each cleaning rule, per table."""
    return cleaning_audit(landed)


check_primary_key_job = on_landed_tables(check_primary_key)
check_not_null_job = on_landed_tables(check_not_null)
check_domain_job = on_landed_tables(check_domain)
check_foreign_key_job = on_landed_tables(check_foreign_key)
table_shapes_job = on_landed_tables(table_shapes)
recompute_order_totals_job = on_clean_tables(recompute_order_totals)
order_total_reconciliation_job = on_clean_tables(order_total_reconciliation)
city_spelling_map_job = on_landed_tables(city_spelling_map)
customer_copy_conflicts_job = on_landed_tables(customer_copy_conflicts)
sample_orders_exact_job = on_clean_tables(sample_orders_exact)
cleaning_audit_job = on_landed_tables(cleaning_audit_report)
