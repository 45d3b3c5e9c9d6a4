"""Constraint checks re-aimed as counting jobs.

Each check returns rows of (table_name, column_name, violations) instead of
rejecting inserts one by one, so a whole table is checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surplus_keys(key: str) -> Column:
    """Rows minus distinct non-NULL keys: repeats and NULL keys both count."""
    return (F.count("*") - F.count_distinct(key)).cast("bigint")


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull()).cast("bigint")


def outside_domain(col: str, allowed) -> Column:
    """Rows whose non-NULL value is not exactly one of ``allowed``."""
    return F.count_if(~F.col(col).isin(*allowed)).cast("bigint")


def checks_by_table(table: str, df: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Run several counting checks over one table in a single aggregation and
    return one row per check: (table_name, check_name, column_name, violations)."""
    wide = df.agg(*[c.alias(f"c{i}") for i, (_, _, c) in enumerate(checks)])
    structs = [F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column_name"),
                        F.col(f"c{i}").alias("violations"))
               for i, (name, col, _) in enumerate(checks)]
    return wide.select(F.inline(F.array(*structs))).select(
        F.lit(table).alias("table_name"), "check_name", "column_name", "violations")


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None
            ) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent key (anti join)."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def orphan_counts(child: DataFrame, key: str, parent: DataFrame,
                  parent_key: str | None = None) -> DataFrame:
    """One row: orphan rows and distinct orphan values."""
    o = orphans(child, key, parent, parent_key)
    return o.agg(F.count("*").cast("bigint").alias("violations"),
                 F.count_distinct(key).cast("bigint").alias("missing_values"))
