"""Loading clean rows that keep the schema's rules, and holding back the others."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import CleanTables
from ledgerline.plans.common import clean_tables
from ledgerline.plans.pipeline import create_database
from ledgerline.schemas import CLEAN, CUSTOMER_TYPES, ORDER_STATUSES
from ledgerline.session import run_folder
from ledgerline.sources.files import sql_over_tables, table_create_replace

log = logging.getLogger(__name__)

# Columns that must have a value (None), or one of the values listed if they have any.
RULES = {
    "customers": {"customer_name": None, "customer_type": CUSTOMER_TYPES},
    "employees": {"employee_name": None},
    "products": {"product_name": None},
    "orders": {"order_date": None, "order_status": ORDER_STATUSES},
    "order_items": {"quantity": None},
}


def broken_rules(rules: dict[str, tuple | None]) -> Column:
    """The rules that a row breaks, as an array of ``column_name, bad_value``."""
    def broken(name: str, allowed: tuple | None) -> Column:
        breaks = F.col(name).isNull() if allowed is None else ~F.col(name).isin(*allowed)
        return F.when(breaks, F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("bad_value")))

    return F.array_compact(F.array(*[broken(*rule) for rule in rules.items()]))


def load_valid_rows(spark: SparkSession, t: CleanTables, database: str = "valid_ledger") -> DataFrame:
    """Load every row that keeps the rules and return one row per broken rule.

    The tables of ``database`` (customers, employees, products, orders, order_items)
    are pointed at the new rows when all five are written.  A row that breaks a rule
    goes in full, with the rules it breaks, to ``<table>_quarantine`` and holds back no
    other row; missing parents hold nothing back.  The loaded tables are also open to
    SQL in this session by their plain names.
    """
    root = run_folder(spark, "valid_rows")
    for name, rules in RULES.items():
        typed = getattr(t, name).select(*[F.col(f.name).cast(f.dataType) for f in CLEAN[name].fields], broken_rules(rules).alias("broken_rules"))
        # One pass writes both kinds of rows, each to a folder of its own.
        typed.withColumn("held", F.size("broken_rules") > 0).write.partitionBy("held").parquet(f"{root}/{name}")
    create_database(spark, database)
    broken = []
    for name in RULES:
        whole = spark.createDataFrame([], CLEAN[name]).withColumn("broken_rules", broken_rules(RULES[name]))
        for table, schema, part in ((name, CLEAN[name], "held=false"), (f"{name}_quarantine", whole.schema, "held=true")):
            location = f"{root}/{name}/{part}"
            whole.write.mode("append").parquet(location)  # the folder exists even if no row is of this kind
            table_create_replace(spark, f"{database}.{table}", schema, location)
        held = spark.table(f"{database}.{name}_quarantine")
        broken.append(held.select(F.lit(name).alias("table_name"), F.col(CLEAN[name].names[0]).alias("row_id"), F.inline("broken_rules")))
    count_all = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS loaded FROM {name}" for name in RULES)
    for name, loaded in sql_over_tables(spark, {n: spark.table(f"{database}.{n}") for n in RULES}, count_all).collect():
        spark.sql(f"ALTER TABLE {database}.{name} SET TBLPROPERTIES ('rows_loaded' = '{loaded}')")
        log.info("%s.%s: %d rows loaded", database, name, loaded)
    return reduce(DataFrame.union, broken)


def load_valid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean rows that keep the schema's rules into typed tables open to SQL,
    quarantine the others, and list the rules they break."""
    return load_valid_rows(spark, clean_tables(spark, data_dir))
