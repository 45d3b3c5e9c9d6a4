"""Jobs that write: clean tables, the two facts, the validated typed load,
the workbook export and the dashboard's monthly JSON feed.

Every write goes to a new run folder under the shared work folder
(``spark.checkpoint.dir``), and the catalog table is then pointed at it: the
table's name always stands for the latest complete run.  Earlier runs are never
deleted, a failed run never leaves a half-replaced table, and each job returns
what it reads back from its own output.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import (CleanTables, clean_customers, clean_order_lines,
                                           clean_orders)
from ledgerline.operators.sales import report_fact, sales_fact
from ledgerline.operators.validation import (checks_by_table, null_count, orphans,
                                             outside_domain, surplus_keys)
from ledgerline.plans.common import clean_tables
from ledgerline.plans.reports import (report_customers, report_employees, report_kpi_cards,
                                      report_monthly, report_products)
from ledgerline.schemas import CLEAN, CUSTOMER_TYPES, ORDER_STATUSES
from ledgerline.session import run_folder, work_dir
from ledgerline.sources.files import read_back, table_create_replace
from ledgerline.sources.landed import read_landed

log = logging.getLogger(__name__)


def publish_table(df: DataFrame, name: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new run folder and point catalog table ``name`` at it."""
    spark = df.sparkSession
    path = run_folder(spark, "tables", name)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    table_create_replace(spark, name, df.schema, path)
    return spark.table(name)


def _clean_job(spark: SparkSession, data_dir: str, landed_name: str, table: str, fn,
               sort_by: list[str]) -> DataFrame:
    """Publish the clean table; its properties say how many rows were read and kept."""
    landed = read_landed(spark, data_dir, landed_name)
    clean = publish_table(fn(landed), table, sort_by)
    read, kept = landed.count(), clean.count()
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('rows_read' = '{read}', 'rows_kept' = '{kept}')")
    log.info("%s: %d rows read, %d rows kept", table, read, kept)
    return clean


def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed customers into table ``clean_customers``."""
    return _clean_job(spark, data_dir, "customers", "clean_customers", clean_customers,
                      ["customer_id"])


def clean_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed order headers into table ``clean_orders``."""
    return _clean_job(spark, data_dir, "order_headers", "clean_orders", clean_orders,
                      ["order_date"])


def clean_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed order lines into table ``clean_order_lines``."""
    return _clean_job(spark, data_dir, "order_lines", "clean_order_lines", clean_order_lines,
                      ["order_id"])


def build_sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis fact as table ``sales_fact`` and return it."""
    return publish_table(sales_fact(clean_tables(spark, data_dir)), "sales_fact",
                         ["order_date"])


def build_report_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report fact (inner joins, live orders, rounded line profit)."""
    return report_fact(clean_tables(spark, data_dir))


# Load tables as the schema names them.
LOAD_TABLE_NAMES = {"customers": "customers", "employees": "employees",
                    "products": "products", "orders": "orders", "order_items": "order_items"}


def validation_checks(t: CleanTables) -> DataFrame:
    """(table_name, check_name, column_name, violations, blocking) for the
    five clean tables: keys, required columns and domains block a load;
    references are only reported."""
    per_table = [
        checks_by_table("customers", t.customers, [
            ("primary_key", "customer_id", surplus_keys("customer_id")),
            ("not_null", "customer_name", null_count("customer_name")),
            ("domain", "customer_type", outside_domain("customer_type", CUSTOMER_TYPES))]),
        checks_by_table("employees", t.employees, [
            ("primary_key", "employee_id", surplus_keys("employee_id")),
            ("not_null", "employee_name", null_count("employee_name"))]),
        checks_by_table("products", t.products, [
            ("primary_key", "product_id", surplus_keys("product_id")),
            ("not_null", "product_name", null_count("product_name"))]),
        checks_by_table("orders", t.orders, [
            ("primary_key", "order_id", surplus_keys("order_id")),
            ("not_null", "order_date", null_count("order_date")),
            ("domain", "order_status", outside_domain("order_status", ORDER_STATUSES))]),
        checks_by_table("order_items", t.order_items, [
            ("primary_key", "order_item_id", surplus_keys("order_item_id")),
            ("not_null", "quantity", null_count("quantity"))]),
    ]
    refs = [("orders", t.orders, "customer_id", t.customers),
            ("orders", t.orders, "employee_id", t.employees),
            ("order_items", t.order_items, "order_id", t.orders),
            ("order_items", t.order_items, "product_id", t.products)]
    fks = [orphans(child, key, parent).agg(F.count("*").cast("bigint").alias("violations"))
           .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"),
                   F.lit(key).alias("column_name"), "violations")
           for table, child, key, parent in refs]
    checks = reduce(DataFrame.unionByName, per_table + fks)
    return checks.withColumn("blocking", F.col("check_name") != "foreign_key")


def staged_name(root: str, key: str) -> str:
    """The catalog name of a clean table staged by order in the run folder ``root``."""
    return f"staged_{key}_{root.rsplit('-', 1)[1]}"


def stage_clean_tables(spark: SparkSession, t: CleanTables, purpose: str, by_order: bool = False
                       ) -> tuple[CleanTables, str]:
    """Write the five clean tables once, typed and by column name, to a new
    run folder and return them read back from the files.  Later steps read
    the staged files instead of re-running the cleaning, and the staged
    files are what a load publishes.

    With ``by_order`` orders and lines are stored in buckets by order id, so that many
    later joins and sums per order need no shuffle of their own."""
    root = run_folder(spark, "staging", purpose)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = {}
    for key, df in t.items():
        schema = CLEAN[key]
        typed = df.select(*[
            (F.col(f.name) if f.name in df.columns
             else F.lit(0 if f.name == "credit_terms_days" else None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])
        if by_order and "order_id" in schema.names:
            table = staged_name(root, key)
            (typed.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id")
             .option("path", f"{root}/{key}").saveAsTable(table))
            staged[key] = spark.table(table)
            continue
        typed.write.mode("errorifexists").parquet(f"{root}/{key}")
        staged[key] = spark.read.schema(schema).parquet(f"{root}/{key}")
    return CleanTables(**staged), root


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_dir(spark)}/catalog/{name}'")


def load_with_validation(spark: SparkSession, t: CleanTables, database: str = "ledger"
                         ) -> DataFrame:
    """Write, audit, publish: stage the clean tables (a missing credit-terms
    column loads as 0), run the checks on the staged files, and recreate the five
    typed catalog tables: over the staged files when no blocking check fails, else
    empty, so that a blocked load never passes for current data.  Returns the check
    rows with the ``loaded`` flag."""
    staged, root = stage_clean_tables(spark, t, "load")
    checks_path = f"{root}/validation"
    validation_checks(staged).write.mode("errorifexists").parquet(checks_path)
    checks = spark.read.parquet(checks_path)
    loaded = checks.where(F.col("blocking") & (F.col("violations") > 0)).limit(1).count() == 0
    create_database(spark, database)
    for key in CLEAN:
        location = f"{root}/{key}"
        if not loaded:
            location = f"{root}/blocked/{key}"
            spark.createDataFrame([], CLEAN[key]).write.parquet(location)
        table_create_replace(spark, f"{database}.{LOAD_TABLE_NAMES[key]}", CLEAN[key], location)
    return (checks.withColumn("loaded", F.lit(loaded))
            .orderBy("table_name", "check_name", "column_name"))


def load_with_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the clean tables (keys, required columns and domains block;
    references are reported) and load them as typed tables, left empty if
    anything blocks; one row per check with its violations and the load outcome."""
    return load_with_validation(spark, clean_tables(spark, data_dir))


REPORT_DATASETS = {
    "kpi_cards": report_kpi_cards, "raw_data": report_fact, "monthly": report_monthly,
    "products": report_products, "customers": report_customers,
    "employees": report_employees,
}


def export_report_datasets(spark: SparkSession, t: CleanTables, database: str = "report_export"
                           ) -> DataFrame:
    """Write the six workbook datasets, each to its own folder (decimals stay
    exact in Parquet), and return their row counts as read back from the files.
    When all six are written, the tables of ``database`` are pointed at them, one
    for each dataset.  The clean tables are staged once, so the six datasets do not
    each repeat the cleaning."""
    t, staging = stage_clean_tables(spark, t, "report_export", by_order=True)
    root = run_folder(spark, "exports", "report_datasets")
    for name, fn in REPORT_DATASETS.items():
        fn(t).write.mode("errorifexists").parquet(f"{root}/{name}")
    for key in ("orders", "order_items"):  # only the names: the staged files stay
        spark.sql(f"DROP TABLE {staged_name(staging, key)}")
    create_database(spark, database)
    counts = []
    for name in REPORT_DATASETS:
        written = read_back(spark, f"{root}/{name}")
        table_create_replace(spark, f"{database}.{name}", written.schema, f"{root}/{name}")
        counts.append(written.agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("dataset"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def export_report_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six workbook datasets (KPI cards, report fact, monthly,
    products, customers, reps) and return the row count written for each."""
    return export_report_datasets(spark, clean_tables(spark, data_dir))


def monthly_json_feed(spark: SparkSession, t: CleanTables) -> DataFrame:
    """Publish one JSON record per month (month, revenue, profit, orders) to a
    new feed folder, point table ``monthly_feed`` at it and return the feed as
    read back."""
    feed = report_monthly(t).select("month", "revenue", "profit", "orders")
    path = run_folder(spark, "feeds", "monthly")
    feed.coalesce(1).write.mode("errorifexists").json(path)
    table_create_replace(spark, "monthly_feed", feed.schema, path, "json")
    return read_back(spark, path, "json", feed.schema).orderBy("month")


def monthly_json_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly revenue, profit and order feed as JSON records and
    return it as read back."""
    return monthly_json_feed(spark, clean_tables(spark, data_dir))
