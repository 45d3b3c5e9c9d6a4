"""Landing CSV exports as typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.plans.pipeline import create_database
from ledgerline.schemas import LANDED
from ledgerline.session import run_folder, work_dir
from ledgerline.sources.exports import read_export
from ledgerline.sources.files import table_append, table_create_replace

EXPORTED = ("customers", "order_headers", "order_lines")
LEDGER = StructType([StructField("run", StringType()), StructField("table_name", StringType()), StructField("source_file", StringType()),
                     *[StructField(name, LongType()) for name in ("rows_read", "rows_loaded", "rows_rejected")]])


def ingest_exports(spark: SparkSession, export_dir: str, tables: tuple[str, ...] = EXPORTED,
                   database: str = "landing") -> tuple[DataFrame, str]:
    """Load the CSV exports ``<export_dir>/<table>.csv`` and return this run's ledger
    and the folder of the loaded tables.

    Records that fit the declared types land as ``<folder>/<table>.parquet``, which
    every job of this library reads.  The others go, as received, to
    ``<folder>/quarantine/<table>``.  Both also are tables of ``database``:
    ``<table>`` and ``<table>_quarantine``.  The ledger says per landing file how many
    records were read, loaded and rejected; a record too broken to name its landing
    file counts for the file it was read from.  Table ``ledger`` keeps it for all runs.
    """
    folder = run_folder(spark, "landing")
    create_database(spark, database)
    files = []
    for name in tables:
        for part, records, location in zip(("", "_quarantine"), read_export(spark, f"{export_dir}/{name}.csv", LANDED[name]),
                                           (f"{folder}/{name}.parquet", f"{folder}/quarantine/{name}"), strict=True):
            records.write.parquet(location)
            table_create_replace(spark, f"{database}.{name}{part}", records.schema, location)
            file = F.coalesce("source_file", "received_file") if part else F.col("source_file")
            files.append(spark.table(f"{database}.{name}{part}")
                         .select(F.lit(name).alias("table_name"), file.alias("source_file"), F.lit(bool(part)).alias("rejected")))
    run = folder.rsplit("/", 1)[1]
    counts = (reduce(DataFrame.union, files).groupBy("table_name", "source_file")
              .agg(F.count("*").alias("rows_read"), F.count_if(~F.col("rejected")).alias("rows_loaded"),
                   F.count_if("rejected").alias("rows_rejected")).withColumn("run", F.lit(run)))
    if not spark.catalog.tableExists(f"{database}.ledger"):
        table_create_replace(spark, f"{database}.ledger", LEDGER, f"{work_dir(spark)}/landing/ledger")
    table_append(counts, f"{database}.ledger")
    return spark.table(f"{database}.ledger").where(F.col("run") == run).drop("run"), folder


def ingest_exports_job(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load CSV exports as typed landed tables, quarantine the records that do not fit,
    and return a ledger of both per landing file."""
    ledger, _ = ingest_exports(spark, export_dir)
    return ledger
