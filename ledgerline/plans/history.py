"""Customer details with the time they were valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import normalize_city, parse_iso_date
from ledgerline.plans.pipeline import publish_table
from ledgerline.sources.landed import read_landed

DETAILS = ["customer_name", "customer_type", "city", "state", "signup_date", "credit_terms_days"]


def customer_history(landed: DataFrame) -> DataFrame:
    """One row for each version of a customer's details, from landed customer records.

    Records of an id follow each other by landing time; of several with one landing
    time the last by file and line counts.  A record opens a new version when any
    detail differs from the record before, so a return to earlier details is a new
    version, while repeated records and other spellings of a city are none.
    ``valid_to`` is the next version's ``valid_from``, NULL for the current one.
    Missing credit terms stay NULL.
    """
    details = F.struct("customer_name", "customer_type", normalize_city("city").alias("city"), "state",
                       parse_iso_date("signup_date").alias("signup_date"),
                       F.col("credit_terms_days").cast("int").alias("credit_terms_days"))
    # Copies of a record collapse in each task, before anything is shuffled.
    records = landed.groupBy("customer_id", "ingested_at").agg(
        F.max_by(details, F.struct("source_file", "line_no")).alias("details"))
    in_order = Window.partitionBy("customer_id").orderBy("ingested_at")
    # The first record has none before it, and details as a whole are never NULL.
    opening = records.withColumn("before", F.lag("details").over(in_order)).where(
        ~F.col("details").eqNullSafe(F.col("before")))
    return opening.select("customer_id", F.row_number().over(in_order).alias("version"),
                          *[F.col(f"details.{name}") for name in DETAILS],
                          F.col("ingested_at").alias("valid_from"),
                          F.lead("ingested_at").over(in_order).alias("valid_to"))


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every version of each customer's details, with the time it was valid, in
    table ``customer_history``."""
    return publish_table(customer_history(read_landed(spark, data_dir, "customers")), "customer_history")
