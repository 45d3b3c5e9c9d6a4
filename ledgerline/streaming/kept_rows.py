"""A stored table holding the earliest landed row per key.

The rows live in a folder registered as a catalog table bucketed by key.
A merge adds a row when its key is new or when it sorts earlier, by landing
order, than the row stored for that key; reading keeps the earliest row per
key.  Because the table is bucketed by key, reading and keep-first run on
the stored files without a shuffle, and a merge shuffles only the incoming
rows, once.  Rows are only appended: merging the same rows again adds nothing,
and a half-written append is invisible because Spark's file commit
publishes files only when the write succeeds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.cleaning import keep_first
from ledgerline.schemas import LANDING_ORDER


# Buckets of a stored table.  The count is part of the folder name, so files
# written with one count are never read with another; pick it for the data
# size when a table is first created (each bucket file should hold about
# one task's worth of rows).
DEFAULT_BUCKETS = 64
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class KeptRows:
    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark, self.key, self.schema = spark, key, schema
        self.buckets = buckets
        self.path = f"{path.rstrip('/')}-b{buckets}"
        self.table = "kept_" + hashlib.sha1(self.path.encode()).hexdigest()[:16]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{key}`) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")

    def read(self) -> DataFrame:
        """The earliest stored row per key (no shuffle: the table is bucketed
        by key)."""
        return keep_first(self.spark.table(self.table), self.key, hash_prefix=False)

    def merge(self, rows: DataFrame) -> None:
        """Store the rows of ``rows`` that are the earliest seen for their key.

        The new rows are shuffled once, into the buckets of the table: there the first row
        per key is found, compared with the stored one and written."""
        conf = self.spark.conf
        session_width = conf.get(SHUFFLE_PARTITIONS)
        conf.set(SHUFFLE_PARTITIONS, self.buckets)
        try:
            candidates = keep_first(rows.select(*self.schema.fieldNames()), self.key, hash_prefix=False)
            stored = self.read().select(self.key, *[F.col(c).alias(f"stored_{c}") for c in LANDING_ORDER])
            # Both sides lie in the table's buckets, so a merge join moves neither.
            j = candidates.join(stored.hint("merge"), self.key, "left")
            newer = F.struct(*LANDING_ORDER) < F.struct(*[f"stored_{c}" for c in LANDING_ORDER])
            (j.where(F.col(f"stored_{LANDING_ORDER[0]}").isNull() | newer)
             .select(*self.schema.fieldNames())
             .repartition(self.buckets, self.key)
             .write.insertInto(self.table))
        finally:
            conf.set(SHUFFLE_PARTITIONS, session_width)
