"""CSV exports of mixed quality: what fits is loaded, the rest is kept aside.

An export is headed CSV in which quoted text may hold commas, quotes and line breaks.
Such files cannot be split, so each is read by one task; land large exports as many
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerline.sources.files import TIME_FORMAT

# The text of a record that does not fit, as it was received.
RECORD = "received_record"


def read_export(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The records of the CSV files at ``path`` that fit ``schema``, and the others.

    A record does not fit if any value cannot be read as its column's type or if it
    has too few or too many fields.  The second DataFrame has the record's text, the
    file it came from and the values that could be read.  Write both before counting
    them: Spark does not answer queries that need only the record's text from CSV.  Text is kept as it is, but
    for an empty field, which is NULL.  The header must name the columns in order.
    """
    records = (spark.read.schema(StructType([*schema.fields]).add(RECORD, StringType()))
               .option("timestampNTZFormat", TIME_FORMAT)
               # Values are checked even in columns that a later step does not use.
               .option("columnPruning", False)
               .csv(path, header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD, enforceSchema=False,
                    escape='"', multiLine=True, lineSep="\n")
               .withColumn("received_file", F.input_file_name()))
    fits = F.col(RECORD).isNull()
    values = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
              else F.col(f.name) for f in schema.fields]
    return (records.where(fits).select(*values),
            records.where(~fits).select("received_file", RECORD, *values))
