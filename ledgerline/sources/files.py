"""File and catalog sinks.

Writers never delete earlier output: every run writes a new folder (see
``ledgerline.session.run_folder``) and returns a DataFrame read back from
it, so later steps depend on the stored files rather than on the lineage
that produced them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Text form of landing times; the writer's default keeps milliseconds only.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Records of one written CSV file.  A file whose text may hold line breaks is read by one task.
CSV_RECORDS = 500_000


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV, inferring column types; empty fields are NULL."""
    return spark.read.csv(path, header=True, inferSchema=True)


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV into a declared schema; a malformed row fails the read.  Large
    files are split over tasks, so a value cannot hold a line break."""
    return (spark.read.schema(schema).option("timestampNTZFormat", TIME_FORMAT)
            .csv(path, header=True, mode="FAILFAST", escape='"'))


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run SQL (CTEs and derived tables included) over DataFrames registered
    as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed CSV, keeping leading and trailing white space in values;
    NULL is written as an empty field and empty text as quoted ``""``.  Large data
    becomes many files of up to ``CSV_RECORDS`` records, which tasks can read side by side."""
    (df.write.mode("errorifexists")
       .option("maxRecordsPerFile", CSV_RECORDS)
       .option("header", True)
       .option("escape", '"')
       .option("timestampNTZFormat", TIME_FORMAT)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def csv_records(spark: SparkSession, path: str, schema: StructType) -> int:
    """How many records the files of ``csv_sink`` hold; their text may have line breaks."""
    return spark.read.schema(schema).csv(path, header=True, multiLine=True, escape='"', lineSep="\n").count()


def read_back(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table_create_replace(spark: SparkSession, name: str, schema: StructType,
                         location: str, fmt: str = "parquet") -> None:
    """Make ``name`` a typed catalog table over the files at ``location``.

    A table that has the same columns is pointed at the new files in one step, so
    readers always find it; any other is dropped and created anew.  The table is
    external, so earlier files stay in place.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == columns and _table_format(spark, name) == fmt:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    typed = ", ".join(f"`{column}` {kind}" for column, kind in columns)
    spark.sql(f"CREATE TABLE {name} ({typed}) USING {fmt} LOCATION '{location}'")


def _table_format(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'")
    return described.first()["data_type"].lower()


def table_append(df: DataFrame, name: str, defaults: dict | None = None) -> None:
    """Append ``df`` to catalog table ``name`` by column name.

    Table columns missing from ``df`` take the value in ``defaults`` (or NULL).
    """
    from pyspark.sql import functions as F

    target = df.sparkSession.table(name).schema
    cols = []
    for field in target.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = (defaults or {}).get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    df.select(*cols).write.insertInto(name)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet rows at ``path``; none if nothing was written there yet.  Any
    other fault, such as a conflict of schemas, is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
