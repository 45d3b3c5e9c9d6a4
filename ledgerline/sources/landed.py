"""The five landed tables, read with their declared schemas.

A table is a Parquet file or a folder of Parquet files named
``<data_dir>/<table>.parquet``; where there is none, headed CSV files named
``<data_dir>/<table>.csv`` are read.  Declaring the schema avoids an inference
pass over the files and keeps column types stable whatever the writer chose.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import LANDED
from ledgerline.sources.files import csv_scan_typed


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table, Parquet or CSV, with its declared schema."""
    path = table_path(data_dir, name)
    try:
        return spark.read.schema(LANDED[name]).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return csv_scan_typed(spark, path.removesuffix("parquet") + "csv", LANDED[name])


def unread_rows(spark: SparkSession, data_dir: str, name: str, known: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of a landed table's Parquet files that are not among the ``known`` ones
    (``path, modificationTime, length``), and the list of those files.

    Only names, times and sizes are looked at to tell files apart, and known files are
    not opened.  A file that was written anew counts as another one.  A table that
    landed as CSV is read whole, without a list."""
    try:
        listed = spark.read.format("binaryFile").load(table_path(data_dir, name)).select(*known.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_landed(spark, data_dir, name), None
    new = listed.join(known, known.columns, "left_anti")
    paths = [file.path for file in new.select("path").collect()]
    rows = spark.read.schema(LANDED[name]).parquet(*paths) if paths else spark.createDataFrame([], LANDED[name])
    return rows, new


class LandedTables:
    """Landed customers, employees, products, order headers and order lines.

    Built from DataFrames, or with ``read`` from a data folder, in which case
    each table is read on first use: a job pays for listing and reading only
    the tables it touches.
    """

    NAMES = tuple(LANDED)

    def __init__(self, customers=None, employees=None, products=None, order_headers=None,
                 order_lines=None, *, spark: SparkSession | None = None,
                 data_dir: str | None = None):
        self._frames = dict(customers=customers, employees=employees, products=products,
                            order_headers=order_headers, order_lines=order_lines)
        self._spark, self._data_dir = spark, data_dir

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LandedTables":
        return cls(spark=spark, data_dir=data_dir)

    def unread(self, name: str, known: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """See ``unread_rows``; a table given as a DataFrame has no files."""
        if self._data_dir is None:
            return self._get(name), None
        return unread_rows(self._spark, self._data_dir, name, known)

    def _get(self, name: str) -> DataFrame:
        if self._frames[name] is None and self._data_dir is not None:
            self._frames[name] = read_landed(self._spark, self._data_dir, name)
        return self._frames[name]

    customers = property(lambda self: self._get("customers"))
    employees = property(lambda self: self._get("employees"))
    products = property(lambda self: self._get("products"))
    order_headers = property(lambda self: self._get("order_headers"))
    order_lines = property(lambda self: self._get("order_lines"))

    def items(self):
        return [(name, self._get(name)) for name in self.NAMES]
