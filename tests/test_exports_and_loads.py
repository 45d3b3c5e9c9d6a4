"""CSV exports in and out, and loading row by row (rows made up for the tests)."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from builders import clean, default_dims, landed
from ledgerline.plans import ingest, loading
from ledgerline.plans.common import clean_tables
from ledgerline.plans.pipeline import clean_customers_job
from ledgerline.schemas import CLEAN
from ledgerline.sources.exports import read_export
from ledgerline.sources.files import csv_sink

SCHEMA = StructType([StructField("id", StringType()), StructField("text", StringType()),
                     StructField("units", IntegerType()), StructField("price", DoubleType()),
                     StructField("last", StringType())])
ODD_TEXTS = ["plain", "a,b", 'say "x"', '"quoted"', 'ends"', "back\\slash", 'both\\"', "two\nlines", "cr\r\nlf", "lone\rcr",
             " padded ", "\ttab ", " ünï", "\\", '"', '""', "'", "#x", "\\N", "\n", "", None, "null", ",", "a\r"]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "files")


def test_exported_text_comes_back_unchanged(spark, folder):
    rows = [(str(i), text, i, i / 3, text) for i, text in enumerate(ODD_TEXTS)]
    csv_sink(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    fits, others = read_export(spark, folder, SCHEMA)
    assert others.collect() == []
    assert sorted(map(tuple, fits.collect())) == sorted((i, text or None, n, x, text or None) for i, text, n, x, _ in rows)


def test_records_that_do_not_fit_are_kept_as_received(spark, tmp_path):
    records = ["1,a,5,#REF!,\"x\ny\"", "2,b,5,1.5", "3,c,5,1.5,z,more", '4,"q ""x""",7.5,1,z']
    (tmp_path / "a.csv").write_text("id,text,units,price,last\n" + "\n".join(records) + "\n5,ok,1,2,z\n6,ok,,,\n")
    fits, others = read_export(spark, str(tmp_path), SCHEMA)
    assert [tuple(r) for r in fits.collect()] == [("5", "ok", 1, 2.0, "z"), ("6", "ok", None, None, None)]
    assert [r.received_record for r in others.select("*").collect()] == records


def test_a_header_in_another_order_stops_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,id,units,price,last\na,1,1,1,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_export(spark, str(tmp_path), SCHEMA)[0].collect()


def test_ingested_exports_feed_the_cleaning_jobs(spark, folder):
    given = landed(spark, customers=[dict(customer_id="C1", city=" puNE\n"), dict(customer_id="C2"), dict(customer_id="C2")])
    for name in ("order_headers", "order_lines"):
        csv_sink(getattr(given, name), f"{folder}/{name}.csv")
    terms = F.when(F.col("customer_id") == "C2", "#REF!").otherwise("30")
    csv_sink(given.customers.withColumn("credit_terms_days", terms), f"{folder}/customers.csv")
    database = "landing_" + uuid.uuid4().hex[:8]
    ledger, loaded = ingest.ingest_exports(spark, folder, database=database)
    counts = [(r.source_file[-9:], r.rows_read, r.rows_loaded, r.rows_rejected) for r in ledger.orderBy("source_file").collect()]
    assert counts == [("f0000.csv", 1, 1, 0), ("f0001.csv", 1, 0, 1), ("f0002.csv", 1, 0, 1)]
    assert [(r.customer_id, r.city, r.credit_terms_days) for r in clean_customers_job(spark, loaded).collect()] == [("C1", "Pune", 30)]
    assert spark.table(f"{database}.customers_quarantine").where("received_record like '%#REF!%'").count() == 2
    ingest.ingest_exports(spark, folder, database=database)
    assert spark.table(f"{database}.ledger").select("run").distinct().count() >= 2


def test_one_bad_row_blocks_no_other(spark):
    t = clean(spark, **default_dims(), order_headers=[dict(order_id="O1", order_status="DONE"), dict(order_id="O2", order_status=None)],
              order_lines=[dict(order_item_id="L1", order_id="O1", quantity=None), dict(order_item_id="L2", order_id="O1")])
    database = "valid_" + uuid.uuid4().hex[:8]
    broken = loading.load_valid_rows(spark, t, database)
    assert {tuple(r) for r in broken.collect()} == {("orders", "O1", "order_status", "DONE"), ("order_items", "L1", "quantity", None)}
    assert [r.order_id for r in spark.table(f"{database}.orders").collect()] == ["O2"]
    held = spark.table(f"{database}.orders_quarantine").first()
    assert (held.order_id, held.payment_method, held.broken_rules[0].bad_value) == ("O1", "UPI", "DONE")
    # The lines of a held order are loaded, and plain names work in SQL.
    assert spark.sql("SELECT i.order_item_id FROM order_items i LEFT ANTI JOIN orders o ON o.order_id = i.order_id").first()[0] == "L2"


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_loaded_and_held_rows_are_all_rows(spark, data_root, sample):
    t = clean_tables(spark, f"{data_root}/{sample}")
    database = "valid_" + uuid.uuid4().hex[:8]
    held = {r.table_name: r.n for r in loading.load_valid_rows(spark, t, database)
            .groupBy("table_name").agg(F.count_distinct("row_id").alias("n")).collect()}
    for name, rows in t.items():
        loaded = spark.table(f"{database}.{name}")
        assert loaded.schema.names == CLEAN[name].names
        assert loaded.count() + held.get(name, 0) == rows.count()


def _read(spark, path, schema):
    return (spark.read.schema(schema).option("escape", '"').option("multiLine", True).option("header", True)
            .option("lineSep", "\n").csv(path))
