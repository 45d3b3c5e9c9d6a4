"""Writing jobs: validated load, report export and JSON feed (rows made up
for the tests where hand-built)."""

import tempfile
import uuid

from ledgerline.operators.cleaning import CleanTables
from ledgerline.plans import pipeline, reports
from ledgerline.plans.common import clean_tables
from ledgerline.sources.files import csv_sink
from ledgerline.sources.landed import LandedTables, read_landed
from builders import clean, default_dims


def _tables(spark):
    return clean(spark, **default_dims(),
                 order_headers=[dict(order_id="O1"), dict(order_id="O2", order_status="Returned")],
                 order_lines=[dict(order_item_id="L1", order_id="O1"),
                              dict(order_item_id="L2", order_id="O2")])


def test_load_publishes_typed_tables_when_checks_pass(spark):
    t = _tables(spark)
    db = "load_" + uuid.uuid4().hex[:8]
    no_terms = CleanTables(t.customers.drop("credit_terms_days"), t.employees, t.products,
                           t.orders, t.order_items)
    rows = pipeline.load_with_validation(spark, no_terms, database=db).collect()
    assert len(rows) == 16 and all(r.loaded for r in rows)
    assert spark.table(f"{db}.order_items").count() == 2
    assert [r.credit_terms_days for r in spark.table(f"{db}.customers").collect()] == [0]


def test_blocking_breach_leaves_the_tables_empty(spark):
    t = clean(spark, **default_dims(), order_headers=[dict(order_id="O1", order_status="DONE")],
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    db = "load_" + uuid.uuid4().hex[:8]
    assert all(r.loaded for r in pipeline.load_with_validation(spark, _tables(spark), database=db).collect())
    rows = pipeline.load_with_validation(spark, t, database=db).collect()
    assert not any(r.loaded for r in rows)
    bad = [r for r in rows if r.check_name == "domain" and r.violations > 0]
    assert [(r.table_name, r.column_name) for r in bad] == [("orders", "order_status")]
    assert [spark.table(f"{db}.{name}").count() for name in pipeline.LOAD_TABLE_NAMES.values()] == [0] * 5


def test_exports_and_feed_have_names_that_follow_the_latest_run(spark):
    dims = default_dims()
    one = clean(spark, **dims, order_headers=[dict(order_id="O1")],
                order_lines=[dict(order_item_id="L1", order_id="O1")])
    for t, lines, revenue in ((_tables(spark), 2, 20), (one, 1, 10)):
        pipeline.export_report_datasets(spark, t, database="latest_export").collect()
        pipeline.monthly_json_feed(spark, t).collect()
        assert spark.table("latest_export.raw_data").count() == lines
        assert [int(r.revenue) for r in spark.table("monthly_feed").collect()] == [revenue]


def test_clean_customers_reports_rows_read_and_kept(spark, data_root):
    kept = pipeline.clean_customers_job(spark, f"{data_root}/sf0.001").count()
    told = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES clean_customers").collect()}
    landed = spark.read.parquet(f"{data_root}/sf0.001/customers.parquet").count()
    assert (int(told["rows_read"]), int(told["rows_kept"])) == (landed, kept)


def test_landed_csv_gives_the_rows_of_landed_parquet(spark, data_root):
    folder = tempfile.mkdtemp(prefix="landed-csv-")
    for name, df in LandedTables.read(spark, f"{data_root}/odd").items():
        csv_sink(df, f"{folder}/{name}.csv")
    for name, df in LandedTables.read(spark, folder).items():
        want = read_landed(spark, f"{data_root}/odd", name)
        assert df.exceptAll(want).count() == want.exceptAll(df).count() == 0, name


def test_export_counts_match_the_queries(spark, data_root):
    t = clean_tables(spark, f"{data_root}/sf0.001")
    got = {r.dataset: r.row_count for r in pipeline.export_report_datasets(spark, t).collect()}
    want = {name: fn(t).count() for name, fn in pipeline.REPORT_DATASETS.items()}
    assert got == want


def test_tables_staged_by_order_join_without_a_shuffle(spark, data_root):
    t, _ = pipeline.stage_clean_tables(spark, clean_tables(spark, f"{data_root}/sf0.001"), "test", by_order=True)
    joined = t.order_items.join(t.orders.hint("merge"), "order_id").groupBy("order_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_json_feed_reads_back_as_the_monthly_report(spark, data_root):
    t = clean_tables(spark, f"{data_root}/sf0.001")
    feed = pipeline.monthly_json_feed(spark, t).collect()
    monthly = reports.report_monthly(t).select("month", "revenue", "profit", "orders").collect()
    assert feed == monthly
