"""Building blocks: label formats, slice filter, aggregation patterns, SQL
over tables, and CSV/Parquet round trips (values made up for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.functions import format_amount, format_label, month_label
from ledgerline.plans import business, dashboard
from ledgerline.schemas import LANDED
from ledgerline.sources.files import csv_scan_typed, csv_sink, sql_over_tables
from builders import clean, default_dims, rows_for


def test_labels(spark):
    df = spark.createDataFrame([(10121718.4, 7, "2024-03", 0.292)], "a double, n int, m string, f double")
    r = df.select(format_amount("a", "indian").alias("i"), format_amount("a").alias("t"),
                  format_amount("f", "percent", 1).alias("p"),
                  format_label("C%04d", "n").alias("c"), format_label("C%02d", F.lit(12345)).alias("w"),
                  month_label("m", with_year=False).alias("mm")).collect()[0]
    assert r.i == "1,01,21,718" and r.t == "10,121,718.40" and r.p == "29.2%"
    assert r.c == "C0007" and r.w == "C12345" and r.mm == "03"
    small = spark.createDataFrame([(999.0,), (-123456.0,)], "a double")
    assert [x[0] for x in small.select(format_amount("a", "indian")).collect()] == \
        ["999", "-1,23,456"]


def test_slices_add_up(spark, data_root):
    from ledgerline.plans.common import clean_tables
    t = clean_tables(spark, f"{data_root}/sf0.001")
    whole = dashboard.slice_kpis(t).collect()[0]
    parts = [dashboard.slice_kpis(t, y, c).collect()[0]
             for y in (2024, 2025) for c in ("Wholesale", "Retail")]
    assert sum(p.orders for p in parts) <= whole.orders
    grid = {(r.year, r.customer_type): r for r in dashboard.sliced_kpis(t).collect()}
    for y in (2024, 2025):
        for c in ("Wholesale", "Retail"):
            one = dashboard.slice_kpis(t, y, c).collect()[0]
            assert (grid[(y, c)].orders, grid[(y, c)].revenue) == (one.orders, one.revenue)


def test_sql_over_tables_matches_dataframe_job(spark):
    t = clean(spark, **default_dims(), order_headers=[dict(order_id="O1")],
              order_lines=[dict(order_item_id="L1", order_id="O1")])
    got = sql_over_tables(spark, {"o": t.orders, "l": t.order_items}, """
        WITH m AS (SELECT date_format(o.order_date, 'yyyy-MM') AS order_month,
                          sum(l.line_total) AS revenue, count(DISTINCT o.order_id) AS orders
                   FROM o JOIN l ON l.order_id = o.order_id
                   WHERE o.order_status <> 'Cancelled' GROUP BY 1)
        SELECT * FROM m""").collect()
    want = business.monthly_revenue(t).collect()
    assert [(r.order_month, r.orders) for r in got] == [(r.order_month, r.orders) for r in want]


def test_csv_round_trip_keeps_padding_and_nulls(spark):
    # Landed-style rows made up for the test: padded text, a NULL and an empty string.
    rows = rows_for("customers", [dict(customer_id="C1", city="  Pune ", credit_terms_days=None),
                                  dict(customer_id="C2", city="", state=None)])
    df = spark.createDataFrame(rows, LANDED["customers"])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "customers")
    csv_sink(df, path)
    back = csv_scan_typed(spark, path, LANDED["customers"])
    got = {r.customer_id: r for r in back.collect()}
    assert got["C1"].city == "  Pune " and got["C1"].credit_terms_days is None
    assert got["C2"].state is None


def test_catalog_table_replace_and_append_by_name(spark):
    import uuid

    from ledgerline.schemas import CLEAN
    from ledgerline.sources.files import table_append, table_create_replace

    name = "t_" + uuid.uuid4().hex[:8]
    location = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "customers")
    table_create_replace(spark, name, CLEAN["customers"], location)
    rows = spark.createDataFrame([("C9", "Made-up Traders", "Retail")],
                                 "customer_id string, customer_name string, customer_type string")
    table_append(rows, name, defaults={"credit_terms_days": 0})
    got = spark.table(name).collect()
    assert len(got) == 1 and got[0].credit_terms_days == 0 and got[0].city is None
    table_create_replace(spark, name, CLEAN["customers"],
                         os.path.join(tempfile.mkdtemp(prefix="tbl-"), "customers"))
    assert spark.table(name).count() == 0


def test_inferred_csv_reads_terms_as_numbers(spark):
    from ledgerline.sources.files import csv_scan_inferred

    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "customers.csv")
    with open(path, "w") as f:
        # Made-up rows: a whole-number term, a decimal term and an empty one.
        f.write("customer_id,credit_terms_days\nC1,30\nC2,15.0\nC3,\n")
    df = csv_scan_inferred(spark, path)
    assert dict(df.dtypes)["credit_terms_days"] == "double"
    assert [r.credit_terms_days for r in df.orderBy("customer_id").collect()] == [30.0, 15.0, None]


def test_cluster_settings_cover_the_input():
    from ledgerline.session import cluster_settings

    big = cluster_settings(100 * 1024 ** 4, executor_cores=4, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    small = cluster_settings(10 * 1024 ** 2, executor_cores=8, executors=1)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
