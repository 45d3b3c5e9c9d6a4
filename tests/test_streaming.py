"""Streaming and incremental jobs end equal to the batch jobs, and a second
run with nothing new changes nothing."""

import tempfile

import pytest

from ledgerline.operators.cleaning import clean_customers
from ledgerline.plans.common import clean_tables, landed_tables
from ledgerline.streaming.refresh import IncrementalRefresh


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_incremental_refresh_resumes_after_a_stop(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    landed = landed_tables(spark, data_dir)
    state = tempfile.mkdtemp(prefix="refresh-")
    job = IncrementalRefresh(spark, landed, state)
    assert job.refresh(files_per_run=600, max_runs=1) == 1
    with monkeypatch.context() as stopped:  # after the fact rows are written, before the run counts
        stopped.setattr(IncrementalRefresh, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            IncrementalRefresh(spark, landed, state).refresh(files_per_run=600)
    resumed = IncrementalRefresh(spark, landed, state)
    resumed.refresh(files_per_run=600)
    assert resumed.refresh(files_per_run=600) == 0
    t = clean_tables(spark, data_dir)
    assert _rows(resumed.clean().orders) == _rows(t.orders)
    assert _rows(resumed.clean().customers) == _rows(t.customers)
    assert _rows(resumed.clean().order_items) == _rows(t.order_items)
    from ledgerline.operators.sales import sales_fact
    fact = sales_fact(t)
    assert _rows(resumed.fact().select(*fact.columns)) == _rows(fact)


def _split_landing(spark, data_dir, tables, parts):
    """Copy each landed table into a folder of ``parts`` files by landing
    time, so a stream sees several micro-batches in landing order."""
    import os
    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="landing-")
    lt = landed_tables(spark, data_dir)
    for table in tables:
        df = getattr(lt, table)
        ordered = df.withColumn("_t", F.col("ingested_at").cast("timestamp").cast("long"))
        bounds = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
        lows = [None, *bounds]
        highs = [*bounds, None]
        for i, (lo, hi) in enumerate(zip(lows, highs)):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("_t") > lo)
            if hi is not None:
                cond = cond & (F.col("_t") <= hi)
            folder = os.path.join(out, f"stage{i}", f"{table}.parquet")
            ordered.where(cond).drop("_t").coalesce(1).write.parquet(folder)
    return out


def test_landing_key_orders_like_the_landing_columns():
    from datetime import datetime

    from ledgerline.streaming.order_state import landing_key

    whole = landing_key(datetime(2024, 1, 1, 10, 0, 0), "b.csv", 2)
    later = landing_key(datetime(2024, 1, 1, 10, 0, 0, 500000), "a.csv", 1)
    same_time = landing_key(datetime(2024, 1, 1, 10, 0, 0), "b.csv", 10)
    assert whole < later and whole < same_time


def test_refresh_opens_only_new_files(spark, data_root):
    import os
    import shutil

    tables = ["customers", "order_headers", "order_lines"]
    staged = _split_landing(spark, f"{data_root}/sf0.001", tables, 2)
    landing = tempfile.mkdtemp(prefix="landing-now-")
    for name in ("employees", "products"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", landing)
    job = IncrementalRefresh(spark, landed_tables(spark, landing), tempfile.mkdtemp(prefix="refresh-"))
    for stage in range(2):
        for t in tables:
            os.makedirs(os.path.join(landing, f"{t}.parquet"), exist_ok=True)
            source = os.path.join(staged, f"stage{stage}", f"{t}.parquet")
            for f in os.listdir(source):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(source, f), os.path.join(landing, f"{t}.parquet", f"s{stage}-{f}"))
        assert job.refresh(files_per_run=5000) == 1
        opened = [os.path.basename(path) for rows, _ in job.arrived.values() for path in rows.inputFiles()]
        assert len(opened) == 3 and all(name.startswith(f"s{stage}-") for name in opened)
    assert job.refresh(files_per_run=5000) == 0
    assert not any(rows.inputFiles() for rows, _ in job.arrived.values())
    t = clean_tables(spark, f"{data_root}/sf0.001")
    assert _rows(job.clean().orders) == _rows(t.orders)
    assert _rows(job.clean().order_items) == _rows(t.order_items)


def test_merges_shuffle_landed_rows_once(spark, data_root, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from ledgerline.schemas import LANDED
    from ledgerline.streaming.kept_rows import KeptRows

    plans = []
    insert = DataFrameWriter.insertInto
    monkeypatch.setattr(DataFrameWriter, "insertInto", lambda self, *a: plans.append(
        self._df._jdf.queryExecution().executedPlan().toString()) or insert(self, *a))
    lines = landed_tables(spark, f"{data_root}/sf0.001").order_lines
    kept = KeptRows(spark, tempfile.mkdtemp(prefix="kept-"), "order_item_id", LANDED["order_lines"])
    for _ in range(2):
        kept.merge(lines)
        assert plans[-1].count("Exchange hashpartitioning") == 1
        assert spark.table(kept.table).count() == lines.select("order_item_id").distinct().count()


def test_lines_of_orders_finds_all_lines_and_no_others(spark):
    from pyspark.sql import functions as F

    from ledgerline.streaming.refresh import lines_of_orders

    # Made-up ids: five lines an order, and lines without an order.
    lines = spark.range(20_000).select("id", F.when(F.col("id") % 100 > 0, (F.col("id") / 5).cast("int").cast("string")).alias("order_id"))
    some = spark.range(0, 4_000, 3).select(F.col("id").cast("string").alias("order_id"))
    for orders in (some, some.union(spark.sql("SELECT CAST(NULL AS STRING)")), some.limit(0)):
        want = lines.join(orders, lines["order_id"].eqNullSafe(orders["order_id"]), "left_semi")
        assert _rows(lines_of_orders(lines, orders)) == _rows(want)
