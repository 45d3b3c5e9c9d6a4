"""Incremental refresh: ingest newly landed files into the clean tables and
the sales fact in runs that can stop and resume.

Only Parquet files that no finished refresh has read are opened.  The landing files in
them are taken in landing order.  A run merges the rows of its
files into stored earliest-row tables (see ``KeptRows``), rebuilds the
fact rows of the orders it touched, and only then records its files as
done.  A run that stops before that record is repeated in full on resume;
its merges are idempotent, so nothing is lost or counted twice.
"""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import (CleanTables, clean_customers, clean_employees,
                                           clean_order_lines, clean_orders, clean_products)
from ledgerline.operators.sales import sales_fact
from ledgerline.schemas import LANDED
from ledgerline.sources.files import read_stored
from ledgerline.sources.landed import LandedTables
from ledgerline.streaming.kept_rows import KeptRows

INCREMENTAL = {"customers": "customer_id", "order_headers": "order_id",
               "order_lines": "order_item_id"}
# Names of landing files that one run sends to every executor (some 20 MB).
BROADCAST_FILES = 200_000


def lines_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of the given orders (distinct ids; NULL stands for lines without one).

    Most lines of other orders are dropped where they are read, by a bitmap of the
    orders' hashes that is sent to every executor; the join by id then decides."""
    # Eight bits an order let about one other line in eight pass; 2^27 bits are 16 MB.
    width = 1 << min(27, max(15, (8 * orders.count()).bit_length()))
    place = F.pmod(F.xxhash64("order_id"), F.lit(width))
    bitmaps = (orders.groupBy(F.bitmap_bucket_number(place).alias("_part"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    likely = (lines.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_part")
              .where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*lines.columns))
    without_id = not orders.where(F.col("order_id").isNull()).isEmpty()
    # Joined by the plain id, the lines already lie where the join to their orders needs them.
    return (likely.join(orders.withColumn("_given", F.lit(True)), "order_id", "left")
            .where(F.col("_given") | (F.col("order_id").isNull() & F.lit(without_id))).select(*lines.columns))


class IncrementalRefresh:
    def __init__(self, spark: SparkSession, landed: LandedTables, root: str):
        self.spark, self.landed, self.root = spark, landed, root.rstrip("/")
        self.kept = {name: KeptRows(spark, f"{self.root}/kept/{name}", key, LANDED[name])
                     for name, key in INCREMENTAL.items()}
        # Per table, the rows of files not read before and the list of those files.
        self.arrived: dict[str, tuple[DataFrame, DataFrame | None]] = {}

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_stored(self.spark, path, schema)

    def done_files(self) -> DataFrame:
        return self._read(f"{self.root}/progress", "source_file string, run int, attempt string")

    def read_files(self) -> DataFrame:
        """The Parquet files whose landing files are all done."""
        return self._read(f"{self.root}/files_read", "path string, modificationTime timestamp, length long, run int")

    def pending_files(self) -> DataFrame:
        """Landing files not yet done, with their first landing time."""
        read = self.read_files()
        # Landing files count as done only for the Parquet files of their time: rows that
        # come later under the same name are new.
        finished = read.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
        known = read.drop("run")
        self.arrived = {name: self.landed.unread(name, known) for name in INCREMENTAL}
        files = reduce(DataFrame.unionByName, [
            self.arrived[name][0].groupBy("source_file")
            .agg(F.min("ingested_at").alias("first_landed")) for name in INCREMENTAL])
        files = files.groupBy("source_file").agg(F.min("first_landed").alias("first_landed"))
        return files.join(self.done_files().where(F.col("run") > finished), "source_file", "left_anti")

    def clean(self) -> CleanTables:
        return CleanTables(
            customers=clean_customers(self.kept["customers"].read()),
            employees=clean_employees(self.landed.employees),
            products=clean_products(self.landed.products),
            orders=clean_orders(self.kept["order_headers"].read()),
            order_items=clean_order_lines(self.kept["order_lines"].read()))

    def plan_runs(self, files_per_run: int) -> DataFrame:
        """Assign every pending file a run number (1, 2, ...) in landing
        order, ``files_per_run`` files per run, with one distributed ranking;
        the plan is checkpointed so every run sees the same assignment and
        file names never pass through the driver."""
        from ledgerline.operators.ranking import global_positions
        from ledgerline.session import work_dir

        work_dir(self.spark)
        ranked = global_positions(self.pending_files(),
                                  [F.col("first_landed").asc(), F.col("source_file").asc()],
                                  "_pos")
        return (ranked.select("source_file",
                              F.ceil(F.col("_pos") / files_per_run).cast("int").alias("slot"))
                .checkpoint(eager=True))

    def run_once(self, batch: DataFrame) -> bool:
        """Merge the landed rows of the files in ``batch`` (column
        ``source_file``), rebuild the fact rows of the orders they touch and
        record the files as done; False when ``batch`` is empty."""
        count = batch.count()
        if not count:
            return False
        run = self.done_files().agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1
        # A stopped run leaves its attempt's rows behind; only a recorded attempt counts.
        attempt = uuid.uuid4().hex
        touched = []
        files = batch.select("source_file")
        if count <= BROADCAST_FILES:  # then the landed rows stay where they are read
            files = F.broadcast(files)
        for name, kept in self.kept.items():
            rows = self.arrived[name][0].join(files, "source_file", "left_semi")
            kept.merge(rows)
            if name == "customers":
                touched.append(self.clean().orders.join(rows.select("customer_id"), "customer_id",
                                                        "left_semi").select("order_id"))
            else:
                touched.append(rows.select("order_id"))
        orders = reduce(DataFrame.unionByName, touched).distinct().persist()
        orders.write.parquet(f"{self.root}/fact_touched/run={run}/attempt={attempt}")
        # The fact rows of the touched orders: restrict lines and orders to
        # those ids before the joins rather than building the whole fact.
        t = self.clean()
        touched_tables = CleanTables(
            t.customers, t.employees, t.products,
            t.orders.join(orders, "order_id", "left_semi"), lines_of_orders(t.order_items, orders))
        sales_fact(touched_tables).write.parquet(f"{self.root}/fact/run={run}/attempt={attempt}")
        self._record(batch, run, attempt)
        orders.unpersist()
        return True

    def _record(self, batch: DataFrame, run: int, attempt: str) -> None:
        """Record the files of ``batch`` as done: the commit point of a run."""
        (batch.select("source_file", F.lit(run).cast("int").alias("run"), F.lit(attempt).alias("attempt"))
         .write.mode("append").parquet(f"{self.root}/progress"))

    def fact(self) -> DataFrame:
        """Current fact: for each order, the rows of the latest recorded run that
        touched it; lines without an order id count as one order."""
        rows = self.spark.read.parquet(f"{self.root}/fact")
        recorded = self.done_files().select("run", "attempt").distinct()
        latest = (self.spark.read.parquet(f"{self.root}/fact_touched").join(recorded, ["run", "attempt"])
                  .groupBy("order_id").agg(F.max(F.struct("run", "attempt")).alias("last")))
        current = (rows["order_id"].eqNullSafe(latest["order_id"]) & (rows["run"] == latest["last.run"])
                   & (rows["attempt"] == latest["last.attempt"]))
        return rows.join(latest, current, "left_semi").drop("run", "attempt")

    def refresh(self, files_per_run: int, max_runs: int | None = None) -> int:
        """Process pending files in runs of ``files_per_run``; return the
        number of runs done.  Stopping between runs loses nothing: the next
        refresh plans the remaining files again."""
        plan = self.plan_runs(files_per_run)
        slots = plan.agg(F.max("slot")).first()[0] or 0
        # Listed before the runs, so that files arriving meanwhile stay unread.
        listed = [files.checkpoint() for _, files in self.arrived.values() if files is not None]
        runs = 0
        for slot in range(1, slots + 1):
            if max_runs is not None and runs >= max_runs:
                return runs
            if self.run_once(plan.where(F.col("slot") == slot)):
                runs += 1
        if slots and len(listed) == len(self.arrived):
            last = self.done_files().agg(F.max("run")).first()[0]
            reduce(DataFrame.unionByName, listed).withColumn("run", F.lit(last)).write.mode("append").parquet(f"{self.root}/files_read")
        return runs

    def kept_counts(self) -> DataFrame:
        t = self.clean()
        return reduce(DataFrame.unionByName, [
            df.agg(F.count("*").alias("rows_kept")).select(F.lit(name).alias("table_name"),
                                                           "rows_kept")
            for name, df in (("customers", t.customers), ("orders", t.orders),
                             ("order_items", t.order_items))])


def incremental_refresh_resume(spark: SparkSession, data_dir: str, runs: int = 4,
                               state_dir: str | None = None) -> DataFrame:
    """Bring the incremental clean tables and fact up to date with every
    landed file, in about ``runs`` runs, resuming earlier progress; return
    the clean row counts."""
    from ledgerline.streaming.jobs import stream_root

    landed = LandedTables.read(spark, data_dir)
    # The state version in the folder name changes with the state layout, so
    # progress recorded for another layout is never resumed.
    root = state_dir or stream_root(spark, "incremental_refresh", data_dir)
    job = IncrementalRefresh(spark, landed, root)
    pending = job.pending_files().count()
    if pending:
        job.refresh(max(1, math.ceil(pending / runs)))
    return job.kept_counts()
