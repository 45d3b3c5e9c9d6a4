"""Sorting and top-k with explicit tie-breakers.

Ranked reports order by a measure and then by their group labels ascending
with NULLs last, so equal measures always come out in the same order and a
top-k never grows on ties.  ``orderBy(...).limit(k)`` plans as
TakeOrderedAndProject: each task keeps its k best rows and only those reach
the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_order(measure, keys, descending: bool = True) -> list[Column]:
    m = F.col(measure) if isinstance(measure, str) else measure
    first = m.desc_nulls_last() if descending else m.asc_nulls_last()
    return [first, *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, measure, keys, k: int) -> DataFrame:
    """The k rows with the largest ``measure``; ties by ``keys`` ascending."""
    return df.orderBy(*ranked_order(measure, keys)).limit(k)


def share_of_total(value, places: int = 1) -> Column:
    """100 x value / sum of value over all rows, for an aggregated result.

    The window has no partition, so use it only on small aggregated
    results (one row per category, status, month, ...)."""
    from ledgerline.functions import ratio

    v = F.col(value) if isinstance(value, str) else value
    return ratio(v, F.sum(v).over(Window.partitionBy()), places, factor=100, precision=10)


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total ``order``.

    A window without a partition would move every row into one task.
    Instead the rows are range-partitioned and sorted within partitions;
    each row's position is the number of rows in earlier partitions plus
    its index inside its own partition.  Only one count per partition
    reaches a single task.  The tagged rows are checkpointed to the shared
    checkpoint folder so both uses see the same partitioning.  ``order``
    must be total (end with a unique key) for positions to be repeatable.
    """
    from ledgerline.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_row_tag", 33)
    index = F.col("_row_tag").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .select(*df.columns, (F.col("_offset") + index + 1).alias(name)))
