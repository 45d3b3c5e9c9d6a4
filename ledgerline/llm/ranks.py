"""Row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def number_within(df: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add the 0-based position of each row within its ``group``, without gaps.

    A window over a group would put a large group into one task.  Here rows are
    range-partitioned and sorted by group and order, so a large group spans many
    tasks.  A row's position is its index in its own partition's share of the
    group plus the size of the shares before it; only one row per share is
    joined back.  Range partitioning reads ``df`` twice, so checkpoint a costly one.
    """
    work_dir(df.sparkSession)
    keys = [*group, *order]
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_tag", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_tag", 33)).checkpoint())
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (tagged.groupBy(*group, "_part").agg(F.min("_tag").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
              .select(*[F.col(c).alias("_" + c) for c in group], F.col("_part").alias("_share"), "_offset"))
    same = F.col("_part") == F.col("_share")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col("_" + c))
    return tagged.join(shares, same).select(*df.columns, (F.col("_tag") + F.col("_offset")).alias(name))
