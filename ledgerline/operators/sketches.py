"""Keys that carry a large share of a weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, weight: str) -> DataFrame:
    """(key, estimate) with the weight of every key.

    Each task sums its rows by key before the shuffle, so a hot key reaches its
    reducer as one row per task, and the sums are exact."""
    return df.groupBy(key).agg(F.sum(F.col(weight).cast("double")).alias("estimate"))
