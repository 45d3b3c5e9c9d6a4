"""Seeded exact-size sampling that does not depend on how data is split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Above this many rows a top-n merge in one task is replaced by a
# distributed ranking.
TOP_N_LIMIT = 100_000


def sample_exact(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement (``key`` unique).

    Every row gets a 64-bit hash of (seed, key); the n smallest hashes win.
    The draw depends only on the keys and the seed, so any file split or
    partitioning gives the same rows, and a larger n returns a superset.
    Small n runs as a top-n per task and one merge of at most n rows per
    task; large n ranks the hashes with a range-partitioned sort instead, among
    the rows whose hash is small enough to be drawn.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    drawn = df.withColumn("_draw", h)
    if n <= TOP_N_LIMIT:
        return drawn.orderBy("_draw", key).limit(n).drop("_draw")
    from ledgerline.operators.ranking import global_positions
    # Hashes are spread evenly: a tenth more of them than needed holds the n smallest.
    bound = int(2**64 * 1.1 * n / max(df.count(), 1)) - 2**63
    if bound < 2**63 and (near := drawn.where(F.col("_draw") <= bound)).count() >= n:
        drawn = near
    ranked = global_positions(drawn, [F.col("_draw").asc(), F.col(key).asc()], "_rank")
    return ranked.where(F.col("_rank") <= n).drop("_draw", "_rank")
