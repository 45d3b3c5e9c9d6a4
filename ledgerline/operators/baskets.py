"""Market baskets: products bought together.

Baskets are the distinct product ids of each live order.  Frequent sets are
mined with Spark ML's parallel FP-growth, which grows conditional pattern
trees per item on the executors instead of listing every pair inside every
order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_lines


def baskets(t: CleanTables) -> DataFrame:
    """One row per live order with lines: ``items``, its distinct non-NULL
    product ids (bounded by the catalogue, however large the order).  An
    order whose lines all lack a product id is an empty basket and still
    counts among the baskets."""
    # One aggregation: a task holds each line once.
    return (live_lines(t).groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def frequent_sets(basket_df: DataFrame, min_support: float) -> tuple[DataFrame, F.Column]:
    """All item sets contained in at least ``min_support`` x N baskets.

    Returns (sets with ``items`` sorted and ``freq``, N as a scalar column).
    FP-growth runs at a hair lower support and the exact threshold is then
    applied in decimal arithmetic, so float rounding never drops a set.
    """
    from ledgerline.session import work_dir

    work_dir(basket_df.sparkSession)
    # FP-growth passes over its input several times; materialise it once.
    basket_df = basket_df.checkpoint(eager=True)
    n = basket_df.agg(F.count("*")).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(basket_df)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    threshold = F.lit(Decimal(str(min_support))) * n
    return sets.where(F.col("freq") >= threshold), n


def pair_counts(basket_df: DataFrame, min_support: float, basket_id: str = "order_id"
                ) -> tuple[DataFrame, DataFrame, F.Column]:
    """Exact co-occurrence counts of frequent item pairs.

    Only items in at least ``min_support`` x N baskets can be in a frequent pair,
    so the others leave the baskets first.  The pairs that occur are counted by
    Spark, summed in each task before the shuffle; memory follows the pairs of the
    data, not the number of items.

    Returns (pairs (item_a < item_b, together), frequent items (item,
    orders), N as a scalar column).
    """
    from ledgerline.session import work_dir

    work_dir(basket_df.sparkSession)
    # The baskets feed three passes; materialise them once.
    basket_df = basket_df.select(basket_id, "items").checkpoint(eager=True)
    n = basket_df.agg(F.count("*")).scalar()
    threshold = F.lit(Decimal(str(min_support))) * n
    singles = basket_df.select(basket_id, F.explode("items").alias("item"))
    frequent = (singles.groupBy("item").agg(F.count("*").alias("orders"))
                .where(F.col("orders") >= threshold).checkpoint(eager=True))
    kept = (singles.join(frequent, "item", "left_semi").groupBy(basket_id)
            .agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
    pairs = (kept.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
             .where(F.col("together") >= threshold))
    return pairs, frequent, n
