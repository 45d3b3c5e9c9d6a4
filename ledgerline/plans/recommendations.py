"""Products to suggest, from what customers with similar purchases buy."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.baskets import pair_counts
from ledgerline.operators.cleaning import CleanTables
from ledgerline.operators.sales import live_lines
from ledgerline.plans.common import on_clean_tables

# A table of product pairs up to this size is sent to every executor; a larger one is joined by shuffle.
BROADCAST_PAIRS = 1_000_000
# With up to this many products, each task scores its customers with one table of all similarities.
MATRIX_PRODUCTS = 1_000


def similar_products(bought: DataFrame) -> DataFrame:
    """``product_id, other_id, similarity, own`` for products with buyers in common.

    The similarity is the share of customers who bought both among those who bought
    either (Jaccard), as a decimal, so that sums do not depend on the order of rows.
    Each product is also listed with itself (``own``), at 0."""
    items = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    pairs, buyers, _ = pair_counts(items, 0, basket_id="customer_id")
    a, b = (buyers.select(F.col("item").alias(i), F.col("orders").alias(n))
            for i, n in (("item_a", "buyers_a"), ("item_b", "buyers_b")))
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("together")
    known = pairs.join(a, "item_a").join(b, "item_b").withColumn(
        "similarity", (F.col("together") / either).cast("decimal(18,17)"))
    no, yes, zero = F.lit(False).alias("own"), F.lit(True), F.lit(0).cast("decimal(18,17)")
    return (known.select(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id"), "similarity", no)
            .union(known.select("item_b", "item_a", "similarity", no))
            .union(buyers.select("item", "item", zero, yes)))


def best_from_matrix(bought: DataFrame, similar: DataFrame, k: int) -> DataFrame:
    """The ``k`` best products per customer, with one row per customer instead of one
    per customer and pair of products.

    Similarities are whole numbers here, in two halves of up to nine digits, so that
    their sums are exact.  The table of similarities is bounded by ``MATRIX_PRODUCTS``."""
    found = similar.select("product_id", "other_id", (F.col("similarity") * F.lit(Decimal(10**17))).cast("long").alias("s")).toPandas()
    products = pd.Index(sorted(found["product_id"].unique()))
    high, low = np.zeros((2, len(products), len(products)))
    at = products.get_indexer(found["product_id"]), products.get_indexer(found["other_id"])
    high[at], low[at] = found["s"] // 10**9, found["s"] % 10**9
    shared = bought.sparkSession.sparkContext.broadcast((products, high, low))

    def suggest(batches):
        products, high, low = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                has = np.zeros((len(part), len(products)))
                has[np.repeat(np.arange(len(part)), part["items"].map(len)), products.get_indexer(np.concatenate(part["items"].tolist()))] = 1
                # In millionths, halves rounded up.
                score = ((has @ high).astype("int64") + (has @ low).astype("int64") // 10**9 + 50) // 100
                score[has > 0] = 0
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                top = np.take_along_axis(score, best, axis=1)
                row, rank = np.nonzero(top)
                yield pd.DataFrame({"customer_id": part["customer_id"].to_numpy()[row], "rank": (rank + 1).astype("int32"),
                                    "product_id": products.to_numpy()[best[row, rank]], "score": top[row, rank] / 1e6})

    return (bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("items"))
            .mapInPandas(suggest, "customer_id string, rank int, product_id string, score double"))


def product_recommendations(t: CleanTables, k: int = 5) -> DataFrame:
    """The ``k`` products not yet bought that fit best what each customer has bought.

    A product's score is the sum of its similarity to every product the customer has
    bought.  Only products that share a buyer with a bought one get a score, so
    customers are never crossed with the catalogue.  A bought product marks its own
    score, which drops it in the same aggregation.  Ties go to the smaller product id;
    customers missing from the customer table count too.
    """
    bought = (live_lines(t, products=True).where(F.col("customer_id").isNotNull())
              .select("customer_id", "product_id").distinct())
    similar = similar_products(bought).checkpoint()
    if similar.where("own").count() <= MATRIX_PRODUCTS:
        return best_from_matrix(bought, similar, k)
    if similar.count() <= BROADCAST_PAIRS:
        similar = F.broadcast(similar)
    # Dealt out by customer once: sums and ranks below need no further shuffle.
    scores = (bought.repartition("customer_id").join(similar, "product_id")
              .groupBy("customer_id", "other_id")
              .agg(F.round(F.sum("similarity"), 6).alias("score"), F.max("own").alias("bought"))
              .where(~F.col("bought") & (F.col("score") > 0)))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "other_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", F.col("other_id").alias("product_id"),
                    F.col("score").cast("double").alias("score")))


product_recommendations_job = on_clean_tables(product_recommendations)
