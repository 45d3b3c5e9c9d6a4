"""Model quality measures computed as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def auc_by(df: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    """Exact area under the ROC curve per group of ``keys``.

    AUC is the chance that a random positive scores above a random negative
    (ties count half).  Rows are first counted per (group, score), so the
    window that accumulates negatives below each score runs over distinct
    scores, not over rows; with scores rounded to four places that is at
    most 10,001 rows per group whatever the data size.  NULL when a group
    lacks positives or negatives.
    """
    positive = F.col(label) == 1
    per_score = df.groupBy(*keys, score).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    below = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    g = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0),
                 F.col("wins") / (F.col("p") * F.col("n")))
    return g.select(*keys, auc.alias("auc"))
