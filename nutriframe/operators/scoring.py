"""Classification scores computed from (true, predicted) columns by aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_f1(pred: DataFrame, keys: Sequence[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Weighted F1 and accuracy per group of ``keys``.

    precision_c = correct c / predicted c (0 if none), recall_c = correct c /
    true c, F1_c = 2PR/(P+R) (0 if both are 0), weighted by the true class
    share.  The data is reduced to confusion counts first (one row per
    group, true class and predicted class), so only a handful of rows per
    group move after the first aggregation.
    """
    keys = list(keys)
    conf = pred.groupBy(*keys, label, predicted).agg(F.count(F.lit(1)).alias("_n"))
    truth = conf.groupBy(*keys, F.col(label).alias("_c")).agg(
        F.sum("_n").alias("_true"), F.sum(F.when(F.col(label) == F.col(predicted), F.col("_n")).otherwise(0)).alias("_tp")
    )
    guessed = conf.groupBy(*keys, F.col(predicted).alias("_c")).agg(F.sum("_n").alias("_pred"))
    per_class = truth.join(guessed, [*keys, "_c"], "left")
    precision = F.when(F.coalesce(F.col("_pred"), F.lit(0)) > 0, F.col("_tp") / F.col("_pred")).otherwise(0.0)
    recall = F.col("_tp") / F.col("_true")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    scored = per_class.select(*keys, "_true", "_tp", f1.alias("_f1"))
    return scored.groupBy(*keys).agg(
        (F.sum(F.col("_f1") * F.col("_true")) / F.sum("_true")).alias("weighted_f1"),
        (F.sum("_tp") / F.sum("_true")).alias("accuracy"),
    )


def fold_mean(scores: DataFrame, keys: Sequence[str], metric: str, alias: str) -> DataFrame:
    """Unweighted mean of a per-fold metric over the folds present."""
    return scores.groupBy(*keys).agg(F.avg(metric).alias(alias))
