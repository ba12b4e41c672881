"""Multinomial naive Bayes in closed form, for many folds and smoothings at once.

The model is a table of per-class counts and feature sums, so one
aggregation per (fold, class) serves every fold's training side (the sum of
the other folds) and every smoothing value.  Parameters are a few rows per
class; predictions join them (broadcast after a size check) and keep the
best-scoring class per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.session import dimension


def class_sums(rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, label): row count and the sum of each feature."""
    return rows.groupBy(*keys, "label").agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(f).cast("double").alias(f"t_{f}") for f in features]
    )


def parameters(sums: DataFrame, features: Sequence[str], smoothings: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """log prior and log theta per (keys, smoothing, label, feature).

    log_prior = ln(n_c + s) - ln(N + K s); log_theta = ln(T_cj + s) - ln(T_c + p s),
    with N rows and K classes of the group and p features.
    """
    keys = list(keys)
    p = len(features)
    s_arr = F.array(*[F.lit(float(s)) for s in smoothings])
    grp = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    base = sums.select(
        "*",
        F.sum("n_c").over(grp).alias("_N"),
        F.count(F.lit(1)).over(grp).alias("_K"),
        sum((F.col(f"t_{f}") for f in features), F.lit(0.0)).alias("_T"),
    ).select("*", F.explode(s_arr).alias("smoothing"))
    feats = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"t_{f}").alias("t")) for f in features])
    s = F.col("smoothing")
    return base.select(*keys, "smoothing", "label", F.explode(feats).alias("ft"), "n_c", "_N", "_K", "_T").select(
        *keys,
        "smoothing",
        F.col("label").cast("int").alias("label"),
        F.col("ft.feature").alias("feature"),
        (F.log(F.col("n_c") + s) - F.log(F.col("_N") + F.col("_K") * s)).alias("log_prior"),
        (F.log(F.col("ft.t") + s) - F.log(F.col("_T") + F.lit(p) * s)).alias("log_theta"),
    )


def predict(rows: DataFrame, params: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Best class per (row, keys, smoothing); equal scores go to the smaller label.

    ``rows`` must carry the ``keys`` columns that select its parameters.
    Returns keys, smoothing, fdc_id, label, predicted.
    """
    keys = list(keys)
    if not keys:
        # One model for all rows: a constant group key makes it the keyed case.
        rows, params, keys = rows.withColumn("_group", F.lit(0)), params.withColumn("_group", F.lit(0)), ["_group"]
    wide = params.groupBy(*keys, "smoothing", "label").pivot("feature", list(features)).agg(F.first("log_theta"))
    prior = params.groupBy(*keys, "smoothing", "label").agg(F.first("log_prior").alias("log_prior"))
    model = dimension(prior.join(wide, [*keys, "smoothing", "label"]).withColumnRenamed("label", "_class"))
    joined = rows.select("fdc_id", "label", *keys, *[F.col(f).alias(f"_x_{f}") for f in features]).join(model, keys)
    score = F.col("log_prior")
    for f in features:
        score = score + F.col(f"_x_{f}") * F.col(f)
    best = F.max_by(F.col("_class"), F.struct(score, -F.col("_class")))
    out = joined.groupBy(*keys, "smoothing", "fdc_id", "label").agg(best.cast("int").alias("predicted"))
    return out.drop("_group")
