"""Clustering jobs over the model table of a release folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.operators.silhouette import manhattan_silhouette, squared_silhouette
from nutriframe.plans import clustering as plan
from nutriframe.plans.curation import Curation
from nutriframe.session import materialize
from nutriframe.sources.release import load_release

GROUP_FEATURES = ("protein", "fats", "carbohydrates")


def _model_table(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(Curation(load_release(spark, folder)).model_table, "model_table")


def kmeans_assign(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each product's k-means cluster and centre on unscaled sugars and fiber."""
    return plan.fit_assign(_model_table(spark, folder), ("sugars", "fiber"), k).select("fdc_id", "cluster", "center")


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Products per cluster for every (feature set, k) of the sweep."""
    labels = plan.sweep_assignments(_model_table(spark, folder))
    return labels.groupBy("features", F.col("k").cast("int").alias("k"), "cluster").agg(F.count(F.lit(1)).alias("n"))


def cluster_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouettes of k-means for k = 2..5 on sugars and fiber and k = 2..11 on the macronutrients."""
    return plan.sweep_scores(plan.sweep_assignments(_model_table(spark, folder)))


def group_silhouette_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-Euclidean silhouette of the food groups in macronutrient space."""
    pts = plan.group_labelling(_model_table(spark, folder))
    return squared_silhouette(pts, GROUP_FEATURES).select("n_rows", "n_groups", "silhouette")


def group_silhouette_manhattan(spark: SparkSession, folder: str) -> DataFrame:
    """Manhattan silhouette of the food groups in macronutrient space."""
    pts = plan.group_labelling(_model_table(spark, folder))
    n_groups = (pts.agg(F.max("cluster")).first()[0] or 0) + 1
    return manhattan_silhouette(pts, GROUP_FEATURES, n_groups).select("n_rows", "n_groups", "silhouette")
