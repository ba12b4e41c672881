"""Food-group model jobs: features, naive Bayes, grid searches, refits and the leaderboard."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriframe.operators.scoring import weighted_f1
from nutriframe.plans import group_models as plan
from nutriframe.plans.curation import Curation
from nutriframe.session import materialize
from nutriframe.sources.release import load_release


def group_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete model rows with label and the three features, written once."""
    model_table = Curation(load_release(spark, folder)).model_table
    return materialize(plan.group_features(model_table), "group_rows")


def group_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with the group code as label and [protein, fats, carbohydrates] as features."""
    rows = group_rows(spark, folder)
    return rows.select("fdc_id", "label", F.array(*plan.GROUP_FEATURES).alias("features"))


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors and feature weights of naive Bayes for smoothing 1, 2 and 3."""
    return plan.bayes_parameters(group_rows(spark, folder))


def naive_bayes_group_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Group code predicted by each all-row naive Bayes model."""
    return plan.bayes_predictions(group_rows(spark, folder)).select("smoothing", "fdc_id", "label", "predicted")


def naive_bayes_weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted F1 and accuracy of the all-row naive Bayes predictions."""
    pred = plan.bayes_predictions(group_rows(spark, folder))
    return weighted_f1(pred, ["smoothing"]).select("smoothing", "weighted_f1", "accuracy")


def naive_bayes_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold weighted F1 of naive Bayes per smoothing."""
    return plan.bayes_tuning(group_rows(spark, folder)).select("setting", "mean_f1")


def _family_metrics(spark: SparkSession, rows: DataFrame, family: str):
    metrics, model, data = plan.cross_validate(rows, family)
    frame = spark.createDataFrame(metrics, "setting string, mean_f1 double")
    return frame, model, data


def logistic_group_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold weighted F1 of multinomial logistic regression after 3, 5 or 10 iterations."""
    return _family_metrics(spark, group_rows(spark, folder), "logistic")[0]


def forest_group_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold weighted F1 of random forests with 3 or 5 trees of depth 3 or 5."""
    return _family_metrics(spark, group_rows(spark, folder), "forest")[0]


def _best_flags(df: DataFrame, order: list[str]) -> DataFrame:
    """is_best marks each family's highest mean_f1, ties to the first listed setting."""
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("setting"))
    w = Window.partitionBy("family").orderBy(F.col("mean_f1").desc(), pos)
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def _tuning(spark: SparkSession, folder: str):
    rows = group_rows(spark, folder)
    nb = plan.bayes_tuning(rows).select(F.lit("naive_bayes").alias("family"), "setting", "mean_f1")
    # The two grid searches are independent jobs; submitting them together
    # keeps the executors busy while each waits on its own small stages.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr_run = pool.submit(_family_metrics, spark, rows, "logistic")
        rf_run = pool.submit(_family_metrics, spark, rows, "forest")
        lr, lr_model, lr_data = lr_run.result()
        rf, rf_model, rf_data = rf_run.result()
    table = nb.unionByName(lr.select(F.lit("logistic").alias("family"), "*")).unionByName(
        rf.select(F.lit("forest").alias("family"), "*")
    )
    order = [f"smoothing={int(s)}" for s in plan.SMOOTHINGS]
    order += [f"max_iter={m}" for m in plan.LOGISTIC_ITERATIONS]
    order += [f"trees={t},depth={d}" for t, d in plan.FOREST_GRID]
    table = materialize(_best_flags(table, order), "food_group_tuning")
    return rows, table, {"logistic": (lr_model, lr_data), "forest": (rf_model, rf_data)}


def food_group_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search of all three families; mean F1 per setting and each family's best, written out."""
    _, table, models = _tuning(spark, folder)
    for family, (model, _) in models.items():
        plan.save_model(model.bestModel, f"{family}_best_model", spark)
    return table.select("family", "setting", "mean_f1", "is_best")


def group_model_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's best setting refitted on all rows, with its predictions; models are saved."""
    rows, table, models = _tuning(spark, folder)
    best = {r["family"]: r["setting"] for r in table.where("is_best").collect()}
    parts = []
    smoothing = float(best["naive_bayes"].split("=")[1])
    nb = plan.bayes_predictions(rows, (smoothing,))
    parts.append(nb.select(F.lit("naive_bayes").alias("family"), F.lit(best["naive_bayes"]).alias("setting"),
                           "fdc_id", "label", "predicted"))
    for family, (model, data) in models.items():
        plan.save_model(model.bestModel, f"{family}_refit", spark)
        pred = plan.decoded_predictions(model.bestModel, data)
        parts.append(pred.select(F.lit(family).alias("family"), F.lit(best[family]).alias("setting"),
                                 "fdc_id", "label", "predicted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
