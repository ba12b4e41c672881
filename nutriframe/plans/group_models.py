"""Food-group classifiers: label = group code 1..7, features protein, fats, carbohydrates.

* Naive Bayes (multinomial, smoothing 1, 2, 3) is closed-form: per-class
  counts and feature sums, so one aggregation serves all folds and
  smoothings (``nutriframe.operators.bayes``).
* Logistic regression (multinomial, no penalty, 3/5/10 iterations) and
  random forests (3 or 5 trees of depth 3 or 5) are Spark ML pipelines
  searched with ``CrossValidator`` over the seeded hash folds
  (``foldCol``), fits running concurrently.  Codes are indexed to class
  positions for the estimators and mapped back, so predictions are always
  group codes, never shifted positions.

Scores are the weighted F1 of held-out predictions, averaged over folds
without weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.operators import bayes
from nutriframe.operators.sampling import N_FOLDS, assign_folds
from nutriframe.operators.scoring import weighted_f1
from nutriframe.session import materialize, work_folder

GROUP_FEATURES = ("protein", "fats", "carbohydrates")
SMOOTHINGS = (1.0, 2.0, 3.0)
LOGISTIC_ITERATIONS = (3, 5, 10)
FOREST_GRID = ((3, 3), (5, 3), (3, 5), (5, 5))  # (trees, depth) in listing order


def group_features(model_table: DataFrame) -> DataFrame:
    """Complete model rows: fdc_id, label (group code) and the three features."""
    cols = [*GROUP_FEATURES, "sugars", "fiber", "category_groups_num"]
    return model_table.dropna(subset=cols).select(
        "fdc_id", F.col("category_groups_num").cast("int").alias("label"), *GROUP_FEATURES
    )


def non_negative(rows: DataFrame) -> DataFrame:
    """Rows whose three features are all >= 0, as multinomial naive Bayes requires."""
    cond = F.lit(True)
    for f in GROUP_FEATURES:
        cond = cond & (F.col(f) >= 0)
    return rows.where(cond)


# Naive Bayes ---------------------------------------------------------------------------------


def bayes_parameters(rows: DataFrame, smoothings=SMOOTHINGS) -> DataFrame:
    """Class priors and feature weights fitted on all (non-negative) rows."""
    sums = bayes.class_sums(non_negative(rows), GROUP_FEATURES)
    return bayes.parameters(sums, GROUP_FEATURES, smoothings)


def bayes_predictions(rows: DataFrame, smoothings=SMOOTHINGS) -> DataFrame:
    """Predicted group of every non-negative row under each smoothing, from all-row fits."""
    nn = non_negative(rows)
    return bayes.predict(nn, bayes_parameters(rows, smoothings), GROUP_FEATURES)


def bayes_fold_predictions(rows: DataFrame, smoothings=SMOOTHINGS, seed: int = 42) -> DataFrame:
    """Held-out predictions: each fold scored by the model of the other folds.

    Per-(fold, class) sums are computed once; a fold's training sums are the
    sums over the other folds (a few rows per fold), so no training rows are
    copied.
    """
    nn = assign_folds(non_negative(rows), N_FOLDS, seed)
    per_fold = bayes.class_sums(nn, GROUP_FEATURES, ["fold"])
    others = F.filter(F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), lambda f: f != F.col("fold"))
    training = (
        per_fold.select("*", F.explode(others).alias("zfold"))
        .groupBy("zfold", "label")
        .agg(F.sum("n_c").alias("n_c"), *[F.sum(f"t_{f}").alias(f"t_{f}") for f in GROUP_FEATURES])
    )
    params = bayes.parameters(training, GROUP_FEATURES, smoothings, ["zfold"])
    pred = bayes.predict(nn.withColumn("zfold", F.col("fold")), params, GROUP_FEATURES, ["zfold"])
    return pred.withColumnRenamed("zfold", "fold")


def bayes_tuning(rows: DataFrame, smoothings=SMOOTHINGS, seed: int = 42) -> DataFrame:
    """Mean over folds of the held-out weighted F1, per smoothing."""
    pred = bayes_fold_predictions(rows, smoothings, seed)
    per_fold = weighted_f1(pred, ["smoothing", "fold"])
    return per_fold.groupBy("smoothing").agg(F.avg("weighted_f1").alias("mean_f1")).select(
        F.concat(F.lit("smoothing="), F.col("smoothing").cast("int").cast("string")).alias("setting"),
        "smoothing",
        "mean_f1",
    )


# Spark ML families ---------------------------------------------------------------------------


def _stages(estimator) -> list:
    return [VectorAssembler(inputCols=list(GROUP_FEATURES), outputCol="features"), estimator]


def _prepared(rows: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Rows with their label's index among all labels and a fold from 0 without gaps; the number of folds."""
    # Codes are zero-padded so text order equals numeric order.
    folded = assign_folds(rows, N_FOLDS, seed).withColumn("label_text", F.lpad(F.col("label").cast("string"), 6, "0"))
    filled = sorted(r["fold"] for r in folded.select("fold").distinct().collect())
    place = F.array_position(F.array(*[F.lit(f) for f in filled]), F.col("fold")) - 1
    folded = folded.withColumn("fold", place.cast("int"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label_index", stringOrderType="alphabetAsc")
    return indexer.fit(folded).transform(folded), len(filled)


def _estimator(family: str):
    if family == "logistic":
        est = LogisticRegression(
            featuresCol="features", labelCol="label_index", family="multinomial", regParam=0.0, elasticNetParam=0.0
        )
        grid = ParamGridBuilder().addGrid(est.maxIter, list(LOGISTIC_ITERATIONS)).build()
        names = [f"max_iter={m}" for m in LOGISTIC_ITERATIONS]
        return est, grid, names
    est = RandomForestClassifier(featuresCol="features", labelCol="label_index", seed=42)
    grid = [{est.numTrees: t, est.maxDepth: dpt} for t, dpt in FOREST_GRID]
    names = [f"trees={t},depth={dpt}" for t, dpt in FOREST_GRID]
    return est, grid, names


def cross_validate(rows: DataFrame, family: str, seed: int = 42, parallelism: int = 4):
    """Five-fold grid search of one family; returns (metrics rows, fitted CrossValidatorModel)."""
    est, grid, names = _estimator(family)
    prepared, n_folds = _prepared(rows, seed)
    data = materialize(prepared, f"{family}_cv_input")
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(
        estimator=Pipeline(stages=_stages(est)),
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=n_folds,
        foldCol="fold",
        parallelism=parallelism,
    )
    model = cv.fit(data)
    metrics = list(zip(names, [float(m) for m in model.avgMetrics]))
    return metrics, model, data


def decoded_predictions(model: PipelineModel, data: DataFrame) -> DataFrame:
    """Predictions of a fitted pipeline as group codes."""
    labels = data.schema["label_index"].metadata["ml_attr"]["vals"]
    out = model.transform(data)
    back = IndexToString(inputCol="prediction", outputCol="_code", labels=labels)
    return back.transform(out).select("fdc_id", "label", F.col("_code").cast("int").alias("predicted"))


def save_model(model, label: str, spark) -> str:
    """Write a fitted model to the shared folder and return its path."""
    path = work_folder(spark, label)
    model.write().save(path)
    return path
