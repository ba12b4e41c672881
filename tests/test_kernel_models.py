"""Kernel SVMs, calorie forests, food-group regression and the release scan on small built rows."""

from __future__ import annotations

import math
import os
import threading

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from nutriframe.operators import forests
from nutriframe.operators.forests import grow_tree
from nutriframe.operators.tree_votes import with_votes
from nutriframe.plans.group_models import cross_validate
from nutriframe.session import checkpoint_root, materialize, remove_work


def _points(spark, n=120, constant=None, rings=False):
    """Two rings in (protein, fats), or classes split at a protein of 10."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        turn, outer = rng.uniform(0, 2 * math.pi), i % 2
        a, b = (3 * outer + 1) * math.cos(turn), (3 * outer + 1) * math.sin(turn)
        values = [a, b, *rng.uniform(0, 0.01, 3)] if rings else [*rng.uniform(1, 20, 5)]
        if constant is not None:
            values[constant] = 0.1
        high = bool(outer) if rings else values[0] > 10
        rows.append((i, i % 5, "HIGH" if high else "LOW", *map(float, values)))
    return spark.createDataFrame(rows, "fdc_id long, fold int, label string, protein double, fats double, carbohydrates double, sugars double, fiber double")


def _accuracy(rows):
    return sum(r["actual"] == r["predicted"] for r in rows) / len(rows)


def test_each_tree_has_one_vote(spark):
    """Rows of equal features with mixed labels leave no leaf pure."""
    rng = np.random.default_rng(9)
    rows = [(int(x), int(y), float(rng.random() < 0.35 + 0.05 * x)) for x, y in rng.integers(0, 4, (300, 2))]
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(spark.createDataFrame(rows, "x int, y int, label double"))
    forest = RandomForestClassifier(numTrees=25, maxDepth=8, featureSubsetStrategy="1", seed=4).fit(data)
    got = {(r["x"], r["y"]): r["high"] for r in with_votes(forest, data, "high").collect()}
    assert got == {(x, y): sum(tree.predict(Vectors.dense(x, y)) for tree in forest.trees) for x, y in got}
    shares = {(r["x"], r["y"]): r["prediction"] for r in forest.transform(data).collect()}
    assert any((2 * votes > 25) != shares[cell] for cell, votes in got.items())


def test_regression_has_one_class_per_label_and_skips_empty_folds(spark):
    rows = spark.createDataFrame([(i, 1 + i % 3, float(i % 3), 1.0, 2.0) for i in range(12)], "fdc_id long, label int, protein double, fats double, carbohydrates double")
    _, model, _ = cross_validate(rows, "logistic")
    assert model.bestModel.stages[-1].numClasses == 3


def test_clean_up_leaves_no_files(spark):
    materialize(spark.range(3).toDF("n"), "left_over")
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "nutriframe", spark.sparkContext.applicationId)
    assert os.path.isdir(folder)
    remove_work(spark)
    assert not os.path.exists(folder)


def test_trees_find_every_class_and_cut_between_the_values():
    x = np.array([1.0, 2.0, 2.0, 5.0, 6.0, 9.0] * 20)
    high = (x > 2) & (x < 9)
    values, ranks = np.unique(x, return_inverse=True)
    tree = grow_tree([values], ranks[None], high, 1, np.random.default_rng(1))
    assert sorted(tree.threshold[tree.feature >= 0]) == [3.5, 7.5]
    assert tree.votes(np.array([[0.0, 3.4, 3.6, 7.4, 7.6]])).tolist() == [False, False, True, True, False]


def test_only_cuts_next_to_another_class_are_scored(monkeypatch):
    scored, purity = [], forests._purity
    monkeypatch.setattr(forests, "_purity", lambda high, n: scored.append(len(n)) or purity(high, n))
    x = np.arange(1000.0)
    tree = grow_tree([x], np.arange(1000)[None], x >= 500, 1, np.random.default_rng(2))
    assert max(scored) == 1
    assert tree.votes(np.array([[400.0, 600.0]])).tolist() == [False, True]
