"""Silhouettes against brute force, k-means laws, and the group silhouettes against SQL."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from nutriframe.jobs import clustering as jobs
from nutriframe.operators.silhouette import manhattan_silhouette, squared_silhouette
from nutriframe.plans import clustering as plan
from tests.compare import assert_same_rows


def brute_silhouette(x: np.ndarray, labels: np.ndarray, metric: str) -> float:
    n = len(x)
    scores = []
    for i in range(n):
        d = np.abs(x - x[i]).sum(1) if metric == "l1" else ((x - x[i]) ** 2).sum(1)
        own = labels == labels[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        others = [d[labels == c].mean() for c in set(labels.tolist()) if c != labels[i]]
        if not others:
            scores.append(0.0)
            continue
        b = min(others)
        scores.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_manhattan_worked_example(spark):
    pts = spark.createDataFrame([(0, 1, 0, 0.0), (0, 2, 0, 2.0), (0, 3, 1, 10.0)], "scheme int, fdc_id bigint, cluster int, x double")
    row = manhattan_silhouette(pts, ["x"], 2).first()
    assert row["silhouette"] == pytest.approx((0.8 + 0.75 + 0.0) / 3)


@pytest.mark.parametrize("metric", ["l1", "sq"])
def test_silhouettes_equal_brute_force(spark, metric):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(0, 5, size=(60, 3)), 1)
    x[10:20] = x[10]  # repeated points stay separate points
    labels = rng.integers(0, 4, size=60)
    labels[59] = 5  # a cluster with a single row
    rows = [(0, i, int(labels[i]), *map(float, x[i])) for i in range(60)]
    pts = spark.createDataFrame(rows, "scheme int, fdc_id bigint, cluster int, a double, b double, c double")
    if metric == "l1":
        got = manhattan_silhouette(pts, ["a", "b", "c"], 6).first()["silhouette"]
    else:
        got = squared_silhouette(pts, ["a", "b", "c"]).first()["silhouette"]
    assert got == pytest.approx(brute_silhouette(x, labels, metric), rel=1e-9, abs=1e-12)


def test_kmeans_rows_take_nearest_centre(spark, small_folder):
    rows = jobs.kmeans_assign(spark, small_folder).collect()
    centres = {tuple(r["center"]) for r in rows}
    assert 1 <= len(centres) <= 3
    table = jobs._model_table(spark, small_folder).select("fdc_id", "sugars", "fiber").collect()
    feats = {r["fdc_id"]: (r["sugars"], r["fiber"]) for r in table}
    for r in rows:
        x = np.array(feats[r["fdc_id"]])
        dists = [((x - np.array(c)) ** 2).sum() for c in centres]
        assert ((x - np.array(r["center"])) ** 2).sum() <= min(dists) + 1e-9


def test_cluster_sizes_cover_rows(spark, small_folder):
    n = jobs._model_table(spark, small_folder).count()
    sizes = jobs.cluster_sizes(spark, small_folder).collect()
    for (features, k), group in itertools.groupby(sorted(sizes, key=lambda r: (r["features"], r["k"])), key=lambda r: (r["features"], r["k"])):
        group = list(group)
        assert sum(r["n"] for r in group) == n
        assert len(group) <= k


def test_a_sweep_passes_over_its_rows_once_per_iteration_for_all_k(spark, monkeypatch):
    """The centres are those of a ``KMeans`` fit for each k."""
    rng = np.random.default_rng(4)
    rows = [(i, *map(float, rng.uniform(0, 50, 5))) for i in range(400)]
    table = spark.createDataFrame(rows, "fdc_id long, protein double, fats double, carbohydrates double, sugars double, fiber double")
    passes, moved = [], plan.moved_centres
    monkeypatch.setattr(plan, "moved_centres", lambda *a: passes.append(1) or moved(*a))
    written = plan.materialize(table, "rows")
    centres = plan.sweep_centres(written, 42, 4)
    assert 0 < len(passes) <= plan.MAX_ITER
    for scheme in (1, 9):
        name, k = plan.PLAN[scheme]
        alone = {tuple(r["center"]) for r in plan.fit_assign(written, plan.FEATURE_SETS[name], k).select("center").distinct().collect()}
        assert np.allclose(sorted(alone), sorted(map(tuple, centres[scheme])))
