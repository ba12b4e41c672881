"""Combined model results recomputed from their parts: predictions and accuracies, the leaderboard, the k sweep."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from nutriframe.jobs import clustering
from nutriframe.plans import clustering as clusters
from tests.test_clustering import brute_silhouette


def test_sweep_scores_equal_brute_force(spark, small_folder):
    labels = clusters.sweep_assignments(clustering._model_table(spark, small_folder))
    scores = {(r["features"], r["k"]): r for r in clusters.sweep_scores(labels).collect()}
    assert set(scores) == {(name, k) for name, ks in clusters.SWEEP.items() for k in ks}
    found = defaultdict(list)
    for r in labels.collect():
        found[r["features"], r["k"]].append((r["cluster"], *(r[f] for f in clusters.FEATURE_SETS[r["features"]])))
    for key, rows in found.items():
        table = np.array(rows, float)
        assert scores[key]["n_clusters"] == len(set(table[:, 0]))
        assert scores[key]["silhouette_squared"] == pytest.approx(brute_silhouette(table[:, 1:], table[:, 0], "sq"), abs=1e-9)
        assert scores[key]["silhouette_manhattan"] == pytest.approx(brute_silhouette(table[:, 1:], table[:, 0], "l1"), abs=1e-9)
