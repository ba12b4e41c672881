"""Food-group models: closed-form naive Bayes against SQL, fitted families by invariants."""

from __future__ import annotations

import pytest

from nutriframe.jobs import group_models as jobs
from nutriframe.jobs.reference_sql import reference_sql
from tests.compare import assert_same_rows

EXACT_JOBS = [
    "group_model_features",
    "naive_bayes_parameters",
    "naive_bayes_group_predictions",
    "naive_bayes_weighted_f1",
    "naive_bayes_tuning",
]


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql(name))


def test_tuning_and_refit_invariants(spark, small_folder):
    table = jobs.food_group_tuning(spark, small_folder).collect()
    assert len(table) == 10
    assert all(0.0 <= r["mean_f1"] <= 1.0 for r in table)
    for family in ("naive_bayes", "logistic", "forest"):
        assert sum(r["is_best"] for r in table if r["family"] == family) == 1
    refit = jobs.group_model_refit(spark, small_folder)
    codes = {r["predicted"] for r in refit.select("predicted").distinct().collect()}
    assert codes <= set(range(1, 8))
