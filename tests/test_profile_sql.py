"""Profile and sampling jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from nutriframe.jobs import profile as jobs
from nutriframe.jobs.reference_sql import reference_sql
from tests.compare import assert_same_rows, run_reference

PROFILE_JOBS = [
    "calorie_class_counts",
    "group_shares",
    "calorie_box_stats",
    "protein_round_breaks",
    "nutrient_histograms",
    "exact_sample",
    "scatter_views",
    "leading_half_sample",
    "fold_assignment",
    "training_complement",
]


@pytest.mark.parametrize("name", PROFILE_JOBS)
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, folder, reference_sql(name))


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_approx_median_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    row = jobs.approx_calorie_median(spark, folder).first()
    _, rows = run_reference(folder, reference_sql("calorie_classes"))
    values = sorted(r[1] for r in rows)
    n = len(values)
    assert row["n_products"] == n
    a = max(1, int(0.499 * n))
    b = min(n, -(-501 * n // 1000))
    assert values[a - 1] <= row["median_calories"] <= values[b - 1]


def test_profile_report_has_every_section(spark, small_folder):
    sections = {r["section"] for r in jobs.profile_report(spark, small_folder).select("section").distinct().collect()}
    assert sections == {"class_counts", "group_shares", "calorie_box", "nutrient_histograms", "scatter_views"}
