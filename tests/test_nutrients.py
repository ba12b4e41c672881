"""Averages of measurements on built rows."""

from __future__ import annotations

import pytest

from nutriframe.operators import nutrients


@pytest.mark.parametrize("name", ["nutrient_means", "repeated_measurements"])
def test_tasks_do_not_grow_with_the_measurements(spark, monkeypatch, name):
    monkeypatch.setattr(nutrients, "ROWS_PER_TASK", 10, raising=False)
    rows = spark.range(400).selectExpr("id", "id div 4 as fdc_id", "id % 2 as nutrient_id", "double(id) as amount")
    grouped = getattr(nutrients, name)(rows)
    assert grouped.rdd.getNumPartitions() == 41
    assert {(r["n_rows"], r["n_ids"]) for r in grouped.collect()} == {(2, 2)} and grouped.count() == 200
