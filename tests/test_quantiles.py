"""Exact order statistics against a sort, on columns longer than the sketch can tell apart."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nutriframe.operators.quantiles import exact_median, order_statistics


@pytest.mark.parametrize("n", [1, 2, 7, 60_001])
def test_ranks_equal_a_sort(spark, n):
    rng = np.random.default_rng(n)
    values = np.where(rng.random(n) < 0.3, 5.0, rng.normal(0, 10, n))
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    ranks = sorted({1, max(1, n // 4), (n + 1) // 2, n})
    assert order_statistics(df, "v", ranks) == {r: np.sort(values)[r - 1] for r in ranks}
    assert exact_median(df, "v") == (n, np.median(values))


def test_missing_values_do_not_count(spark):
    assert exact_median(spark.createDataFrame([(None,), (4.0,), (2.0,)], "v double"), "v") == (2, 3.0)
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") == (0, None)
