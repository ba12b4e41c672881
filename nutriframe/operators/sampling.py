"""Reproducible samples and folds keyed on the seeded hash of the product id.

Nothing here depends on partitioning or row order: every draw is a pure
function of (seed, fdc_id), and "the m smallest draws" is resolved with
exact order statistics and a filter instead of a global sort into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.functions.hashing import DEFAULT_SEED, fold_of, seeded_hash
from nutriframe.operators.quantiles import order_statistics, smallest_rows
from nutriframe.session import materialize

N_FOLDS = 5


def with_draw(df: DataFrame, seed: int = DEFAULT_SEED, key: str = "fdc_id") -> DataFrame:
    """Add column ``_draw``, the seeded hash of ``key``."""
    return df.withColumn("_draw", seeded_hash(key, seed))


def exact_sample(df: DataFrame, fraction_denominator: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(n / fraction_denominator) rows: the smallest draws, ties by fdc_id."""
    drawn = materialize(with_draw(df, seed), "sample_candidates")
    n = drawn.count()
    m = n // fraction_denominator
    return smallest_rows(drawn, m, "_draw", "fdc_id").drop("_draw")


def assign_folds(df: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1 from the seeded hash of fdc_id."""
    return df.withColumn("fold", fold_of("fdc_id", n_folds, seed))


def training_complement(folds: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """(fold, fdc_id) for every row outside each fold: the training rows of that fold."""
    others = F.filter(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda f: f != F.col("fold"))
    return folds.select(F.explode(others).alias("fold"), "fdc_id")


def leading_half_sample(
    df: DataFrame, order_col: str = "branded_food_category", rate: float = 0.02, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A sample of the first half of the rows ordered by (order_col, fdc_id).

    The first floor(n/2) rows in that order form the pool; the sample is the
    floor(rate * n / 2) pool rows with the smallest draws, ties by fdc_id.
    The pool cut is found from per-category counts (one row per category,
    bounded by the category dictionary) and one exact order statistic on
    fdc_id inside the category where the cut falls.
    """
    base = materialize(df, "leading_half_input")
    n = base.count()
    half = n // 2
    m = math.floor(rate * n / 2)
    if half == 0 or m == 0:
        return base.limit(0)
    counts = base.groupBy(order_col).agg(F.count(F.lit(1)).alias("c")).collect()
    # Python compares str by code point, which is the byte order of UTF-8 text.
    ordered = sorted(counts, key=lambda r: (r[order_col] is not None, r[order_col] or ""))
    seen = 0
    cut_cat, cut_rank = None, None
    for row in ordered:
        if seen + row["c"] >= half:
            cut_cat, cut_rank = row[order_col], half - seen
            break
        seen += row["c"]
    inside = base.where(F.col(order_col).eqNullSafe(F.lit(cut_cat)))
    cut_id = order_statistics(inside, "fdc_id", [cut_rank])[cut_rank]
    key = F.col(order_col)
    if cut_cat is None:
        pool = base.where(key.isNull() & (F.col("fdc_id") <= F.lit(cut_id)))
    else:
        pool = base.where(
            key.isNull() | (key < F.lit(cut_cat)) | ((key == F.lit(cut_cat)) & (F.col("fdc_id") <= F.lit(cut_id)))
        )
    drawn = materialize(with_draw(pool, seed), "leading_half_pool")
    return smallest_rows(drawn, m, "_draw", "fdc_id").drop("_draw")
