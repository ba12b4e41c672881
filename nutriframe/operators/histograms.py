"""Round bin edges and histogram counts on shared edges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def round_step(lo: float, hi: float, n_bins: int = 10) -> float:
    """A round bin width (1, 2, 5 or 10 times a power of ten) near (hi - lo) / n_bins.

    The width starts at the power of ten U below the raw cell c and moves
    to 2U, 5U and 10U while each is closer to c by the weighted rule below
    (the weights 1.5 and 2.75 favour the smaller width).
    """
    cell = (hi - lo) / n_bins
    if hi == lo:
        cell = abs(lo) / n_bins or 1.0
    unit = 10.0 ** math.floor(math.log10(cell))
    step = unit
    if 2 * unit - cell < 1.5 * (cell - step):
        step = 2 * unit
    if 5 * unit - cell < 2.75 * (cell - step):
        step = 5 * unit
    if 10 * unit - cell < 1.5 * (cell - step):
        step = 10 * unit
    return step


def round_edges(lo: float, hi: float, n_bins: int = 10) -> list[float]:
    """Edges from floor(lo/step)*step to ceil(hi/step)*step by step."""
    step = round_step(lo, hi, n_bins)
    first = math.floor(lo / step)
    last = math.ceil(hi / step)
    start = first * step
    return [start + i * step for i in range(last - first + 1)]


def bin_index(value: F.Column, edges: list[float]) -> F.Column:
    """Right-closed bin of ``value`` on ``edges``; bin 1 also takes the lowest edge.

    Values below the first edge fall in bin 0, above the last in bin m + 1.
    The edges are a short literal array, so this stays a codegen'd
    expression with no join.
    """
    arr = F.array(*[F.lit(float(e)) for e in edges])
    below = F.size(F.filter(arr, lambda e: e < value))
    return (
        F.when(value < F.lit(float(edges[0])), F.lit(0))
        .when(below == 0, F.lit(1))
        .otherwise(below)
        .cast("int")
    )


def histogram(long_values: DataFrame, edges: list[float], names: list[str]) -> DataFrame:
    """Counts per (nutrient, bin) of a (nutrient, value) table on shared edges.

    ``names`` lists the nutrients that get a full row of bins.

    Bins 1..m always appear (empty ones with n = 0); the overflow bins 0 and
    m + 1 only when they hold values.
    """
    spark = long_values.sparkSession
    m = len(edges) - 1
    counts = (
        long_values.select("nutrient", bin_index(F.col("value"), edges).alias("bin"))
        .groupBy("nutrient", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if m > 0:
        grid = spark.createDataFrame(
            [(name, b) for name in names for b in range(1, m + 1)], "nutrient string, bin int"
        )
        full = grid.join(counts, ["nutrient", "bin"], "left").select(
            "nutrient", "bin", F.coalesce(F.col("n"), F.lit(0)).alias("n")
        )
        overflow = counts.where((F.col("bin") == 0) | (F.col("bin") > m))
        merged = full.unionByName(overflow)
    else:
        merged = counts
    arr = F.array(*[F.lit(float(e)) for e in edges])
    lower = F.when((F.col("bin") >= 1), F.element_at(arr, F.col("bin")))
    upper = F.when(F.col("bin") <= m, F.element_at(arr, F.col("bin") + 1))
    return merged.select("nutrient", "bin", lower.alias("lower"), upper.alias("upper"), F.col("n").cast("bigint"))
