"""Profiles of the curated table: the tables behind the bar, pie, box, histogram and scatter charts.

Every profile is an aggregation whose result is small (a class, a group, a
bin, a one-percent sample); the only scalars that reach the Spark driver are
counts, order statistics and the handful of bin edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriframe.functions.labels import share_label
from nutriframe.operators.histograms import histogram, round_edges
from nutriframe.operators.nutrients import NUTRIENT_MEASURES
from nutriframe.operators.quantiles import half_rank_needs, order_statistics, value_at_half_rank
from nutriframe.operators.sampling import exact_sample

BOX_SCHEMA = (
    "n bigint, lower_whisker double, lower_hinge double, median double, upper_hinge double, "
    "upper_whisker double, n_low_outliers bigint, n_high_outliers bigint"
)

SAMPLE_COLUMNS = (
    "fdc_id",
    "carbohydrates",
    "fats",
    "protein",
    "sugars",
    "fiber",
    "calories_category",
    "category_groups",
)

# Scatter views of the sample: (view, y column, colour column); x is carbohydrates.
SCATTER_VIEWS = (
    (1, "fats", "calories_category"),
    (2, "protein", "calories_category"),
    (3, "fats", "category_groups"),
    (4, "protein", "category_groups"),
    (5, "sugars", "category_groups"),
    (6, "fiber", "category_groups"),
)


def class_counts(curated: DataFrame) -> DataFrame:
    """Rows per calorie class."""
    return curated.groupBy("calories_category").agg(F.count(F.lit(1)).alias("n"))


def group_shares(curated: DataFrame) -> DataFrame:
    """Count, percent of all rows and a printable label per food group.

    The total is summed over the aggregated rows (one per group), so the
    window runs over a handful of rows, not the products.
    """
    counts = curated.groupBy("category_groups_num", "category_groups").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    pct = (F.lit(100.0) * F.col("n") / total).alias("percent")
    shares = counts.select("category_groups_num", "category_groups", "n", pct)
    return shares.withColumn("label", share_label(F.col("category_groups"), F.col("percent")))


def _whiskers(x: DataFrame, lower_hinge: float, upper_hinge: float) -> tuple[float, float, int, int]:
    spread = upper_hinge - lower_hinge
    lo_fence = lower_hinge - 1.5 * spread
    hi_fence = upper_hinge + 1.5 * spread
    v = F.col("x")
    row = x.agg(
        F.min(F.when(v >= F.lit(lo_fence), v)).alias("lw"),
        F.max(F.when(v <= F.lit(hi_fence), v)).alias("uw"),
        F.count_if(v < F.lit(lo_fence)).alias("lo"),
        F.count_if(v > F.lit(hi_fence)).alias("hi"),
    ).first()
    return row["lw"], row["uw"], row["lo"], row["hi"]


def box_stats(spark: SparkSession, values: DataFrame, column: str = "calories") -> DataFrame:
    """Tukey box statistics: hinges at ranks h and n+1-h with h = floor((n+3)/2)/2.

    A half rank is the mean of its two neighbours.  Whiskers are the most
    extreme values within 1.5 box heights of the hinges; the outlier
    counts are the values beyond them.
    """
    x = values.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    n = x.count()
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, 0, 0)], BOX_SCHEMA)
    h2 = (n + 3) // 2
    ranks2 = {"lower": h2, "median": n + 1, "upper": 2 * (n + 1) - h2}
    needed = sorted({r for r2 in ranks2.values() for r in half_rank_needs(r2)})
    stats = order_statistics(x, "x", needed, n)
    lh = value_at_half_rank(stats, ranks2["lower"])
    med = value_at_half_rank(stats, ranks2["median"])
    uh = value_at_half_rank(stats, ranks2["upper"])
    lw, uw, n_lo, n_hi = _whiskers(x, lh, uh)
    return spark.createDataFrame([(n, lw, lh, med, uh, uw, n_lo, n_hi)], BOX_SCHEMA)


def approx_box_stats(spark: SparkSession, values: DataFrame, column: str = "calories", accuracy: int = 10_000) -> DataFrame:
    """Box statistics with sketch-based hinges and median (rank error below 0.01% of n).

    The count, whiskers and outlier counts are exact for the returned hinges.
    """
    x = values.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    n = x.count()
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, 0, 0)], BOX_SCHEMA)
    h2 = (n + 3) // 2
    ranks = [h2 / 2.0, (n + 1) / 2.0, (2 * (n + 1) - h2) / 2.0]
    probs = [min(1.0, max(0.0, r / n)) for r in ranks]
    lh, med, uh = x.agg(F.percentile_approx("x", probs, accuracy).alias("q")).first()["q"]
    lw, uw, n_lo, n_hi = _whiskers(x, lh, uh)
    return spark.createDataFrame([(n, lw, float(lh), float(med), float(uh), uw, n_lo, n_hi)], BOX_SCHEMA)


def protein_edges(curated: DataFrame, column: str = "protein") -> list[float]:
    """About ten round edges spanning the column's range (zeros and negatives included)."""
    row = curated.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return []
    return round_edges(float(row["lo"]), float(row["hi"]))


def edges_frame(spark: SparkSession, edges: list[float]) -> DataFrame:
    return spark.createDataFrame([(i, float(e)) for i, e in enumerate(edges)], "edge_index int, edge double")


def nutrient_histograms(curated: DataFrame, edges: list[float]) -> DataFrame:
    """Bin counts of the positive values of the five nutrients on shared edges."""
    long_values = curated.select(*NUTRIENT_MEASURES).unpivot(
        [], list(NUTRIENT_MEASURES), "nutrient", "value"
    ).where(F.col("value") > 0)
    if not edges:
        return curated.sparkSession.createDataFrame([], "nutrient string, bin int, lower double, upper double, n bigint")
    return histogram(long_values, edges, list(NUTRIENT_MEASURES))


def one_percent_sample(curated: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly floor(n/100) curated rows chosen by the seeded hash."""
    return exact_sample(curated.select(*SAMPLE_COLUMNS), 100, seed)


def scatter_views(sample: DataFrame) -> DataFrame:
    """Six (x, y, colour) views per sample row; x is always carbohydrates."""
    views = F.array(
        *[
            F.struct(
                F.lit(view).alias("view"),
                F.lit(y).alias("y_name"),
                F.col(y).alias("y"),
                F.col(colour).alias("colour"),
            )
            for view, y, colour in SCATTER_VIEWS
        ]
    )
    return sample.select("fdc_id", F.col("carbohydrates").alias("x"), F.explode(views).alias("v")).select(
        F.col("v.view").alias("view"),
        "fdc_id",
        "x",
        F.col("v.y_name").alias("y_name"),
        F.col("v.y").alias("y"),
        F.col("v.colour").alias("colour"),
    )
