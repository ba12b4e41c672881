"""Profile jobs over the curated table of a release folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.operators import sampling
from nutriframe.plans import profile as plan
from nutriframe.plans.curation import Curation
from nutriframe.session import materialize
from nutriframe.sources.release import load_release

PROFILE_COLUMNS = (
    "fdc_id",
    "branded_food_category",
    "category_groups_num",
    "category_groups",
    "calories",
    "calories_category",
    "protein",
    "carbohydrates",
    "fats",
    "sugars",
    "fiber",
)


def curated_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The curated rows with their class, group and measures (no text columns)."""
    return Curation(load_release(spark, folder)).repaired.select(*PROFILE_COLUMNS)


def calorie_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated products per calorie class."""
    return plan.class_counts(curated_measures(spark, folder))


def group_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Count, percent and printable label per food group."""
    return plan.group_shares(curated_measures(spark, folder))


def calorie_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey box statistics of curated calories (exact)."""
    return plan.box_stats(spark, curated_measures(spark, folder), "calories")


def approx_calorie_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of curated calories with sketch hinges, for very large catalogues."""
    return plan.approx_box_stats(spark, curated_measures(spark, folder), "calories")


def approx_calorie_median(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median of priced products' calories (rank error at most 0.01% of n)."""
    priced = Curation(load_release(spark, folder)).priced
    row = priced.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("calories", 0.5, 10_000).alias("m")
    ).first()
    med = float(row["m"]) if row["m"] is not None else None
    return spark.createDataFrame([(row["n"], med)], "n_products bigint, median_calories double")


def protein_round_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """About ten round histogram edges from the range of curated protein."""
    return plan.edges_frame(spark, plan.protein_edges(curated_measures(spark, folder)))


def nutrient_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Bin counts of the five nutrients' positive values on the shared protein edges."""
    cur = materialize(curated_measures(spark, folder), "curated_measures")
    return plan.nutrient_histograms(cur, plan.protein_edges(cur))


def exact_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one percent of curated products, by the seeded hash."""
    return plan.one_percent_sample(curated_measures(spark, folder))


def scatter_views(spark: SparkSession, folder: str) -> DataFrame:
    """Six x-y-colour views of the one-percent sample."""
    return plan.scatter_views(plan.one_percent_sample(curated_measures(spark, folder)))


def leading_half_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Two percent of the first half of the non-zero products in category order."""
    from nutriframe.jobs.curation import nonzero_products

    c = Curation(load_release(spark, folder))
    nonzero = nonzero_products(c).join(c.repaired.select("fdc_id", "branded_food_category"), "fdc_id")
    sample = sampling.leading_half_sample(nonzero)
    return sample.select(
        "fdc_id", "branded_food_category", "protein", "fats", "carbohydrates", "sugars", "fiber", "calories_category"
    )


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Fold 0..4 of every non-zero product from the seeded hash."""
    from nutriframe.jobs.curation import nonzero_products

    c = Curation(load_release(spark, folder))
    return sampling.assign_folds(nonzero_products(c).select("fdc_id")).select("fdc_id", "fold")


def training_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of each fold: every non-zero product outside it."""
    return sampling.training_complement(fold_assignment(spark, folder))


def profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """All profiles of one curation in one run, as a long (section, key, metric, value) table.

    The curated measures are written once and every profile reads them.
    """
    cur = materialize(curated_measures(spark, folder), "curated_measures")
    parts = []
    cc = plan.class_counts(cur)
    parts.append(cc.select(F.lit("class_counts").alias("section"), F.col("calories_category").alias("key"),
                           F.lit("n").alias("metric"), F.col("n").cast("double").alias("value")))
    gs = plan.group_shares(cur)
    for metric in ("n", "percent"):
        parts.append(gs.select(F.lit("group_shares").alias("section"), F.col("label").alias("key"),
                               F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value")))
    box = plan.box_stats(spark, cur, "calories")
    box_cols = [c for c in box.columns]
    parts.append(box.select(F.lit("calorie_box").alias("section"), F.lit("calories").alias("key"),
                            F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in box_cols]),
                                                        F.array(*[F.col(c).cast("double") for c in box_cols])))
                            .alias("metric", "value")))
    hist = plan.nutrient_histograms(cur, plan.protein_edges(cur))
    parts.append(hist.select(F.lit("nutrient_histograms").alias("section"),
                             F.concat_ws(":", "nutrient", F.col("bin").cast("string")).alias("key"),
                             F.lit("n").alias("metric"), F.col("n").cast("double").alias("value")))
    views = plan.scatter_views(plan.one_percent_sample(cur))
    for metric in ("x", "y"):
        parts.append(views.select(F.lit("scatter_views").alias("section"),
                                  F.concat_ws(":", F.col("view").cast("string"), F.col("fdc_id").cast("string"),
                                              "y_name", F.coalesce("colour", F.lit(""))).alias("key"),
                                  F.lit(metric).alias("metric"), F.col(metric).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
