"""Curation jobs: each takes a session and a release folder and returns a DataFrame.

These are the entry points a scheduler runs; the logic lives in
``nutriframe.plans.curation`` and ``nutriframe.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.operators import nutrients
from nutriframe.operators.quantiles import positions
from nutriframe.plans import curation as plan
from nutriframe.session import dimension, materialize
from nutriframe.sources.release import load_release


def _curation(spark: SparkSession, folder: str) -> plan.Curation:
    return plan.Curation(load_release(spark, folder))


def nutrient_ids_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The nutrient id behind each of the six measures; the first 'Energy' id wins."""
    return nutrients.measure_ids(load_release(spark, folder).nutrient)


def nutrient_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount of every (food, nutrient) pair, missing if any reading is missing."""
    return nutrients.nutrient_means(load_release(spark, folder).food_nutrient)


def repeated_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs measured more than once, with their spread, since curation averages them."""
    return nutrients.repeated_measurements(load_release(spark, folder).food_nutrient)


def orphan_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measured foods that are not branded products, with their food record type."""
    r = load_release(spark, folder)
    return nutrients.orphan_measurements(r.food_nutrient, r.branded_food, r.food)


def product_nutrient_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measured food with the six measure columns."""
    return _curation(spark, folder).pivot


def nutrient_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per data_source and market_country: products, and the share with a reading of each measure."""
    c = _curation(spark, folder)
    return plan.nutrient_coverage(c.release.branded_food, c.pivot)


def branded_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Each branded product's description and publication date."""
    r = load_release(spark, folder)
    return plan.branded_descriptions(r.branded_food, r.food)


def clean_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Ingredient text without label prefixes."""
    return plan.clean_ingredients(load_release(spark, folder).branded_food)


def category_groups_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Category text to named food group."""
    r = load_release(spark, folder)
    return plan.category_groups_lookup(r.category_map, r.food_groups)


def calorie_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median calories of branded products with calories: the class threshold."""
    n, med = _curation(spark, folder).median
    return spark.createDataFrame([(n, med)], "n_products bigint, median_calories double")


def calorie_classes(spark: SparkSession, folder: str) -> DataFrame:
    """HIGH/LOW label of every branded product with calories."""
    return _curation(spark, folder).classified.select("fdc_id", "calories", "calories_category")


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories of priced products in order of first appearance (lowest fdc_id)."""
    cats = (
        _curation(spark, folder)
        .priced.groupBy("branded_food_category")
        .agg(F.min("fdc_id").alias("first_fdc_id"), F.count(F.lit(1)).alias("n_products"))
    )
    ranked = positions(cats, ["first_fdc_id"], "category_order")
    return ranked.select(
        "branded_food_category", "first_fdc_id", F.col("position").alias("appearance_rank"), "n_products"
    )


def unmapped_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts whose priced products are lost at the category rule, and why."""
    c = _curation(spark, folder)
    counts = c.priced.groupBy("branded_food_category").agg(F.count(F.lit(1)).alias("n_products"))
    keys = dimension(c.release.category_map.select("branded_food_category", "category_groups_num"))
    named = dimension(c.release.food_groups.where(F.col("category_groups").isNotNull()).select("category_groups_num"))
    flagged = (
        counts.join(keys, "branded_food_category", "left")
        .join(named.withColumn("_named", F.lit(True)), "category_groups_num", "left")
        .where(F.col("_named").isNull())
    )
    reason = F.when(F.col("category_groups_num").isNull(), F.lit("absent")).otherwise(F.lit("no_group"))
    return flagged.select("branded_food_category", reason.alias("reason"), "n_products")


def missing_nutrient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many grouped products lacked each nutrient measure and were set to 0."""
    g = _curation(spark, folder).grouped
    aggs = [F.count(F.lit(1)).alias("n_products")]
    aggs += [F.count_if(F.col(m).isNull()).alias(m) for m in nutrients.NUTRIENT_MEASURES]
    wide = g.agg(*aggs)
    return wide.unpivot(["n_products"], list(nutrients.NUTRIENT_MEASURES), "measure", "n_missing").select(
        "measure", "n_products", "n_missing"
    )


def curated_products(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table, written to the shared folder and read back."""
    return materialize(_curation(spark, folder).curated, "curated_products")


def implausible_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products the plausibility rule removes, written apart from the curated table."""
    return materialize(_curation(spark, folder).implausible, "quarantined_products")


def carbohydrate_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Curated products whose carbohydrates were raised to their sugars or fiber."""
    rep = _curation(spark, folder).repaired
    return rep.where(F.col("carbohydrates_before") < F.greatest("sugars", "fiber")).select(
        "fdc_id",
        "carbohydrates_before",
        F.col("carbohydrates").alias("carbohydrates_after"),
        "sugars",
        "fiber",
    )


def all_nonzero_products(spark: SparkSession, folder: str) -> DataFrame:
    """Curated products whose five nutrient measures are all non-zero."""
    return nonzero_products(_curation(spark, folder))


def nonzero_products(c: plan.Curation) -> DataFrame:
    rep = c.repaired
    cond = F.lit(True)
    for m in nutrients.NUTRIENT_MEASURES:
        cond = cond & (F.col(m) != F.lit(0.0))
    return rep.where(cond).select(
        "fdc_id",
        *nutrients.NUTRIENT_MEASURES,
        "calories",
        "calories_category",
        "category_groups_num",
    )


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen-column model table, written once for repeated fits."""
    return materialize(_curation(spark, folder).model_table, "model_table")


def group_calorie_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products, high-calorie products and mean calories per food group."""
    cur = _curation(spark, folder).repaired
    return cur.groupBy("category_groups_num", "category_groups").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("calories_category") == "HIGH").alias("n_high"),
        F.avg("calories").alias("mean_calories"),
    )
