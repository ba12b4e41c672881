"""Nutrient measurements: resolving measure ids, averaging repeats, pivoting.

The measurement table is the largest in a release.  Everything here touches
it at most once per plan: the six measure ids are resolved first from the
fixed-size nutrient dictionary, so the scan carries an ``IN`` filter that
reaches the Parquet reader, and the pivot is one hash aggregation on
``fdc_id`` with partial (map-side) aggregation, so a product or nutrient
holding a large share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Measures of the curated table and the nutrient names that carry them.
MEASURES: tuple[tuple[str, str], ...] = (
    ("calories", "Energy"),
    ("protein", "Protein"),
    ("carbohydrates", "Carbohydrate, by difference"),
    ("fats", "Total lipid (fat)"),
    ("sugars", "Total Sugars"),
    ("fiber", "Fiber, total dietary"),
)

MEASURE_NAMES = tuple(m for m, _ in MEASURES)
NUTRIENT_MEASURES = MEASURE_NAMES[1:]

# Measurements that one task groups at a time.
ROWS_PER_TASK = 250_000


def measure_table(spark: SparkSession) -> DataFrame:
    """The six (measure, nutrient_name) pairs as a DataFrame."""
    return spark.createDataFrame(list(MEASURES), "measure string, nutrient_name string")


def measure_ids(nutrient: DataFrame) -> DataFrame:
    """One row per measure whose name occurs in the nutrient dictionary.

    ``nutrient_id`` is the lowest id carrying the name (several ids are named
    ``Energy``; the first wins), ``n_ids`` how many ids carry it.
    """
    spark = nutrient.sparkSession
    names = [n for _, n in MEASURES]
    by_name = (
        nutrient.where(F.col("name").isin(names))
        .groupBy("name")
        .agg(F.min("id").alias("nutrient_id"), F.count(F.lit(1)).alias("n_ids"))
    )
    return measure_table(spark).join(
        F.broadcast(by_name), F.col("nutrient_name") == F.col("name"), "inner"
    ).select("measure", "nutrient_name", "nutrient_id", "n_ids")


def resolve_measure_ids(nutrient: DataFrame) -> dict[str, int]:
    """Measure name to nutrient id, read from the (fixed-size) dictionary.

    The result has at most six entries; it becomes literal values in the
    measurement scan so the filter is pushed into the files.
    """
    return {r["measure"]: int(r["nutrient_id"]) for r in measure_ids(nutrient).collect()}


def mean_keeping_missing(amount: Column, n_null: Column, n_rows: Column) -> Column:
    """Arithmetic mean that is missing when any averaged amount is missing."""
    return F.when((n_rows > 0) & (n_null == 0), amount / n_rows)


def _dealt_by_pair(food_nutrient: DataFrame) -> DataFrame:
    """The measurements with all rows of a (fdc_id, nutrient_id) pair in one partition.

    That lets a distinct count per pair run without a second shuffle.  The number of partitions follows the
    number of rows, so that the groups a task holds in memory do not grow with the release.
    """
    parts = food_nutrient.count() // ROWS_PER_TASK + 1
    return food_nutrient.select("fdc_id", "nutrient_id", "id", "amount").repartition(parts, "fdc_id", "nutrient_id")


def nutrient_means(food_nutrient: DataFrame) -> DataFrame:
    """Per (fdc_id, nutrient_id): row count, distinct ids and the mean amount.

    Rows delivered twice count twice; one missing amount makes the mean
    missing.
    """
    return (
        _dealt_by_pair(food_nutrient)
        .groupBy("fdc_id", "nutrient_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.sum("amount").alias("_sum"),
            F.count_if(F.col("amount").isNull()).alias("_nulls"),
        )
        .select(
            "fdc_id",
            "nutrient_id",
            "n_rows",
            "n_ids",
            mean_keeping_missing(F.col("_sum"), F.col("_nulls"), F.col("n_rows")).alias("mean_amount"),
        )
    )


def repeated_measurements(food_nutrient: DataFrame) -> DataFrame:
    """Product-nutrient pairs measured more than once, with the spread of amounts."""
    return (
        _dealt_by_pair(food_nutrient)
        .groupBy("fdc_id", "nutrient_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.count_if(F.col("amount").isNull()).alias("n_null"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(F.col("n_rows") > 1)
    )


def product_pivot(food_nutrient: DataFrame, ids: dict[str, int]) -> DataFrame:
    """One row per food with a reading of any measure id; six mean columns.

    Other nutrient ids (including the later ``Energy`` ids) are filtered out
    in the scan.  Each measure is averaged over all of its rows, missing if
    any of them is missing or if the food has no row for it.
    """
    wanted = [m for m in MEASURE_NAMES if m in ids]
    if not wanted:
        schema = "fdc_id bigint, " + ", ".join(f"{m} double" for m in MEASURE_NAMES)
        return food_nutrient.sparkSession.createDataFrame([], schema)
    rows = food_nutrient.select("fdc_id", "nutrient_id", "amount").where(
        F.col("nutrient_id").isin([ids[m] for m in wanted])
    )
    aggs = []
    for m in wanted:
        hit = F.col("nutrient_id") == F.lit(ids[m])
        aggs += [
            F.sum(F.when(hit, F.col("amount"))).alias(f"_{m}_sum"),
            F.count_if(hit).alias(f"_{m}_rows"),
            F.count_if(hit & F.col("amount").isNull()).alias(f"_{m}_nulls"),
        ]
    grouped = rows.groupBy("fdc_id").agg(*aggs)
    cols = [F.col("fdc_id")]
    for m in MEASURE_NAMES:
        if m in ids:
            cols.append(
                mean_keeping_missing(
                    F.col(f"_{m}_sum"), F.col(f"_{m}_nulls"), F.col(f"_{m}_rows")
                ).alias(m)
            )
        else:
            cols.append(F.lit(None).cast("double").alias(m))
    return grouped.select(*cols)


def orphan_measurements(food_nutrient: DataFrame, branded_food: DataFrame, food: DataFrame) -> DataFrame:
    """Foods measured in food_nutrient that are not branded products.

    The measurement counts are aggregated first (one row per fdc_id), so the
    anti join and the lookup of the food record work on distinct ids.
    """
    counts = food_nutrient.groupBy("fdc_id").agg(F.count(F.lit(1)).alias("n_rows"))
    orphans = counts.join(branded_food.select("fdc_id"), "fdc_id", "left_anti")
    return orphans.join(food.select("fdc_id", "data_type"), "fdc_id", "left").select(
        "fdc_id", "n_rows", "data_type"
    )
