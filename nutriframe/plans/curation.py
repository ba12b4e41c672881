"""Curation: raw release tables to one validated row per branded product.

Rules, in order (each later rule sees the result of the earlier ones):

1. Attach the six nutrient measures (means of repeated readings) and drop
   products without a calorie value.
2. Label calories 'LOW' at or below the exact median of the remaining
   products, 'HIGH' above it.  The median is taken before any category or
   range rule.
3. Keep products whose category text equals a category-map key exactly and
   whose code has a named food group.
4. Missing protein, carbohydrates, fats, sugars and fiber become 0.
5. Quarantine products with more than 1000 kcal or more than 100 g of a
   nutrient per 100 g (negative values stay).
6. Raise carbohydrates to the largest of carbohydrates, sugars and fiber.

Descriptions come from the branded-type food records; ingredient text loses
its label prefixes; missing brand and sub-brand become '' and a missing
serving size 0.

Plan shape: the measurement table is scanned once (filtered to six ids in
the scan) and aggregated per product; the narrow per-product table of
products with calories is written once to the shared folder, so the median
and the final plan read it instead of re-scanning measurements.  The wide
text columns join back only for the rows that survive the rules.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.functions.labels import calorie_class
from nutriframe.functions.text import blank_if_null, strip_ingredient_labels
from nutriframe.operators.nutrients import MEASURE_NAMES, NUTRIENT_MEASURES, product_pivot, resolve_measure_ids
from nutriframe.operators.quantiles import exact_median
from nutriframe.session import dimension, materialize
from nutriframe.sources.release import Release

CALORIE_LIMIT = 1000.0
NUTRIENT_LIMIT = 100.0

CURATED_COLUMNS = (
    "fdc_id",
    "brand_owner",
    "brand_name",
    "subbrand_name",
    "gtin_upc",
    "ingredients",
    "serving_size",
    "serving_size_unit",
    "branded_food_category",
    "description",
    "publication_date",
    "modified_date",
    "available_date",
    "market_country",
    "discontinued_date",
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

MODEL_COLUMNS = (
    "fdc_id",
    "publication_date",
    "modified_date",
    "available_date",
    "market_country",
    "discontinued_date",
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

MODEL_TEXT_COLUMNS = ("modified_date", "available_date", "market_country", "discontinued_date")


def branded_descriptions(branded_food: DataFrame, food: DataFrame) -> DataFrame:
    """Each branded product with the description and publication date of its branded-type food record."""
    desc = food.where(F.col("data_type") == "branded_food").select("fdc_id", "description", "publication_date")
    return branded_food.select("fdc_id").join(desc, "fdc_id", "left")


def clean_ingredients(branded_food: DataFrame) -> DataFrame:
    """Ingredient text without label prefixes; missing text becomes ''."""
    return branded_food.select("fdc_id", strip_ingredient_labels(F.col("ingredients")).alias("ingredients"))


def category_groups_lookup(category_map: DataFrame, food_groups: DataFrame) -> DataFrame:
    """Category text to group code and name, only for codes with a named group."""
    named = food_groups.where(F.col("category_groups").isNotNull())
    return category_map.join(F.broadcast(named), "category_groups_num", "inner").select(
        "branded_food_category", "category_groups_num", "category_groups"
    )


def plausible(calories: str = "calories") -> F.Column:
    """The plausibility rule of step 5."""
    cond = F.col(calories) <= F.lit(CALORIE_LIMIT)
    for m in NUTRIENT_MEASURES:
        cond = cond & (F.col(m) <= F.lit(NUTRIENT_LIMIT))
    return cond


def offences() -> F.Column:
    """Names of the columns breaking the plausibility rule, in column order."""
    flags = [F.when(F.col("calories") > F.lit(CALORIE_LIMIT), F.lit("calories"))]
    flags += [F.when(F.col(m) > F.lit(NUTRIENT_LIMIT), F.lit(m)) for m in NUTRIENT_MEASURES]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


class Curation:
    """The curation of one release, built lazily step by step.

    Attributes are DataFrames (or scalars) for each stage; each is computed
    on first use and shared by the later stages.
    """

    def __init__(self, release: Release):
        self.release = release

    @cached_property
    def measure_ids(self) -> dict[str, int]:
        return resolve_measure_ids(self.release.nutrient)

    @cached_property
    def pivot(self) -> DataFrame:
        """One row per measured food with six mean measures."""
        return product_pivot(self.release.food_nutrient, self.measure_ids)

    @cached_property
    def priced(self) -> DataFrame:
        """Step 1: branded products with a calorie value, narrow, written once."""
        products = self.release.branded_food.select("fdc_id", "branded_food_category")
        joined = products.join(self.pivot, "fdc_id", "inner").where(F.col("calories").isNotNull())
        return materialize(joined, "priced_products")

    @cached_property
    def median(self) -> tuple[int, float | None]:
        """(number of priced products, their exact median calories)."""
        return exact_median(self.priced, "calories")

    @cached_property
    def classified(self) -> DataFrame:
        """Step 2: priced products with their calorie class."""
        _, med = self.median
        return self.priced.withColumn(
            "calories_category", calorie_class(F.col("calories"), F.lit(med).cast("double"))
        )

    @cached_property
    def lookup(self) -> DataFrame:
        """Category text to named group; a fixed-size dimension, broadcast after a size check."""
        return dimension(category_groups_lookup(self.release.category_map, self.release.food_groups))

    @cached_property
    def grouped(self) -> DataFrame:
        """Step 3: products whose category maps to a named group (before the zero fill)."""
        return self.classified.join(self.lookup, "branded_food_category", "inner")

    @cached_property
    def filled(self) -> DataFrame:
        """Step 4: missing nutrient measures set to 0."""
        return self.grouped.fillna(0.0, subset=list(NUTRIENT_MEASURES))

    @cached_property
    def implausible(self) -> DataFrame:
        """Step 5, the removed side: rows breaking the plausibility rule, with reasons."""
        return self.filled.where(~plausible()).select(
            "fdc_id", "calories", *NUTRIENT_MEASURES, offences().alias("reasons")
        )

    @cached_property
    def repaired(self) -> DataFrame:
        """Steps 5 and 6: plausible rows, carbohydrates raised to sugars and fiber."""
        kept = self.filled.where(plausible())
        return kept.withColumn("carbohydrates_before", F.col("carbohydrates")).withColumn(
            "carbohydrates", F.greatest("carbohydrates", "sugars", "fiber")
        )

    @cached_property
    def curated(self) -> DataFrame:
        """The curated table: surviving rows with descriptions and cleaned text."""
        bf = self.release.branded_food
        wide = bf.select(
            "fdc_id",
            "brand_owner",
            blank_if_null(F.col("brand_name")).alias("brand_name"),
            blank_if_null(F.col("subbrand_name")).alias("subbrand_name"),
            "gtin_upc",
            "ingredients",
            F.coalesce(F.col("serving_size"), F.lit(0.0)).alias("serving_size"),
            "serving_size_unit",
            "modified_date",
            "available_date",
            "market_country",
            "discontinued_date",
        )
        desc = self.release.food.where(F.col("data_type") == "branded_food").select(
            "fdc_id", "description", "publication_date"
        )
        rows = self.repaired.drop("carbohydrates_before").join(wide, "fdc_id", "inner").join(desc, "fdc_id", "left")
        return rows.withColumn("ingredients", strip_ingredient_labels(F.col("ingredients"))).select(*CURATED_COLUMNS)

    @cached_property
    def model_table(self) -> DataFrame:
        """Complete rows and the fifteen columns every model reads.

        Products without a branded description are dropped; missing text
        becomes ''; a literal 'NA' counts as missing and drops the row.
        """
        df = self.curated.select(*MODEL_COLUMNS).where(F.col("publication_date").isNotNull())
        df = df.select(
            *[
                blank_if_null(F.col(c)).alias(c) if c in MODEL_TEXT_COLUMNS else F.col(c)
                for c in MODEL_COLUMNS
            ]
        )
        text = [c for c in MODEL_COLUMNS if dict(df.dtypes)[c] == "string"]
        cond = F.lit(True)
        for c in text:
            cond = cond & (F.col(c) != F.lit("NA"))
        return df.where(cond).dropna()


def positional_category_map(categories: DataFrame, codes, food_groups: DataFrame) -> DataFrame:
    """Give the i-th distinct category (by appearance_rank) the i-th of ``codes``.

    ``codes`` is a list of group codes or a DataFrame (position, code) with
    positions 1..n.  A code list whose length differs from the number of
    categories is rejected, since a positional map is meaningless then.
    """
    spark = categories.sparkSession
    if not isinstance(codes, DataFrame):
        codes = spark.createDataFrame([(i + 1, int(c)) for i, c in enumerate(codes)], "position bigint, code int")
    n_categories, n_codes = categories.count(), codes.count()
    if n_categories != n_codes:
        raise ValueError(f"{n_codes} codes for {n_categories} categories")
    names = dimension(food_groups.select("category_groups_num", "category_groups"))
    mapped = categories.join(codes, categories["appearance_rank"] == codes["position"], "inner")
    return mapped.select(
        "branded_food_category", "appearance_rank", F.col("code").cast("int").alias("category_groups_num")
    ).join(names, "category_groups_num", "left").select(
        "branded_food_category", "appearance_rank", "category_groups_num", "category_groups"
    )


def nutrient_coverage(branded_food: DataFrame, pivot: DataFrame) -> DataFrame:
    """Per data source and market, how many branded products carry a reading of each measure.

    A product counts once per (data_source, market_country) however often
    its row repeats.  A measure is covered when the product's averaged
    reading is present (no measurement row, or a missing amount, is no
    reading), so the shares show where later zero-filling stands in for
    data the release does not have.  Both aggregations combine partially
    before their shuffle, so a market holding most products costs no more
    than the others.
    """
    products = branded_food.select("fdc_id", "data_source", "market_country").dropDuplicates()
    joined = products.join(pivot.select("fdc_id", *MEASURE_NAMES), "fdc_id", "left")
    n = F.count(F.lit(1))
    return joined.groupBy("data_source", "market_country").agg(
        n.alias("n_products"),
        *[(F.count(m) / n).alias(f"share_{m}") for m in MEASURE_NAMES],
    )
