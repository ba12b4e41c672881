"""Food groups for product categories that the category map lacks.

A category that is only spelled differently from a map key takes that key's code.  For the others, each
product gets a group from a classifier over its description, ingredients and nutrients, taught by the
products of mapped categories, and the category takes the group predicted most often.

Everything known about a product becomes a word: parts of its description, its ingredients, and each
nutrient with its order of magnitude.  A product that lacks something just has fewer words, so that none is
left out.  Words are hashed to a fixed number of features, whatever the catalogue's vocabulary; that is done
once, before the passes of the fits.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.functions.hashing import fold_of
from nutriframe.functions.text import ingredient_set
from nutriframe.operators.nutrients import MEASURE_NAMES
from nutriframe.plans.curation import Curation, branded_descriptions
from nutriframe.session import dimension, materialize

FEATURES = 1 << 14
log = logging.getLogger(__name__)


def spelling(category: Column) -> Column:
    """The category without case and surrounding white space, '&' for 'and'."""
    return F.regexp_replace(F.regexp_replace(F.lower(category), r"^\s+|\s+$", ""), r"\band\b", "&")


def product_features(curation: Curation) -> DataFrame:
    """fdc_id, branded_food_category and hashed words (features) of every product with calories, written once."""
    text = curation.release.branded_food.select("fdc_id", ingredient_set(F.col("ingredients")).alias("listed")).dropDuplicates(["fdc_id"])
    described = branded_descriptions(curation.release.branded_food, curation.release.food).select("fdc_id", "description").dropDuplicates(["fdc_id"])
    rows = curation.priced.join(text, "fdc_id").join(described, "fdc_id")
    named = lambda kind, words: F.transform(words, lambda w: F.concat(F.lit(kind), w))
    size = lambda m: F.when(F.col(m).isNotNull(), F.concat(F.lit(f"{m} "), F.floor(F.log2(1 + F.greatest(F.col(m), F.lit(0.0)))).cast("string")))
    nutrients = F.array_compact(F.array(*map(size, MEASURE_NAMES)))
    description = F.split(F.lower(F.coalesce("description", F.lit(""))), r"[^\p{L}\p{N}]+")
    words = F.concat(named("description ", description), named("ingredient ", F.col("listed")), nutrients)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows.withColumn("words", words))
    return materialize(hashed.select("fdc_id", "branded_food_category", "features"), "product_features")


def fit_groups(taught: DataFrame) -> LogisticRegressionModel:
    """A classifier of hashed words, fitted on rows with features and label (0, 1, ...)."""
    return LogisticRegression(regParam=0.002, maxIter=50).fit(taught)


class CategorySuggestions:
    """The mapped products that teach, the score of what they teach, and the suggestions."""

    def __init__(self, curation: Curation):
        self.curation = curation
        self.products = product_features(curation)
        groups = dimension(curation.lookup.select("branded_food_category", "category_groups_num"))
        self.codes = sorted(r[0] for r in groups.select("category_groups_num").distinct().collect())
        label = F.array_position(F.lit(self.codes), F.col("category_groups_num")) - 1
        self.taught = self.products.join(groups, "branded_food_category").withColumn("label", label.cast("double"))

    def predicted(self, model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
        """``rows`` with the code of the predicted group."""
        return model.transform(rows).withColumn("predicted", F.element_at(F.lit(self.codes), F.col("prediction").cast("int") + 1))

    def scores(self) -> DataFrame:
        """One row: a fifth of the mapped products, how many of them the others predict right, and how many the largest group has."""
        fold = fold_of("fdc_id")
        rest, held_out = self.taught.where(fold != 0), self.taught.where(fold == 0)
        if rest.isEmpty() or held_out.isEmpty():
            return self.products.sparkSession.createDataFrame([], "n_products bigint, accuracy double, largest_group_share double")
        largest = rest.groupBy("category_groups_num").count().orderBy(F.desc("count"), "category_groups_num").first()[0]
        right = lambda guess: F.avg((F.col("category_groups_num") == guess).cast("double"))
        return self.predicted(fit_groups(rest), held_out).agg(
            F.count("*").alias("n_products"), right(F.col("predicted")).alias("accuracy"), right(F.lit(largest)).alias("largest_group_share")
        )

    def suggestions(self) -> DataFrame:
        """branded_food_category, n_products, category_groups_num and support for every category without an entry in the map."""
        keys = self.curation.release.category_map
        lost = self.products.where("branded_food_category is not null").join(dimension(keys.select("branded_food_category")), "branded_food_category", "left_anti")
        counts = lost.groupBy("branded_food_category").agg(F.count("*").alias("n_products"))
        spelled = keys.groupBy(spelling(F.col("branded_food_category")).alias("spelling")).agg(F.min("category_groups_num").alias("category_groups_num"))
        known = counts.withColumn("spelling", spelling(F.col("branded_food_category"))).join(dimension(spelled), "spelling", "left")
        same = known.where("category_groups_num is not null").select("branded_food_category", "n_products", "category_groups_num", F.lit(1.0).alias("support"))
        if self.taught.isEmpty():
            return same
        new = known.where("category_groups_num is null").select("branded_food_category", "n_products")
        guesses = self.predicted(fit_groups(self.taught), lost).groupBy("branded_food_category", "predicted").agg(F.count("*").alias("n"))
        chosen = guesses.groupBy("branded_food_category").agg(F.max(F.struct("n", (-F.col("predicted")).alias("code"))).alias("top"))
        voted = new.join(chosen, "branded_food_category").select(
            "branded_food_category", "n_products", (-F.col("top.code")).cast("int").alias("category_groups_num"), (F.col("top.n") / F.col("n_products")).alias("support")
        )
        return same.unionByName(voted)


def checked_suggestions(curation: Curation) -> DataFrame:
    """The suggestions, with the classifier scored on held-out products; a poor score is logged as a warning.

    The classifier that is scored and the one that suggests are fitted side by side.
    """
    plan = CategorySuggestions(curation)
    with ThreadPoolExecutor(max_workers=1) as pool:
        scored = pool.submit(lambda: materialize(plan.scores(), "category_suggestion_scores").first())
        suggestions = plan.suggestions()
        score = scored.result()
    if score:
        level = logging.INFO if score["accuracy"] > score["largest_group_share"] else logging.WARNING
        log.log(level, "food groups: %.3f of %d held-out products right, %.3f by the largest group", score["accuracy"], score["n_products"], score["largest_group_share"])
    return suggestions
