"""A branded-food release: six tables read with declared schemas.

The release holds products (``branded_food``), food records (``food``), one
row per nutrient measurement (``food_nutrient``), the nutrient dictionary
(``nutrient``), a hand-made category-to-group map (``category_map``) and the
group names (``food_groups``).  Declaring the schemas skips inference, fixes
column types across releases and lets Parquet scans prune columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BRANDED_FOOD_SCHEMA = _schema(
    ("fdc_id", _L),
    ("brand_owner", _S),
    ("brand_name", _S),
    ("subbrand_name", _S),
    ("gtin_upc", _S),
    ("ingredients", _S),
    ("serving_size", _D),
    ("serving_size_unit", _S),
    ("household_serving_fulltext", _S),
    ("branded_food_category", _S),
    ("data_source", _S),
    ("package_weight", _S),
    ("modified_date", _S),
    ("available_date", _S),
    ("market_country", _S),
    ("discontinued_date", _S),
    ("preparation_state_code", _S),
    ("trade_channel", _S),
)

FOOD_SCHEMA = _schema(
    ("fdc_id", _L),
    ("data_type", _S),
    ("description", _S),
    ("food_category_id", _L),
    ("publication_date", _S),
)

FOOD_NUTRIENT_SCHEMA = _schema(
    ("id", _L),
    ("fdc_id", _L),
    ("nutrient_id", _L),
    ("amount", _D),
    ("data_points", _L),
    ("derivation_id", _L),
    ("min", _D),
    ("max", _D),
    ("median", _D),
    ("footnote", _S),
    ("min_year_acquired", _L),
)

NUTRIENT_SCHEMA = _schema(
    ("id", _L),
    ("name", _S),
    ("unit_name", _S),
    ("nutrient_nbr", _S),
    ("rank", _D),
)

CATEGORY_MAP_SCHEMA = _schema(("branded_food_category", _S), ("category_groups_num", _I))

FOOD_GROUPS_SCHEMA = _schema(("category_groups_num", _I), ("category_groups", _S))

SCHEMAS: dict[str, T.StructType] = {
    "branded_food": BRANDED_FOOD_SCHEMA,
    "food": FOOD_SCHEMA,
    "food_nutrient": FOOD_NUTRIENT_SCHEMA,
    "nutrient": NUTRIENT_SCHEMA,
    "category_map": CATEGORY_MAP_SCHEMA,
    "food_groups": FOOD_GROUPS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one release table stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Release:
    """Lazy handles on the six tables of one release folder."""

    spark: SparkSession
    folder: str

    @cached_property
    def branded_food(self) -> DataFrame:
        return read_table(self.spark, self.folder, "branded_food")

    @cached_property
    def food(self) -> DataFrame:
        return read_table(self.spark, self.folder, "food")

    @cached_property
    def food_nutrient(self) -> DataFrame:
        return read_table(self.spark, self.folder, "food_nutrient")

    @cached_property
    def nutrient(self) -> DataFrame:
        return read_table(self.spark, self.folder, "nutrient")

    @cached_property
    def category_map(self) -> DataFrame:
        return read_table(self.spark, self.folder, "category_map")

    @cached_property
    def food_groups(self) -> DataFrame:
        return read_table(self.spark, self.folder, "food_groups")


def load_release(spark: SparkSession, folder: str) -> Release:
    """Handles on the release tables in ``folder``; nothing is read until used."""
    return Release(spark, folder)
