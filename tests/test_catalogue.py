"""Catalogue reports against reference SQL, worked examples and a plain least-squares fit."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutriframe.functions.text import ingredient_set
from nutriframe.jobs import  curation
from nutriframe.plans.category_suggestions import spelling
from nutriframe.sources.release import SCHEMAS
from tests.compare import assert_same_rows


@pytest.fixture
def release(spark, tmp_path):
    """Write a release of the given rows; tables that are not named are empty."""

    def write(**tables) -> str:
        for name, schema in SCHEMAS.items():
            rows = [tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


NUTRIENTS = [dict(id=i, name=n) for i, n in enumerate(("Energy", "Protein", "Carbohydrate, by difference", "Total lipid (fat)", "Total Sugars", "Fiber, total dietary"), 1)]


def _readings(fdc_id, *amounts):
    return [dict(id=fdc_id * 10 + i, fdc_id=fdc_id, nutrient_id=i, amount=float(a)) for i, a in enumerate(amounts, 1)]


def test_ingredients_are_split_and_compared(spark):
    texts = ["Flour (Wheat, Niacin), SALT, salt.", "INGREDIENTS: Crème  FRAÎCHE. Vitamin 2.5 mg; ..", None, " , ."]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(ingredient_set(F.col("t"))).collect()
    assert [r[0] for r in rows] == [["flour", "niacin", "salt", "wheat"], ["crème fraîche", "vitamin 2.5 mg"], [], []]


def test_spellings_ignore_case_and_the_word_and(spark):
    row = spark.createDataFrame([(" Lentils AND Pulses\t", "Candy & Gum")], "a string, b string").select(spelling(F.col("a")), spelling(F.col("b"))).first()
    assert tuple(row) == ("lentils & pulses", "candy & gum")
