"""Column functions and small operators on rows built in the test, including odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nutriframe.functions.hashing import seeded_hash
from nutriframe.functions.labels import calorie_class, share_label
from nutriframe.functions.text import strip_ingredient_labels
from nutriframe.operators.histograms import histogram, round_edges
from nutriframe.operators.quantiles import exact_median, order_statistics, positions, smallest_rows
from nutriframe.plans.profile import box_stats


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Ingredients: milk", "milk"),
        ("made from: corn", "corn"),
        ("other ingredients: salt", "other salt"),
        ("INGREDIENTS*: rye", "INGREDIENTS*: rye"),
        ("INGREDIENTS:egg", "INGREDIENTS:egg"),
        ("INGREINGREDIENT: DIENTS: x", "x"),
        ("INGREDIENTSS: oats, Made From: wheat", "oats, wheat"),
        (None, ""),
        ("", ""),
    ],
)
def test_strip_ingredient_labels(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strip_ingredient_labels(F.col("t"))).first()[0] == expected


def test_seeded_hash_check_value(spark):
    got = spark.range(1).select(seeded_hash(F.lit(1), 42)).first()[0]
    assert got == int(hashlib.md5(b"42:1").hexdigest()[:8], 16) == 1494077868


@pytest.mark.parametrize("n, total, label", [(1, 8, "Dairy - 12.5%"), (1, 4, "Dairy - 25%"), (1, 3, "Dairy - 33.33%"), (4, 4, "Dairy - 100%")])
def test_share_label(spark, n, total, label):
    df = spark.createDataFrame([(100.0 * n / total,)], "p double")
    assert df.select(share_label(F.lit("Dairy"), F.col("p"))).first()[0] == label


def test_median_split_ties_are_low(spark):
    df = spark.createDataFrame([(100.0,), (200.0,), (200.0,), (400.0,)], "c double")
    _, med = exact_median(df, "c")
    got = [r[0] for r in df.select(calorie_class(F.col("c"), F.lit(med))).collect()]
    assert got == ["LOW", "LOW", "LOW", "HIGH"]


def test_box_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "calories double")
    r = box_stats(spark, df).first()
    assert (r["lower_hinge"], r["median"], r["upper_hinge"]) == (2.0, 3.5, 5.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_low_outliers"], r["n_high_outliers"]) == (1.0, 5.0, 0, 1)


def test_box_single_value(spark):
    r = box_stats(spark, spark.createDataFrame([(7.0,)], "calories double")).first()
    assert {r["lower_whisker"], r["lower_hinge"], r["median"], r["upper_hinge"], r["upper_whisker"]} == {7.0}


def test_round_edges_example():
    assert round_edges(0.0, 97.0) == [float(v) for v in range(0, 101, 10)]


def test_histogram_example(spark):
    edges = [float(v) for v in range(0, 101, 10)]
    vals = spark.createDataFrame([("protein", v) for v in (0.0, 10.0, 10.5, 100.0, 150.0)], "nutrient string, value double")
    rows = {r["bin"]: r["n"] for r in histogram(vals.where("value > 0"), edges, ["protein"]).collect()}
    assert rows[1] == 1 and rows[2] == 1 and rows[10] == 1 and rows[11] == 1
    assert sum(rows.values()) == 4 and len(rows) == 11


def test_order_statistics_with_heavy_repeats(spark, monkeypatch):
    import nutriframe.operators.quantiles as q

    monkeypatch.setattr(q, "SKETCH_ACCURACY", 50)  # a coarse sketch needs several brackets
    rng = random.Random(5)
    values = [7.0] * 400 + [rng.uniform(-50, 50) for _ in range(600)] + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranks = [1, 10, 333, 500, 501, 1000]
    got = order_statistics(df, "x", ranks)
    ordered = sorted(v for v in values if v is not None)
    assert got == {r: ordered[r - 1] for r in ranks}


def test_smallest_rows_equals_sort(spark):
    rows = [(i, i % 17) for i in range(300)]  # many equal primary keys
    df = spark.createDataFrame(rows, "fdc_id bigint, h bigint").repartition(7)
    got = sorted(r["fdc_id"] for r in smallest_rows(df, 40, "h", "fdc_id").collect())
    expected = sorted(r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))[:40])
    assert got == expected


def test_positions_are_dense(spark):
    df = spark.createDataFrame([(i * 3 + 1,) for i in range(500)], "k bigint").repartition(9)
    got = {r["k"]: r["position"] for r in positions(df, ["k"]).collect()}
    assert got == {i * 3 + 1: i + 1 for i in range(500)}
