"""Mean silhouette of labellings without pairwise distances.

Silhouette of row i in cluster A: a = mean distance to the other rows of
A, b = the smallest mean distance to the rows of another cluster,
s = (b - a) / max(a, b) (0 when both are 0, 0 for a row alone in its
cluster).  Both metrics are computed from per-cluster summaries, so the
work is linear in the rows times the number of clusters:

* Squared Euclidean: the summed distance from x to the rows of cluster C
  is n_C |x|^2 - 2 x . S_C + Q_C (count, vector sum and sum of squared
  norms of C); coordinates are centred first to limit cancellation.
* Manhattan: the distance separates by feature.  For one feature, if m of
  the n values of C are <= x and sum to s, and all of them sum to S, the
  summed distance is x (2m - n) + S - 2s.  (m, s) come from running sums
  over the sorted distinct values; the running sums are computed per
  range partition plus per-partition offsets, so no task holds more than
  its range.

The distances from a row to all clusters stand in one array of the row, so that nothing is regrouped once
they are known.

Any number of labellings ("schemes", e.g. one per k of a sweep) are scored
in the same pass.  Input columns: scheme, fdc_id, cluster and the features; the input is read a few times
and should be a written table or a cheap selection from one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.session import dimension, materialize


def _silhouette(n: Column, total: Column, b: Column) -> Column:
    """From the size of the own cluster, the total distance to it, and the smallest mean distance to another."""
    a = total / (n - 1)
    return F.when((n <= 1) | b.isNull() | ((a == 0) & (b == 0)), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))


def _summary(measured: DataFrame) -> DataFrame:
    """Per scheme: rows, clusters that have any, and the mean silhouette."""
    return measured.groupBy("scheme").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("cluster")).cast("bigint").alias("n_groups"),
        F.avg("silhouette").alias("silhouette"),
    )


def squared_silhouette(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean squared-Euclidean silhouette per scheme: scheme, n_rows, n_groups, silhouette."""
    features = list(features)
    means = points.agg(*[F.avg(f).alias(f) for f in features]).first()
    centred = points.select("scheme", "cluster", *[(F.col(f) - F.lit(float(means[f] or 0.0))).alias(f) for f in features])
    norm = sum((F.col(f) * F.col(f) for f in features), F.lit(0.0))
    sums = centred.groupBy("scheme", F.col("cluster").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(norm).alias("squares"), *[F.sum(f).alias(f"sum_{f}") for f in features]
    )
    clusters = sums.groupBy("scheme").agg(F.collect_list(F.struct(*sums.columns[1:])).alias("clusters"))

    def distance(c: Column) -> Column:
        dot = sum((F.col(f) * c[f"sum_{f}"] for f in features), F.lit(0.0))
        total = F.greatest(c["n"] * norm - 2 * dot + c["squares"], F.lit(0.0))
        return F.struct(c["label"].alias("label"), c["n"].alias("n"), total.alias("total"))

    # One row per labelling.
    joined = centred.join(dimension(clusters), "scheme")
    measured = joined.select("scheme", "cluster", F.transform("clusters", distance).alias("distances"))
    own = F.filter("distances", lambda c: c["label"] == F.col("cluster"))[0]
    others = F.filter("distances", lambda c: c["label"] != F.col("cluster"))
    b = F.array_min(F.transform(others, lambda c: c["total"] / c["n"]))
    return _summary(measured.select("scheme", "cluster", _silhouette(own["n"], own["total"], b).alias("silhouette")))


def _running_totals(df: DataFrame, part: Sequence[str], order: str, cols: Sequence[str], label: str) -> DataFrame:
    """Add ``cum_<col>``, the sum over rows of ``part`` up to this one's order value, and ``all_<col>``, that over all of them.

    Rows are range-partitioned on (part, order); each task sums its own range and adds the totals of the
    earlier ranges of the same part (one small row per range and part).
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = materialize(df.repartitionByRange(n_parts, *part, order).withColumn("_range", F.spark_partition_id()), label)
    per_range = tagged.groupBy(*part, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    whole = Window.partitionBy(*part)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *part,
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in cols],
        *[F.sum(f"_t_{c}").over(whole).alias(f"all_{c}") for c in cols],
    )
    inside = Window.partitionBy(*part, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = tagged.select("*", *[F.sum(c).over(inside).alias(f"_r_{c}") for c in cols])
    return running.join(dimension(offsets, 1_000_000), [*part, "_range"]).select(
        *df.columns, *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in cols], *[f"all_{c}" for c in cols]
    )


def manhattan_silhouette(points: DataFrame, features: Sequence[str], n_clusters: int) -> DataFrame:
    """Mean Manhattan silhouette per scheme; clusters are numbered 0..n_clusters-1 (or any subset)."""
    features, ks = list(features), range(n_clusters)
    points = points.select("scheme", "cluster", *[F.col(f).cast("double").alias(f) for f in features])
    values = F.array(*[F.struct(F.lit(i).alias("j"), F.col(f).alias("v")) for i, f in enumerate(features)])
    per_value = points.select("scheme", "cluster", F.inline(values)).groupBy("scheme", "j", "v").agg(
        *[F.count_if(F.col("cluster") == c).alias(f"m{c}") for c in ks],
        *[F.sum(F.when(F.col("cluster") == c, F.col("v")).otherwise(0.0)).alias(f"s{c}") for c in ks],
    )
    table = _running_totals(per_value, ["scheme", "j"], "v", [*(f"m{c}" for c in ks), *(f"s{c}" for c in ks)], "manhattan_ranges")
    away = lambda c: F.col("v") * (2 * F.col(f"cum_m{c}") - F.col(f"all_m{c}")) + F.col(f"all_s{c}") - 2 * F.col(f"cum_s{c}")
    table = materialize(table.select("scheme", "j", "v", F.array(*map(away, ks)).alias("away")), "manhattan_distances")
    # A value such as 0 may belong to most products; a table of few distinct values is sent to them instead.
    table = dimension(table, 300_000)
    measured = points
    for i, f in enumerate(features):
        measured = measured.join(table.where(F.col("j") == i).select("scheme", F.col("v").alias(f), F.col("away").alias(f"away{i}")), ["scheme", f])
    sizes = points.groupBy("scheme").agg(F.array(*[F.count_if(F.col("cluster") == c) for c in ks]).alias("sizes"))
    total = lambda c: F.greatest(sum((F.col(f"away{i}")[c] for i in range(len(features))), F.lit(0.0)), F.lit(0.0))
    measured = measured.join(dimension(sizes), "scheme").select("scheme", "cluster", "sizes", F.array(*map(total, ks)).alias("totals"))
    mean = lambda c: F.when((F.col("cluster") != c) & (F.col("sizes")[c] > 0), F.col("totals")[c] / F.col("sizes")[c])
    # least() passes over the nulls of the own and of empty clusters.
    b = F.least(*map(mean, ks), F.lit(None).cast("double"), F.lit(None).cast("double"))
    own = lambda column: F.element_at(column, F.col("cluster") + 1)
    return _summary(measured.select("scheme", "cluster", _silhouette(own("sizes"), own("totals"), b).alias("silhouette")))
