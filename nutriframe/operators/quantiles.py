"""Exact order statistics and rank-based selection without a global sort.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, and a global window or ``orderBy().limit(m)`` funnels
rows through one task.  Neither holds at catalogue scale.  Here an exact
rank is found by bracketing: a mergeable sketch (``percentile_approx``)
gives values just below and above the wanted rank, and one aggregation pass
counts the rows around them.  The bracket is narrowed the same way until it
is a single value whose counts enclose the rank.  A value shared by a third
of all rows costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def _select(x: DataFrame, ranks: Sequence[int], n: int) -> dict[int, float]:
    """Values at 1-based ``ranks`` of the ``n`` rows of column ``x``.

    The sketch may be off by ``n / SKETCH_ACCURACY`` ranks, so each rank is enclosed by two values that
    lie twice as far away; for few rows they are one value.  The counts are exact: whatever the sketch
    says, the rank lies below, at, between or above its two values, and the search goes on there with
    fewer rows.
    """
    slack = 2 * n // SKETCH_ACCURACY
    shares = [(min(max(r + side, 1), n) - 0.5) / n for r in ranks for side in (-slack, slack)]
    bounds = x.agg(F.percentile_approx("x", shares, SKETCH_ACCURACY).alias("b")).first()["b"]
    counted = [count for b in bounds for count in (F.count_if(F.col("x") < F.lit(b)), F.count_if(F.col("x") <= F.lit(b)))]
    counts = x.agg(*[c.alias(f"c{i}") for i, c in enumerate(counted)]).first()
    out: dict[int, float] = {}
    for i, r in enumerate(ranks):
        low, high = bounds[2 * i : 2 * i + 2]
        below_low, to_low, below_high, to_high = counts[4 * i : 4 * i + 4]
        if below_low < r <= to_low:
            out[r] = low
            continue
        if below_high < r <= to_high:
            out[r] = high
            continue
        if r <= below_low:
            rest, before, size = x.where(F.col("x") < F.lit(low)), 0, below_low
        elif r > to_high:
            rest, before, size = x.where(F.col("x") > F.lit(high)), to_high, n - to_high
        else:
            rest, before, size = x.where((F.col("x") > F.lit(low)) & (F.col("x") < F.lit(high))), to_low, below_high - to_low
        if size == n:
            raise ValueError("the sketch holds doubles: whole numbers must be below 2**53")
        out[r] = _select(rest, [r - before], size)[r - before]
    return out


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int], n: int | None = None) -> dict[int, float]:
    """Exact values at the 1-based ``ranks`` of ``column`` sorted ascending.

    Missing values are ignored; repeats count.  Whole numbers must be below 2**53.  ``n`` may be passed when the
    non-missing count is already known.
    """
    x = df.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    if n is None:
        n = x.count()
    wanted = sorted(set(int(r) for r in ranks))
    for r in wanted:
        if not 1 <= r <= n:
            raise ValueError(f"rank {r} outside 1..{n}")
    if not wanted:
        return {}
    return _select(x, wanted, n)


def value_at_half_rank(stats: dict[int, float], rank2: int) -> float:
    """Value at rank ``rank2 / 2``: a half rank is the mean of its two neighbours."""
    if rank2 % 2 == 0:
        return float(stats[rank2 // 2])
    return (float(stats[rank2 // 2]) + float(stats[rank2 // 2 + 1])) / 2.0


def half_rank_needs(rank2: int) -> list[int]:
    """The whole ranks needed for the value at rank ``rank2 / 2``."""
    return [rank2 // 2] if rank2 % 2 == 0 else [rank2 // 2, rank2 // 2 + 1]


def exact_median(df: DataFrame, column: str, n: int | None = None) -> tuple[int, float | None]:
    """(count, median); the median of an even count is the mean of the two middle values."""
    x = df.select(column).where(F.col(column).isNotNull())
    if n is None:
        n = x.count()
    if n == 0:
        return 0, None
    rank2 = n + 1
    stats = order_statistics(x, column, half_rank_needs(rank2), n)
    return n, value_at_half_rank(stats, rank2)


def smallest_rows(df: DataFrame, m: int, primary: str, secondary: str) -> DataFrame:
    """The ``m`` rows with the smallest (primary, secondary) pairs, as a filter.

    ``secondary`` must be unique.  No row is moved to one task: the cut-off
    pair is found with exact order statistics and the rows are kept by a
    plain filter.  Pass a written (materialized) table, since it is scanned
    a few times.
    """
    if m <= 0:
        return df.limit(0)
    n = df.where(F.col(primary).isNotNull()).count()
    if m >= n:
        return df.where(F.col(primary).isNotNull())
    cut = order_statistics(df, primary, [m], n)[m]
    below = df.where(F.col(primary) < F.lit(cut)).count()
    need = m - below
    ties = df.where(F.col(primary) == F.lit(cut))
    cut2 = order_statistics(ties, secondary, [need])[need]
    return df.where(
        (F.col(primary) < F.lit(cut)) | ((F.col(primary) == F.lit(cut)) & (F.col(secondary) <= F.lit(cut2)))
    )


def positions(df: DataFrame, order_cols: Sequence[str], label: str = "positions") -> DataFrame:
    """Add ``position`` (1, 2, ...) in the order of ``order_cols`` without a global window.

    Rows are range-partitioned and sorted within partitions; each partition's
    first position comes from a running sum over per-partition counts (one
    row per partition).  Ties in ``order_cols`` must not occur.
    """
    from nutriframe.session import materialize

    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, label)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1)
        .drop("_part", "_mono", "_n", "_first", "_offset")
    )
