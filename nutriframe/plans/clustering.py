"""k-means clustering of products in nutrient space and silhouette scoring.

Two unscaled feature sets: sugars and fiber (k = 2..5) and protein, fats
and carbohydrates (k = 2..11).  Each k starts from the random initial
centres of Spark ML's ``KMeans`` and takes at most 25 iterations.  A sweep
moves the centres of all its k in the same passes over one written input, so
its passes do not grow with the number of k.  Every labelling of the sweep is
scored in one pass by the silhouette operators (squared Euclidean and Manhattan).
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.operators.silhouette import manhattan_silhouette, squared_silhouette
from nutriframe.session import materialize

FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "sugars_fiber": ("sugars", "fiber"),
    "protein_fats_carbohydrates": ("protein", "fats", "carbohydrates"),
}
SWEEP: dict[str, tuple[int, ...]] = {
    "sugars_fiber": tuple(range(2, 6)),
    "protein_fats_carbohydrates": tuple(range(2, 12)),
}
PLAN = [(name, k) for name, ks in SWEEP.items() for k in ks]
MAX_ITER = 25
TOLERANCE = 1e-4  # centres that move no farther have arrived


def assembled(rows: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """fdc_id, the feature columns and their vector, as k-means reads it."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.select("fdc_id", *features))


def fit_assign(
    rows: DataFrame, features: tuple[str, ...], k: int, seed: int = 42, data: DataFrame | None = None
) -> DataFrame:
    """fdc_id, cluster (0..k-1), the coordinates of the cluster's centre, and the row's own.

    ``data`` is ``assembled(rows, features)`` when the caller already holds
    it (persisted for several fits).
    """
    if data is None:
        data = assembled(rows, features)
    model = KMeans(k=k, maxIter=MAX_ITER, initMode="random", seed=seed, featuresCol="features").fit(data)
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    table = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    out = model.transform(data)
    return out.select(
        "fdc_id",
        F.col("prediction").cast("int").alias("cluster"),
        F.element_at(table, F.col("prediction") + 1).alias("center"),
        *features,
    )


def first_centres(rows: DataFrame, seed: int, parallelism: int) -> list[np.ndarray]:
    """The random rows that ``KMeans`` starts from, for every (feature set, k) of the sweep."""
    inputs = {name: assembled(rows, cols).persist(StorageLevel.MEMORY_AND_DISK) for name, cols in FEATURE_SETS.items()}

    def start(scheme: tuple[str, int]) -> np.ndarray:
        name, k = scheme
        return np.array(KMeans(k=k, maxIter=0, initMode="random", seed=seed, featuresCol="features").fit(inputs[name]).clusterCenters())

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return list(pool.map(start, PLAN))
    finally:
        for data in inputs.values():
            data.unpersist()


def nearest(frame: pd.DataFrame, features: tuple[str, ...], centres: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centre, the first of equally near ones."""
    return sum((frame[f].to_numpy(float)[:, None] - centres[:, i]) ** 2 for i, f in enumerate(features)).argmin(axis=1)


def moved_centres(rows: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each labelling, the mean of every centre's nearest rows, all from one pass; a centre without rows stays."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {scheme: np.zeros((len(c), 4)) for scheme, c in centres.items()}
        for frame in frames:
            for scheme, c in centres.items():
                features = FEATURE_SETS[PLAN[scheme][0]]
                cluster = nearest(frame, features, c)
                totals[scheme][:, 0] += np.bincount(cluster, minlength=len(c))
                for i, f in enumerate(features, 1):
                    totals[scheme][:, i] += np.bincount(cluster, frame[f].to_numpy(float), len(c))
        for scheme, total in totals.items():
            yield pd.DataFrame(total, columns=["n", "x0", "x1", "x2"]).assign(scheme=scheme, cluster=range(len(total)))

    parts = rows.drop("fdc_id").mapInPandas(sums, "n double, x0 double, x1 double, x2 double, scheme int, cluster int")
    out = {scheme: c.copy() for scheme, c in centres.items()}
    for r in parts.groupBy("scheme", "cluster").agg(*[F.sum(c).alias(c) for c in ("n", "x0", "x1", "x2")]).where("n > 0").collect():
        width = out[r["scheme"]].shape[1]
        out[r["scheme"]][r["cluster"]] = np.array([r["x0"], r["x1"], r["x2"]][:width]) / r["n"]
    return out


def sweep_centres(rows: DataFrame, seed: int, parallelism: int) -> list[np.ndarray]:
    """The final centres of every (feature set, k) of the sweep."""
    centres = first_centres(rows, seed, parallelism)
    moving = set(range(len(PLAN)))
    for _ in range(MAX_ITER):
        if not moving:
            break
        for scheme, moved in moved_centres(rows, {scheme: centres[scheme] for scheme in moving}).items():
            if (((moved - centres[scheme]) ** 2).sum(axis=1) <= TOLERANCE**2).all():
                moving.remove(scheme)
            centres[scheme] = moved
    return centres


def sweep_assignments(model_table: DataFrame, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Cluster labels of every row for every (feature set, k) of the sweep, written once.

    Columns: features, k, scheme (a number per labelling), fdc_id, cluster, and the columns clustered by.
    """
    rows = materialize(
        model_table.select("fdc_id", *sorted({c for cols in FEATURE_SETS.values() for c in cols})), "cluster_input"
    )
    centres = sweep_centres(rows, seed, parallelism)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(**{f"cluster{i}": nearest(frame, FEATURE_SETS[name], centres[i]) for i, (name, _) in enumerate(PLAN)})

    columns = [f"{c} {kind}" for c, kind in rows.dtypes] + [f"cluster{i} int" for i in range(len(PLAN))]
    written = materialize(rows.mapInPandas(label, ", ".join(columns)), "cluster_labels")
    out = None
    for i, (name, k) in enumerate(PLAN):
        part = written.select(
            F.lit(name).alias("features"), F.lit(k).alias("k"), F.lit(i).alias("scheme"),
            "fdc_id", F.col(f"cluster{i}").alias("cluster"), *FEATURE_SETS[name],
        )
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def sweep_scores(labels: DataFrame) -> DataFrame:
    """Silhouettes (squared and Manhattan) and non-empty cluster counts for each labelling."""
    parts = []
    for name, cols in FEATURE_SETS.items():
        sub = labels.where(F.col("features") == name)
        k_max = max(SWEEP[name])
        sq = squared_silhouette(sub.select("scheme", "fdc_id", "cluster", *cols), cols)
        mh = manhattan_silhouette(sub.select("scheme", "fdc_id", "cluster", *cols), cols, k_max)
        keys = sub.select("scheme", "features", "k").distinct()
        parts.append(
            keys.join(sq.select("scheme", F.col("n_groups").cast("int").alias("n_clusters"),
                                F.col("silhouette").alias("silhouette_squared")), "scheme")
            .join(mh.select("scheme", F.col("silhouette").alias("silhouette_manhattan")), "scheme")
            .select("features", F.col("k").cast("int").alias("k"), "n_clusters", "silhouette_squared",
                    "silhouette_manhattan")
        )
    return parts[0].unionByName(parts[1])


def group_labelling(model_table: DataFrame) -> DataFrame:
    """The food groups as a fixed labelling of [protein, fats, carbohydrates]."""
    return model_table.select(
        F.lit(0).alias("scheme"),
        "fdc_id",
        F.col("category_groups_num").cast("int").alias("cluster"),
        "protein",
        "fats",
        "carbohydrates",
    )
