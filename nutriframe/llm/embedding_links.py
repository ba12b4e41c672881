"""Near-duplicate embeddings by NN-descent.

Equal vectors are searched as one.  Every vector keeps lists of its nearest neighbours so far, linked and
unlinked ones apart, so that a crowd of close copies never hides what lies beside it.  Lists start from
windows over the vectors sorted by random projections, and improve because a neighbour of a neighbour is
likely to be near: the neighbours of a vector meet there and are compared.  Whatever is compared also joins
all groups whose vectors reach the threshold, however long the lists are.

The number of projections follows from the size of the largest label.  After that, an audit compares newly
drawn vectors with all others.  While it misses a link between two groups, the search goes on, and lists that
are full of linked neighbours may grow to twice their length.  So the search ends when the links of the audited
vectors are all recalled.  Links are counted by comparing the vectors of a group block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.components import connected_components
from nutriframe.session import materialize

_NEAREST, _WINDOW, _TABLES = 3, 256, 8
#: Chance that all sorted tables keep a pair at the threshold apart, and the number of audited vectors.
_APART, _AUDITED = 1e-4, 2_000
_BLOCK = 1_000
_EDGES = "a bigint, b bigint, cosine double"
#: Rows without a cosine join two vectors of one group, which may be linked through others.
_JOINS = "cosine is null or isnan(cosine)"
_PAIRS = "cosine is not null and not isnan(cosine)"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches so that rows with equal keys stay together."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        same = (batch[keys] == batch[keys].iloc[-1]).all(axis=1) if len(batch) else pd.Series(dtype=bool)
        yield batch[~same]
        rest = batch[same]
    if rest is not None:
        yield rest


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, place, unit) of the vectors that can have links; only equal places are compared."""

    @F.pandas_udf("binary")
    def unit(values: pd.Series) -> pd.Series:
        out = []
        for value in values:
            v = np.array(value, np.float64) if value is not None else np.zeros(0)
            scale = np.abs(v).max(initial=0.0)
            good = len(v) and np.isfinite(scale) and scale > 0
            out.append((v / scale / np.linalg.norm(v / scale)).tobytes() if good else None)
        return pd.Series(out, dtype=object)

    place = F.xxhash64("label", F.size("embedding"))
    rows = vectors.where("vec_id is not null and label is not null").select("vec_id", place.alias("place"), unit("embedding").alias("unit"))
    return rows.where("unit is not null")


def _distinct_vectors(units: DataFrame) -> DataFrame:
    """One row for each set of equal vectors: its smallest vec_id and the number of copies."""
    return units.groupBy("place", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def _tables_needed(largest: int, threshold: float) -> int:
    """Number of sorted tables that leave a pair at the threshold apart with a chance of at most ``_APART``.

    Two vectors fall on one side of a random plane with the chance 1 - angle / pi, and share a window when
    as many signs are equal as divide the ``largest`` label into half windows.
    """
    signs = math.log2(max(2 * largest / _WINDOW, 1))
    together = (1 - math.acos(min(max(threshold, -0.99), 1)) / math.pi) ** signs
    return math.ceil(math.log(_APART) / math.log1p(-together)) if together < 1 else 1


def _groups(near: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches over the links."""
    group, before = np.arange(len(near)), None
    while before is None or (group != before).any():
        group, before = np.minimum(group, np.where(near, group, len(near)).min(axis=1)), group
    return group


def _compared(ids: np.ndarray, vectors: np.ndarray, threshold: float, length: int) -> pd.DataFrame:
    """Each vector's ``length`` nearest linked ones, some unlinked ones, and a row without cosine to the first of its group."""
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    near = cosines >= threshold
    a, b, values = [], [], []
    for wanted, most in ((near, length), (~near, _NEAREST)) if near.any() else ((~near, _NEAREST),):
        if most := min(most, len(ids) - 1):
            part = np.where(wanted, cosines, -2)
            columns = np.argpartition(-part, most - 1, axis=1)[:, :most].ravel()
            rows = np.repeat(np.arange(len(ids)), most)
            real = part[rows, columns] > -2
            a.append(ids[rows[real]])
            b.append(ids[columns[real]])
            values.append(cosines[rows[real], columns[real]])
    if near.any():
        first = _groups(near)
        rows = np.flatnonzero(first != np.arange(len(ids)))
        a.append(ids[rows])
        b.append(ids[first[rows]])
        values.append(np.full(len(rows), np.nan))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return pd.DataFrame({"a": join(a, np.int64), "b": join(b, np.int64), "cosine": join(values, np.float64)})


def _neighbours_by_projection(units: DataFrame, seeds: range, threshold: float, length: int) -> DataFrame:
    """Compare vectors that stand beside each other when sorted by the signs of random projections."""

    @F.pandas_udf("array<bigint>")
    def codes(column: pd.Series) -> pd.Series:
        out = np.zeros((len(column), len(seeds)), np.int64)
        for size, part in column.groupby(column.str.len()):
            vectors, at = _matrix(part), column.index.get_indexer(part.index)
            for i, seed in enumerate(seeds):
                signs = vectors @ np.random.default_rng(seed).standard_normal((size // 8, 62)) > 0
                out[at, i] = signs @ (1 << np.arange(61, -1, -1, dtype=np.int64))
        return pd.Series(list(out), dtype=object)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            batch = batch if before is None else pd.concat([before, batch], ignore_index=True)
            for start in range(0, max(len(batch) - _WINDOW // 2, 1), _WINDOW // 2):
                for _, part in batch.iloc[start : start + _WINDOW].groupby(["table", "place"]):
                    yield _compared(part["vec_id"].to_numpy(), _matrix(part["unit"]), threshold, length)
            before = batch.iloc[-_WINDOW // 2 :]

    keys = ["table", "place", "code", "vec_id"]
    coded = units.select("vec_id", "place", "unit", F.posexplode(codes("unit")).alias("table", "code"))
    return coded.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInPandas(search, _EDGES)


def _best(edges: DataFrame, of: str, other: str, threshold: float, length: int) -> DataFrame:
    """The ``length`` nearest linked neighbours of every vector, and its nearest unlinked ones."""
    order = Window.partitionBy(of, F.col("cosine") >= threshold).orderBy(F.desc("cosine"), other)
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.when(F.col("cosine") >= threshold, length).otherwise(_NEAREST)).drop("rank")


def _neighbours_of_neighbours(units: DataFrame, lists: DataFrame, threshold: float, length: int) -> DataFrame:
    """Compare all vectors that have a neighbour in common."""
    listing = _best(lists, "b", "a", threshold, length).select(F.col("a").alias("vec_id"), F.col("b").alias("at"))
    sends = lists.select(F.col("b").alias("vec_id"), F.col("a").alias("at")).unionByName(listing).distinct()
    met = units.join(sends, "vec_id").repartition("at").sortWithinPartitions("at")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches, ["at"]):
            if not len(batch):
                continue
            ids, vectors = batch["vec_id"].to_numpy(), _matrix_by_size(batch["unit"])
            edges = np.flatnonzero(np.diff(batch["at"].to_numpy(), prepend=batch["at"].iloc[0] - 1, append=batch["at"].iloc[-1] + 1))
            yield pd.concat([_compared(ids[start:end], np.stack(vectors[start:end]), threshold, length) for start, end in zip(edges, edges[1:])])

    return met.select("at", "vec_id", "unit").mapInPandas(compare, _EDGES)


def _matrix_by_size(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(v, np.float64) for v in column]


def _missed_links(grouped: DataFrame, threshold: float, turn: int) -> DataFrame:
    """Links (a, b) that join two components, from comparing newly drawn vectors with all others."""
    chosen = grouped.orderBy(F.xxhash64("vec_id", F.lit(turn)), "vec_id").limit(_AUDITED).select("vec_id", "place", "unit", "component").toPandas()

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, part in batch.groupby("place"):
                asked = chosen[chosen["place"] == place]
                if len(asked):
                    cosines = _matrix(asked["unit"]) @ _matrix(part["unit"]).T
                    apart = asked["component"].to_numpy()[:, None] != part["component"].to_numpy()
                    rows, columns = np.nonzero((cosines >= threshold) & apart)
                    found = pd.DataFrame({"a": asked["vec_id"].to_numpy()[rows], "b": part["component"].to_numpy()[columns]})
                    yield found.drop_duplicates()

    return grouped.select("vec_id", "place", "unit", "component").mapInPandas(audit, "a bigint, b bigint")


def _link_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """Number of links to unequal vectors, from comparing the blocks of each component with each other."""
    sizes = grouped.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    blocks = sizes.select("component", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    own = grouped.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # The rows of block i meet those of every block j in the group (i, j); only those of i are counted there.
    asks = own.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("component", "block", "with", F.lit(True).alias("asks"), "vec_id", "copies", "unit")
    answers = own.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    answers = answers.select("component", F.col("from").alias("block"), F.col("block").alias("with"), F.lit(False).alias("asks"), "vec_id", "copies", "unit")
    keys = ["component", "block", "with"]
    met = asks.unionByName(answers).repartition(*keys).sortWithinPartitions(*keys)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _whole_groups(batches, keys):
            for _, group in batch.groupby(keys):
                asking, others = group[group["asks"]], group[~group["asks"]]
                if len(asking) and len(others):
                    near = _matrix(asking["unit"]) @ _matrix(others["unit"]).T >= threshold
                    near &= asking["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()
                    yield pd.DataFrame({"vec_id": asking["vec_id"], "n_links": near @ others["copies"].to_numpy()})

    return met.mapInPandas(count, "vec_id bigint, n_links bigint").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def embedding_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vector.

    ``vectors`` holds vec_id, embedding and label.  Two vectors are linked when their labels are equal and
    their cosine reaches ``threshold``; vectors that are null, empty or zero, hold null or non-finite
    components, or have no label are linked with nothing, as are vectors of different lengths.
    component_id is the smallest vec_id reachable over links, and that vector is kept.  Rows without a
    vec_id are left out.  Rows that share a vec_id are one vector (the least of theirs, if they differ), and
    each of them is returned.
    """
    single = unit_vectors(vectors).groupBy("vec_id").agg(F.min(F.struct("place", "unit")).alias("v"))
    given = materialize(single.select("vec_id", "v.place", "v.unit"), "unit_vectors")
    units = materialize(_distinct_vectors(given), "distinct_vectors")
    largest = units.groupBy("place").count().agg(F.max("count")).first()[0] or 0
    needed, done, turn, length = _tables_needed(largest, threshold), 0, 0, _NEAREST
    lists = joins = None
    while True:
        tables = min(_TABLES, max(needed - done, _TABLES // 2))
        found = materialize(_neighbours_by_projection(units, range(done, done + tables), threshold, length), "compared")
        near = found.where(_PAIRS) if lists is None else found.where(_PAIRS).unionByName(lists)
        lists = materialize(_best(near.dropDuplicates(["a", "b"]), "a", "b", threshold, length), "neighbours")
        closer = materialize(_neighbours_of_neighbours(units, lists, threshold, length), "compared")
        links = found.unionByName(closer).where(_JOINS).select("a", "b")
        components = connected_components(links if joins is None else links.unionByName(joins))
        grouped = units.join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        grouped = materialize(grouped.withColumn("component", F.coalesce("component", "vec_id")), "grouped")
        done, turn = done + tables, turn + 1
        missed = materialize(_missed_links(grouped, threshold, turn), "missed_links")
        complete = missed.isEmpty()
        if done >= needed and complete:
            break
        length *= 1 if complete else 2
        lists = materialize(_best(lists.unionByName(closer.where(_PAIRS)).dropDuplicates(["a", "b"]), "a", "b", threshold, length), "neighbours")
        joins = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(missed)
    counted = grouped.join(_link_counts(grouped, threshold), "vec_id", "left")
    links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    results = given.join(counted.select("place", "unit", "component", links.alias("n_links")), ["place", "unit"]).select("vec_id", "component", "n_links")
    named = vectors.where("vec_id is not null").select("vec_id").join(results, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
