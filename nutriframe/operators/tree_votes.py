"""Count the votes of a forest's trees.

Spark's forests add up the class shares of the leaves that a row reaches.  Here every tree has one vote, that
for its leaf's most frequent class.  The fitted forest names the leaf that a row reaches in each tree; the
leaves' votes are read from the saved forest, one character each, and looked up for whole batches of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.session import work_folder


def leaf_votes(forest: RandomForestClassificationModel, nodes: DataFrame, label: float) -> list[np.ndarray]:
    """For every tree, whether each of its leaves votes for ``label``; ``nodes`` are those of the saved forest.

    Leaves are numbered in the order of the nodes' ids, which is how the forest counts them too.
    """
    leaves = nodes.where("nodeData.leftChild < 0").select("treeID", "nodeData.id", (F.col("nodeData.prediction") == label).cast("int").cast("string").alias("vote"))
    by_tree = leaves.groupBy("treeID").agg(F.array_sort(F.collect_list(F.struct("id", "vote"))).alias("leaves"))
    rows = by_tree.select("treeID", F.array_join(F.col("leaves.vote"), "").alias("votes")).collect()
    votes = {row["treeID"]: np.frombuffer(row["votes"].encode(), np.uint8) == ord("1") for row in rows}
    return [votes[tree] for tree in range(forest.getNumTrees)]


def with_votes(forest: RandomForestClassificationModel, rows: DataFrame, column: str, label: float = 1.0) -> DataFrame:
    """Add the number of trees that vote for ``label``."""
    folder = work_folder(rows.sparkSession, "forest")
    forest.write().save(folder)
    votes = leaf_votes(forest, rows.sparkSession.read.parquet(f"{folder}/data"), label)

    @F.pandas_udf("int")
    def count(reached: pd.Series) -> pd.Series:
        leaves = np.array(reached.tolist(), np.int64).reshape(len(reached), len(votes))
        return pd.Series(sum(own[leaves[:, tree]].astype(np.int32) for tree, own in enumerate(votes)))

    names = {forest.leafCol: f"{column}_leaves", forest.rawPredictionCol: "", forest.probabilityCol: "", forest.predictionCol: ""}
    reached = forest.copy(names).transform(rows)
    return reached.withColumn(column, count(vector_to_array(f"{column}_leaves"))).drop(f"{column}_leaves")
