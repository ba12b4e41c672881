"""Session-level helpers: the shared work folder and written intermediate tables.

Intermediate tables that several passes read (the priced product table, the
model table, fold inputs) are written as Parquet under the folder the cluster
names in ``spark.checkpoint.dir`` and read back.  That cuts lineage, survives
executor loss (the data sits in shared storage, not on an executor) and lets
later scans prune columns and push filters into the files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without that setting gets a temporary folder of its own; on a
    cluster the setting is required, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "intermediate tables must be visible to every executor"
        )
    root = tempfile.mkdtemp(prefix="nutriframe-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one written table."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/nutriframe/{app}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    One job computes the rows once; every later pass scans the written files
    instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = work_folder(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension table only after checking that its size is bounded.

    The count runs on the (small) dimension itself.  Above ``max_rows`` the
    table is returned as is, so the join falls back to a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def remove_work(spark: SparkSession) -> None:
    """Delete all intermediate tables that this application has written to the shared folder.

    Call it when no result is read any more: tables returned by jobs may still scan those files.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/nutriframe/{spark.sparkContext.applicationId}")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
