"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept; ``folder`` holds the
tables that a stage needs besides, such as labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.llm.decontamination import benchmark_hits
from nutriframe.llm.jobs import default_ranks, table
from nutriframe.llm.near_duplicates import near_duplicate_groups
from nutriframe.llm.packing import Limits, pack_documents
from nutriframe.llm.quality import quality_score, train_quality
from nutriframe.llm.secret_scan import redacted, train_secrets
from nutriframe.llm.text_batches import use_small_batches
from nutriframe.session import dimension, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality score is at least 0.3."""
    use_small_batches(spark)
    return docs.where(quality_score(train_quality(docs, table(spark, folder, "labels"))) >= 0.3)


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Add row_id: the doc_id, or a new id above all others where that is missing or taken by another row."""
    rows = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    firsts = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("row").alias("row")).withColumn("first", F.lit(True))
    free = (rows.agg(F.max("doc_id")).first()[0] or 0) + 1
    row_id = F.when(F.col("first"), F.col("doc_id")).otherwise(F.col("row") + free)
    return rows.join(firsts, ["doc_id", "row"], "left").withColumn("row_id", row_id)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, whether ids are missing or repeated."""
    use_small_batches(spark)
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    rows = docs.withColumn("row_id", F.col("doc_id")) if unclear.isEmpty() else materialize(_with_row_ids(docs), "numbered")
    groups = near_duplicate_groups(rows.withColumn("doc_id", F.col("row_id")).drop("row_id"))
    copies = materialize(groups.where("not kept").select(F.col("doc_id").alias("row_id")), "copies")
    return rows.join(dimension(copies, 2_000_000), "row_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    use_small_batches(spark)
    return docs.where(F.size(benchmark_hits(table(spark, folder, "benchmark"))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count the characters anew."""
    use_small_batches(spark)
    clean = docs.withColumn("text", redacted(train_secrets(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row per piece, with its ids."""
    use_small_batches(spark)
    return pack_documents(docs, default_ranks(), Limits(segments=1024))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each stage's result written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
