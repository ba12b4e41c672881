"""Bounded samples of labelled documents for classifiers that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold kept for evaluation: crc32 of the id as text is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> list[Row]:
    """At most ``max_rows`` rows (text, label), chosen by a hash of doc_id from the rows not held out.

    Texts longer than ``max_chars`` are not used for fitting, which bounds what is collected.  Null ids,
    null labels and ids without a document give no row; a null text is an empty one.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("_id").isNotNull() & F.col("label").isNotNull() & ~held_out("_id"))
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    texts = documents.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.where(F.length("text") <= max_chars).join(F.broadcast(chosen), "_id")
    return found.orderBy("_id").select("text", "label").limit(max_rows).collect()
