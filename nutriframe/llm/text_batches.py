"""Keep the memory of Python workers bounded when rows hold whole texts of very different lengths."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let Spark hand at most ``rows`` rows at once to Python workers, in this session from now on."""
    if int(spark.conf.get(_ROWS_SETTING, "10000")) not in range(1, rows + 1):
        spark.conf.set(_ROWS_SETTING, str(rows))


def text_slices(texts: list[str | None], most_chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """Cut a list into runs of at most ``most_chars`` characters; a longer text is a run by itself."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if i > start and size + length > most_chars:
            yield texts[start:i]
            start, size = i, 0
        size += length
    if start < len(texts):
        yield texts[start:]
