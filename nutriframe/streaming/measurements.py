"""Running nutrient means over measurement files as they arrive.

A release may deliver its measurement table in parts (repeated readings
come late).  This stream keeps, per (fdc_id, nutrient_id), the row count,
the sum of amounts and the count of missing amounts in Spark's state store,
and emits the mean with the same rule as the batch job: one missing amount
makes the mean missing.  Only the (small) per-pair state is kept, never the
rows.  The caller chooses the sink and starts the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriframe.operators.nutrients import mean_keeping_missing
from nutriframe.sources.release import FOOD_NUTRIENT_SCHEMA


def measurement_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Streaming DataFrame over Parquet measurement files landing in ``folder``."""
    return (
        spark.readStream.schema(FOOD_NUTRIENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def running_means(measurements: DataFrame) -> DataFrame:
    """Per (fdc_id, nutrient_id): rows so far and the mean that keeps a missing amount missing."""
    agg = measurements.groupBy("fdc_id", "nutrient_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount").alias("_sum"),
        F.count_if(F.col("amount").isNull()).alias("_nulls"),
    )
    return agg.select(
        "fdc_id",
        "nutrient_id",
        "n_rows",
        mean_keeping_missing(F.col("_sum"), F.col("_nulls"), F.col("n_rows")).alias("mean_amount"),
    )
