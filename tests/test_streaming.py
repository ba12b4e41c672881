"""The streaming means equal the batch means once every file has been processed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from nutriframe.operators.nutrients import nutrient_means
from nutriframe.sources.release import read_table
from nutriframe.streaming.measurements import measurement_stream, running_means


def test_stream_matches_batch(spark, small_folder):
    rows = read_table(spark, small_folder, "food_nutrient")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Two deliveries: most rows first, the rest (incl. repeats) later.
    rows.where(F.col("id") % 3 != 0).write.parquet(os.path.join(landing, "part1"))
    rows.where(F.col("id") % 3 == 0).write.parquet(os.path.join(landing, "part2"))
    stream = measurement_stream(spark, os.path.join(landing, "*"))
    query = (
        running_means(stream)
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("stream_means_test")
        .option("checkpointLocation", tempfile.mkdtemp(prefix="ckpt-"))
        .start()
    )
    query.processAllAvailable()
    query.stop()
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark.table("stream_means_test").collect()}
    want = {(r[0], r[1]): (r[2], r[4]) for r in nutrient_means(rows).collect()}
    assert got.keys() == want.keys()
    for key, (n, mean) in want.items():
        assert got[key][0] == n
        assert (mean is None and got[key][1] is None) or abs(got[key][1] - mean) < 1e-9
