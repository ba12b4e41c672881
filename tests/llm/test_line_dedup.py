"""Repeated lines against a plain count over small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutriframe.llm import jobs, perfect_hash
from nutriframe.llm.line_dedup import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def _expected(rows, min_docs, min_chars):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(BLANKS).translate(lower)
    holders = {}
    for at, (doc_id, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")} if doc_id is not None else ():
            holders.setdefault(k, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: doc_id is not None and len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != doc_id
        kept = [line for line in lines if not gone(key(line))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most_common", [100_000, 3])
def test_lines_are_dropped_as_by_plain_counting(spark, most_common):
    rng = random.Random(4)
    pool = [f"line number {i} of the pool, long enough" for i in range(40)] + ["short", "", "Ärger über lange Zeilen", "ÄRGER über lange Zeilen"]
    style = [str, str.upper, lambda s: f"\t {s} \r", lambda s: s + " "]
    rows = [(i, "\n".join(rng.choice(style)(rng.choice(pool[: 1 + rng.randrange(len(pool))])) for _ in range(rng.randrange(1, 12)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n"), (None, "\n".join(pool)), (7, "\n".join(pool[:9])), (2**60 + 1, pool[0]), (300, "word " * 40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"line": F.lit(1), "lines": F.lit("x"), "shard": F.lit(2)})
    got = [tuple(r) for r in drop_repeated_lines(docs.repartition(5), most_common=most_common).collect()]
    assert sorted(got, key=repr) == _expected(rows, 3, 20)


def test_empty_table_gives_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    for n in (0, 1, 2, 5000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 2)).astype(np.uint64)
        slots = perfect_hash.PerfectHash(perfect_hash.build(keys)).slots(keys)
        assert sorted(slots.tolist()) == list(range(n))


def test_job_returns_counts_and_digests(spark, small_folder):
    rows = jobs.documents_without_repeated_lines(spark, small_folder)
    assert rows.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert rows.count() == spark.read.parquet(f"{small_folder}/documents.parquet").count()
