"""Repeated rows, further fields and single records.  Chat turns and pages are made up for the tests."""

from __future__ import annotations

import json

import numpy as np
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from nutriframe.llm import chat_format, embedding_links, warc


def test_repeated_vectors_come_back_once_for_each_row(spark):
    rng = np.random.default_rng(1)
    one, two = rng.normal(size=(2, 8)).tolist()
    rows = [(1, one, 0), (1, one, 0), (2, one, 0), (3, two, 0), (3, two, 0), (4, None, 0), (4, None, 0)]
    got = embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"unit": F.lit(1), "place": F.lit("x")}))
    assert sorted(tuple(r) for r in got.collect()) == sorted([(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2 + [(4, 0, 4, True)] * 2)


def test_lists_grow_while_the_audit_finds_missed_links(spark, monkeypatch):
    """The first search compares nothing, so only audits can start it."""
    lengths, search = [], embedding_links._neighbours_by_projection

    def late(units, seeds, threshold, length):
        lengths.append(length)
        found = search(units, seeds, threshold, length)
        return found if len(lengths) > 1 else found.limit(0)

    monkeypatch.setattr(embedding_links, "_neighbours_by_projection", late)
    base = np.random.default_rng(5).normal(size=16)
    rows = [(i, (base + np.random.default_rng(i).normal(size=16) * 0.01).tolist(), 0) for i in range(12)]
    got = embedding_links.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 11)}
    assert lengths[:2] == [3, 6]


def test_records_with_further_fields_are_formatted(spark):
    turns = [{"from": "human", "value": "hi", "weight": 1, "meta": {"a": [{"b": 1}]}}, {"from": "gpt", "value": "yes", "weight": None, "meta": {"a": []}}]
    records = [
        {"id": 7, "conversations": turns}, {"a": {"b": {"c": [1]}}, "conversations": turns, "zeta": [[{"x": 1}]]},
        {"id": "x", "prompt": "hi", "completion": "yes", "score": 0.5}, {"id": 1}, {"messages": [{"other": "hi"}]},
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id long, record string")
    got = chat_format.format_records(rows).select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("t")).orderBy("conv_id").collect()
    assert [r["t"] and [tuple(t) for t in r["t"]] for r in got] == [[("user", "hi"), ("assistant", "yes")]] * 3 + [None] * 2


def test_a_record_is_found_by_the_seek_table_alone(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>{i}" * 400) for i in range(60)], "page_id long, url string, html string")
    index = warc.write_archives(pages.coalesce(1), frame_bytes=5000)
    spot = index.where("page_id = 41").first()
    store, path = fs.FileSystem.from_uri(spot["file"])
    with store.open_input_file(path) as stream:
        frames = warc.read_seek_table(stream)
        at, packed, plain = frames[spot["frame"]]
        stream.seek(at)
        frame = zstandard.ZstdDecompressor().decompress(stream.read(packed))
    assert len(frames) > 10 and len(frame) == plain
    assert b"<p>41<p>41" in frame[spot["record_at"] : spot["record_at"] + spot["record_bytes"]]
    packed_bytes = index.select("frame", "frame_bytes").distinct().agg(F.sum("frame_bytes")).first()[0]
    records = warc.read_records(index, task_bytes=packed_bytes // 5)
    assert records.rdd.getNumPartitions() >= 5 and records.count() == 60
