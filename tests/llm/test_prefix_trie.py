"""The trie of beginnings against a plain dictionary of prefixes; all turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nutriframe.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def _expected(rows):
    members = {}
    for conv_id, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1) if conv_id is not None else ():
            members.setdefault(turns[:depth], []).append((conv_id, len(turns) == depth))
    out = []
    for node, found in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other[: len(node) + 1] for other in below if len(other) > len(node)}
        leaves = sum(not any(len(x) > len(other) and x[: len(other)] == other for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(c for c, last in found if last))
        parent = min(members[node[:-1]])[0] if node else None
        out.append((min(found)[0], len(node), parent, len(found), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_nodes_equal_plain_prefixes(spark, shards):
    rng = random.Random(6)
    turns = [("user", "hi"), ("user", "Grüße"), ("assistant", "hi"), ("assistant", None), (None, "x"), ("", "x")]
    rows = [(i * 7 % 501, [rng.choice(turns[: rng.randrange(1, 7)]) for _ in range(rng.choice([0, 1, 2, 3, 3, 8]))]) for i in range(300)]
    rows += [(1000 + i, [turns[0]] * 3) for i in range(150)] + [(2000, None), (None, [turns[0]]), (3, [turns[1]]), (3, [turns[1]]), (3000, [turns[2]] * 600), (3001, [turns[2]] * 600)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"path": F.lit("x"), "depth": F.lit(1)}).repartition(3)
    assert sorted([tuple(r) for r in prefix_trie(table, shards=shards).collect()], key=repr) == _expected(rows)


def test_long_lists_of_copies_cross_pieces_and_shards(spark):
    rows = [(i, [("user", "same")]) for i in range(5000)]
    got = {r["depth"]: r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), shards=3).collect()}
    assert got[1]["n_convs"] == 5000 and got[1]["saved_tokens"] == 4999 * 4
    assert got[1]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
