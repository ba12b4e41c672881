"""The trie of conversation beginnings: which openings are shared, by how many, and what caching them saves.

1. Every conversation becomes a path, one hash per turn.  Sorted by path, all members of a node stand together.
2. Splitters, conversations from a sample, cut the sorted order into shards of about equal size.  A node has
   members in several shards only if it lies on the path of a splitter.  Those nodes are the skeleton.
   It depends on the number of shards, not on that of conversations, and every task knows it.
3. Each shard is walked once in order.  Nodes off the skeleton are finished there; of skeleton nodes the shard
   returns what it has seen.
4. The parts of the skeleton nodes are added up, from the deepest to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.session import materialize

#: Characters of one turn's hash in a path.
_STEP = 32
#: Sampled conversations for each shard, and conversation ids in one row on their way to a skeleton node.
_SAMPLES, _PIECE = 16, 1000
_PARTS = pa.schema(
    [(name, pa.int64()) for name in ("splitter", "depth", "shard", "piece", "cost", "conv_id", "parent_splitter", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends", pa.string())]
)
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _shared(one: str, other: str) -> int:
    """How many turns two paths have in common at their beginning."""
    depth, most = 0, min(len(one), len(other))
    while depth < most and one[depth : depth + _STEP] == other[depth : depth + _STEP]:
        depth += _STEP
    return depth // _STEP


@dataclass
class Skeleton:
    """Splitters in order.  ``first[i][d]`` is the first splitter that begins with the same d turns as splitter i.

    That splitter and d name a node; in the order of these names, nodes follow their parents.
    """

    splitters: list[tuple[str, int]]
    first: list[list[int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        for i, (path, _) in enumerate(self.splitters):
            same = _shared(path, self.splitters[i - 1][0]) + 1 if i else 0
            own = [i] * (len(path) // _STEP + 1)
            self.first.append((self.first[-1][:same] if i else []) + own[same:])

    def shard(self, path: str, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id)) - 1

    def names(self, path: str, shard: int) -> list[int]:
        """The first splitter of each skeleton node on a path of the shard, from the root on."""
        near = max(range(shard, min(shard + 2, len(self.splitters))), key=lambda i: _shared(path, self.splitters[i][0]))
        return self.first[near][: _shared(path, self.splitters[near][0]) + 1]


@dataclass
class _Node:
    depth: int
    cost: int
    splitter: int | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    pieces: int = 0
    ends: list[str] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)  #: finished children, until the smallest member is known

    def finish(self, parent: _Node | None) -> None:
        """Complete the sums, whose parts below are all known, and pass them on."""
        self.n_leaves += not self.n_children
        self.saved += (self.n_convs - 1) * self.cost
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved += self.saved


class _Walk:
    """Walks the sorted conversations of shards and collects rows of ``_PARTS``."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.shard, self.path, self.stack, self.rows = skeleton, None, "", [], []

    def add(self, shard: int, path: str, conv_id: int, costs: list[int]) -> None:
        if shard != self.shard:
            self.close(0)
            self.shard, self.path = shard, ""
        self.close(_shared(path, self.path) + 1)
        names = self.skeleton.names(path, shard) if len(self.stack) <= len(costs) else []
        for depth in range(len(self.stack), len(costs) + 1):
            self.stack.append(_Node(depth, costs[depth - 1] if depth else 0, names[depth] if depth < len(names) else None))
        for node in self.stack:
            node.n_convs += 1
            node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        self.path, last = path, self.stack[-1]
        last.ends.append(str(conv_id))
        if last.splitter is not None and len(last.ends) == _PIECE:
            self._part(last, 0, 0, 0, 0)

    def _part(self, node: _Node, *sums: int) -> None:
        ends, node.ends = ",".join(node.ends), []
        self.rows.append((node.splitter, node.depth, self.shard, node.pieces, node.cost, node.conv_id, None, None, *sums, ends))
        node.pieces += 1

    def close(self, depth: int) -> None:
        """Leave all nodes of this depth and below."""
        while len(self.stack) > depth:
            node = self.stack.pop()
            self.rows += [(*row[:7], node.conv_id, *row[8:]) for row in node.waiting]
            if node.splitter is not None:
                self._part(node, node.n_convs, node.n_children, node.n_leaves, node.saved)
                continue
            parent = self.stack[-1]
            node.finish(parent)
            ends = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
            row = (None, node.depth, None, None, None, node.conv_id, parent.splitter, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends)
            (self.rows if parent.splitter is not None else parent.waiting).append(row)

    def taken(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(_PARTS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _PARTS.types)], schema=_PARTS)


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of skeleton nodes, which come in the order of their names, and finish the nodes."""
    stack, rows = [], []

    def close(depth: int) -> None:
        while len(stack) > depth:
            node, digest = stack.pop()
            parent = stack[-1][0] if stack else None
            node.finish(parent)
            rows.append((node.splitter, node.conv_id, node.depth, parent.conv_id if parent else None, node.n_convs, node.n_children, node.n_leaves, node.saved, digest.hexdigest()))

    def taken() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["splitter", *_COLUMNS])
        rows.clear()
        return out.astype({"parent_conv_id": "Int64"})

    for batch in batches:
        for part in batch.itertuples(index=False):
            if len(stack) <= part.depth or stack[part.depth][0].splitter != part.splitter:
                close(part.depth)
                stack.append((_Node(part.depth, part.cost, part.splitter, part.conv_id), hashlib.sha256()))
            node, digest = stack[part.depth]
            if part.ends:
                digest.update((("," if node.pieces else "") + part.ends).encode())
                node.pieces += 1
            node.conv_id = min(node.conv_id, part.conv_id)
            node.n_convs += part.n_convs
            node.n_children += part.n_children
            node.n_leaves += part.n_leaves
            node.saved += part.saved_tokens
        yield taken()
    close(0)
    yield taken()


def prefix_trie(conversations: DataFrame, cost: Callable[[Column], Column] = F.octet_length, shards: int | None = None) -> DataFrame:
    """Return one row per distinct beginning of conversations, the empty one included.

    ``conversations`` holds conv_id and turns, an array of structs with role and text; null arrays, roles and
    texts count as empty.  A node is named by its smallest member's conv_id and its depth in turns.
    n_convs counts its members, n_children the nodes one turn longer, n_leaves the childless nodes from it
    on.  saved_tokens adds up, from the node on, what a cache of beginnings saves: the ``cost`` of a node's
    last text for every member but one.  ends_sha256 is the digest of the conv_ids that end here, ascending
    and joined by commas; the list itself may be too long for a row.

    Rows that repeat a conv_id are members of their own.  Rows without one are left out.  Without any
    conversation there is no node.  Other columns are ignored.
    """
    spark = conversations.sparkSession
    words = lambda turn, part: F.coalesce(turn[part], F.lit(""))
    key = lambda t: F.md5(F.concat(F.length(words(t, "role")).cast("string"), F.lit(":"), words(t, "role"), words(t, "text")))
    paths = conversations.where("conv_id is not null").select("conv_id", F.coalesce("turns", F.array()).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", key), "").alias("path"),
        F.transform("turns", lambda t: cost(words(t, "text")).cast("bigint")).alias("costs"),
    )
    paths = materialize(paths, "conversation_paths")
    shards = shards or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = paths.orderBy(F.xxhash64("conv_id"), "path").select("path", "conv_id").limit(_SAMPLES * shards).collect()
    drawn = sorted(map(tuple, drawn))
    cuts = {drawn[i * len(drawn) // shards] for i in range(1, shards)} if drawn else set()
    skeleton = Skeleton([("", -(1 << 63)), *sorted(cuts)])

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([skeleton.shard(p, c) for p, c in zip(path, conv_id)], dtype="int32")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = _Walk(skeleton)
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("shard", "path", "conv_id", "costs"))):
                at.add(*row)
            yield at.taken()
        at.close(0)
        yield at.taken()

    dealt = paths.withColumn("shard", shard("path", "conv_id")).repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    schema = ", ".join(f"{f.name} {'string' if f.name == 'ends' else 'bigint'}" for f in _PARTS)
    parts = materialize(dealt.mapInArrow(walk, schema), "trie_parts")
    order = ["splitter", "depth", "shard", "piece"]
    sums = parts.where("splitter is not null").drop("parent_splitter", "parent_conv_id").repartition(1).sortWithinPartitions(*order)
    types = ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'bigint'}" for name in ["splitter", *_COLUMNS])
    top = materialize(sums.mapInPandas(_merged, types), "trie_skeleton")
    # The skeleton has at most one node for each turn of a splitter.
    parents = F.broadcast(top.select(F.col("splitter").alias("parent_splitter"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("known")))
    rest = parts.where("splitter is null").join(parents, ["parent_splitter", "depth"], "left")
    rest = rest.withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "known"), "ends_sha256": F.col("ends")})
    return top.select(_COLUMNS).unionByName(rest.select(_COLUMNS))
