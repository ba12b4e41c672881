"""Align the tokens of two tokenizers over the same text, byte by byte.

Both token streams cover the same bytes.  For every token, an as-of join on the start offset, keyed by
document, finds the other side's token that covers its first byte.  The union of both directions is the list
of all overlaps; an overlap whose tokens end together closes a group.  Within a group no smaller part of the
text is a whole number of tokens on either side, so all tokens of its two sides are linked.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriframe.llm.packing import load_tokenizer
from nutriframe.llm.text_batches import text_slices
from nutriframe.session import dimension, materialize

_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())]))
_SCHEMA = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()), ("pairs", _PAIRS)])
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<struct<pair:bigint,links:bigint>>"


@dataclass
class Side:
    """One tokenizer: what encodes a list of texts, a space in front of each, and the bytes of every token id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        #: Ids as text, with what may follow them in the list of groups.
        self.names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(len(self.tokens))], object)

    def gives_back(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode()


def byte_side(rank_file: str) -> Side:
    """Byte-level BPE from a rank file; special tokens count as text."""
    encoder = load_tokenizer(rank_file)
    with open(rank_file, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines]
    return Side(lambda texts: [encoder.encode_ordinary(" " + t) for t in texts], tokens)


def piece_side(model_file: str) -> Side:
    """A sentencepiece model, which puts the space in front itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


def overlaps(docs_a: np.ndarray, starts_a: np.ndarray, docs_b: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (token of a, token of b) that share a byte, in text order.

    Starts ascend through all documents, and both sides cover the same bytes of each.
    """
    side = lambda docs, starts, name: pd.DataFrame({"doc": docs, "start": starts, name: np.arange(len(starts))})
    a, b = side(docs_a, starts_a, "a"), side(docs_b, starts_b, "b")
    under_a, under_b = pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")
    both = pd.concat([under_a, under_b[starts_a[under_b["a"]] != under_b["start"]]])
    order = np.argsort(both["start"].to_numpy(), kind="stable")
    return both["a"].to_numpy()[order], both["b"].to_numpy()[order]


def _cells(groups: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the different ids in each group."""
    cells, counts = np.unique(groups * most + ids, return_counts=True)
    return cells // most, cells % most, counts


def _align(texts: Sequence[str], a: Side, b: Side) -> pa.RecordBatch:
    """Columns of ``ALIGNED`` but doc_id."""
    encoded = [(x, y) if t and a.gives_back(x, t) and b.gives_back(y, t) else ((), ()) for t, x, y in zip(texts, a.encode(texts), b.encode(texts))]
    flat = [np.frombuffer(array("q", chain.from_iterable(lists)), np.int64) for lists in zip(*encoded)]
    counts = [np.array(list(map(len, lists)), np.int64) for lists in zip(*encoded)]
    docs = [np.repeat(np.arange(len(texts)), n) for n in counts]
    ends = [np.cumsum(side.sizes[own]) for side, own in zip((a, b), flat)]
    in_a, in_b = overlaps(docs[0], ends[0] - a.sizes[flat[0]], docs[1], ends[1] - b.sizes[flat[1]])
    closing = ends[0][in_a] == ends[1][in_b]
    group = np.cumsum(closing) - closing
    groups = [np.zeros(len(own), np.int64) for own in flat]
    groups[0][in_a], groups[1][in_b] = group, group
    n_groups = int(closing.sum())
    sizes = [np.bincount(g, minlength=n_groups) for g in groups]
    doc_of = np.zeros(n_groups, np.int64)
    doc_of[groups[0]] = docs[0]
    per_doc = lambda values: np.bincount(doc_of, values, len(texts)).astype(np.int64)

    # A run of one token, however long, is one cell of its group, so that its links need not be listed.
    (ga, ia, na), (gb, ib, nb) = (_cells(g, own, len(side.tokens)) for g, own, side in zip(groups, flat, (a, b)))
    first, width = np.searchsorted(gb, np.arange(n_groups)), np.bincount(gb, minlength=n_groups)
    left = np.repeat(np.arange(len(ga)), width[ga])
    right = first[ga[left]] + np.arange(len(left)) - np.repeat(np.cumsum(width[ga]) - width[ga], width[ga])
    keys = (doc_of[ga[left]] * len(a.tokens) + ia[left]) * len(b.tokens) + ib[right]
    order = np.argsort(keys)
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    links = np.add.reduceat((na[left] * nb[right])[order], cuts) if len(cuts) else np.zeros(0, np.int64)
    doc_a, id_b = np.divmod(keys[order][cuts], len(b.tokens))
    doc, id_a = np.divmod(doc_a, len(a.tokens))
    listed = pa.StructArray.from_arrays([pa.array(id_a << 32 | id_b), pa.array(links)], fields=list(_PAIRS.value_type))
    pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)), listed, type=_PAIRS)

    # Each group is its tokens of a, then those of b.
    before = [np.cumsum(n) - n for n in sizes]
    words = np.empty(len(flat[0]) + len(flat[1]), object)
    last = [np.append(np.diff(g) != 0, True)[: len(g)] for g in groups]
    words[np.arange(len(flat[0])) + before[1][groups[0]]] = a.names[flat[0], np.where(last[0], 1, 0)]
    words[np.arange(len(flat[1])) + (before[0] + sizes[0])[groups[1]]] = b.names[flat[1], np.where(last[1], 2, 0)]
    edges = np.cumsum([0, *(counts[0] + counts[1])])
    spelled = ["".join(words[i:j])[:-1] for i, j in zip(edges, edges[1:])]
    numbers = [*counts, np.bincount(doc_of, minlength=len(texts)), per_doc(sizes[0] * sizes[1])]
    return pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.array(spelled, pa.string()), pairs], schema=pa.schema(list(_SCHEMA)[1:]))


def align_tokens(documents: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Return the columns of ``ALIGNED`` for every row of ``documents`` (doc_id and text).

    n_a and n_b count the tokens of the byte-level BPE in ``rank_file`` and of the sentencepiece model in
    ``model_file``, n_groups the groups, and n_links the linked pairs of one token from either side.
    ``groups`` spells them out by token ids: ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has the different linked id
    pairs, a * 2**32 + b, with the number of their links.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens.  Rows
    may repeat or lack a doc_id.  Other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_side(rank_file), piece_side(model_file)
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"].to_pylist()):
                done = _align([t or "" for t in texts], a, b)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), *done.columns], schema=_SCHEMA)
                at += len(texts)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common each document's links are to the rows of ``align_tokens``; ``pairs`` and ``groups`` go.

    The count of an id pair is the number of documents (rows) that link it.  n_best is the number of a
    document's links whose count is the highest of their a-side id, ties included, and count_sum adds the
    counts of all its links.
    """
    rows = materialize(aligned.drop("groups").withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")
    pairs = rows.select("row", F.inline("pairs"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    # An id of one side meets at most the vocabulary of the other.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = materialize(counts.withColumn("best", F.col("n") == F.max("n").over(same_a)), "link_counts")
    known = pairs.join(dimension(counts, 1_000_000), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum")
    )
    return rows.drop("pairs").join(known, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
