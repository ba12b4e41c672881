"""Pack tokenised documents into fixed-length training sequences by vector bin packing.

Every sequence has three limits at once: tokens, segments (pieces of documents) and loss-bearing tokens.
A sequence takes, again and again, the waiting document whose demand has the largest dot product with
the room that is left.  When no whole document fits, one is cut to fill the rest, so padding is left only
in the last sequence of each Spark task.  A task keeps a bounded pool of waiting documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE of this family splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, token_bytes binary, "
    "doc_tokens bigint, sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class _Item:
    """A document, or what is left of one, waiting for a sequence."""

    doc_id: int
    ids: np.ndarray
    free: int  #: leading ids without loss (the prompt)
    at: int = 0

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids) - self.at, 1, len(self.ids) - max(self.at, self.free)

    def most(self, room: np.ndarray) -> int:
        """The longest piece from here that keeps within the room for tokens and for loss."""
        return int(min(len(self.ids) - self.at, room[0], max(0, self.free - self.at) + room[2]))


@dataclass
class Packer:
    """Packs items into numbered sequences and collects the pieces as rows."""

    limits: Limits
    next_id: int
    pool: list[_Item] = field(default_factory=list)
    pieces: list[tuple] = field(default_factory=list)

    def fill(self, keep: int) -> None:
        """Build full sequences until at most ``keep`` items wait; 0 also closes the last sequence."""
        full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        demand = np.array([x.demand() for x in self.pool], float).reshape(-1, 3)
        waiting = len(self.pool)
        while waiting > keep:
            room, offset = full.copy(), 0
            while waiting and room.min() >= 1 or (waiting and room[2] < 1 <= min(room[:2])):
                fits = (demand <= room).all(axis=1)
                if room[1] == 1 and (demand[:, 0] >= room[0]).any():
                    fits &= demand[:, 0] == room[0]  # the last segment has to fill the sequence
                if fits.any():
                    i = int(np.argmax(np.where(fits, (demand / full) @ (room / full), -1)))
                else:
                    i = int(np.argmax(np.where(demand[:, 0] < np.inf, demand[:, 0], -1)))
                item = self.pool[i]
                length = item.most(room)
                if length < 1:
                    break
                end = item.at + length
                loss = max(0, end - max(item.at, item.free))
                self.pieces.append((item.doc_id, item.at, length, loss, item.ids[item.at : end].tobytes(), len(item.ids), self.next_id, offset))
                item.at, offset = end, offset + length
                room -= (length, 1, loss)
                if end == len(item.ids):
                    demand[i] = np.inf
                    waiting -= 1
                else:
                    demand[i] = item.demand()
            self.next_id += 1
        self.pool = [x for x in self.pool if x.at < len(x.ids)]


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks; the end-of-text mark has the next free id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pack_documents(
    documents: DataFrame, rank_file: str, limits: Limits = Limits(), prompt: str | None = None, end_id: int = 0, pool: int = 1024,
) -> DataFrame:
    """Return one row per piece of a document, with its place in a sequence.

    ``documents`` needs doc_id and text; ``prompt`` may name a column with text that comes first and bears
    no loss.  Null texts are empty.  A document is its ids followed by ``end_id``, so that an empty one has
    one id.  ``token_bytes`` holds the piece's ids as little-endian unsigned 32-bit integers; a sequence is
    its pieces joined by ``offset``.  An empty table gives no rows.
    """
    before = F.coalesce(F.col(prompt), F.lit("")) if prompt else F.lit("")
    rows = documents.select("doc_id", before.alias("prompt"), F.coalesce("text", F.lit("")).alias("text"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_tokenizer(rank_file)
        encode = lambda text: encoder.encode_to_numpy(text, allowed_special="all").astype("<u4")
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]

        def packed() -> pd.DataFrame:
            out, packer.pieces = pd.DataFrame(packer.pieces, columns=names), []
            return out

        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            for doc_id, first, text in zip(ids, batch["prompt"], batch["text"], strict=True):
                head = encode(first) if first else np.zeros(0, "<u4")
                tokens = np.concatenate([head, encode(text), np.array([end_id], "<u4")])
                packer.pool.append(_Item(None if doc_id is pd.NA else doc_id, tokens, len(head)))
                if len(packer.pool) >= 2 * pool:
                    packer.fill(pool)
                    yield packed()
        packer.fill(0)
        if packer.pieces:
            yield packed()

    return rows.mapInPandas(pack, PIECE_SCHEMA)
