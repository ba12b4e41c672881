"""Find benchmark items inside documents by greedy string tiling.

Five-word seeds that a document shares with an item name the candidates.  For each, the longest common
runs of words that do not overlap are marked, longest first; runs are found by hashes of all windows of
one length (running Karp-Rabin) and compared word by word.  The share of an item's words that is covered
tells how much of it the document holds, in whatever order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.text_batches import text_slices
from nutriframe.llm.word_hashes import hash_words, shingle_hashes

_MULTIPLIER = 0x100000001B3
_GAP = 64


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all windows of ``size`` words, by doubling."""
    out, have = None, 0
    block, block_size = words.copy(), 1
    with np.errstate(over="ignore"):
        rest = size
        while rest:
            if rest & 1:
                if out is None:
                    out, have = block, block_size
                else:
                    n = len(words) - have - block_size + 1
                    out = out[:n] * np.uint64(pow(_MULTIPLIER, block_size, 1 << 64)) + block[have : have + n]
                    have += block_size
            rest >>= 1
            if rest:
                n = len(words) - 2 * block_size + 1
                if n <= 0:
                    return np.zeros(0, np.uint64)
                block = block[:n] * np.uint64(pow(_MULTIPLIER, block_size, 1 << 64)) + block[block_size : block_size + n]
                block_size *= 2
    return out


def _free_windows(marked: np.ndarray, size: int) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked)])
    return sums[size:] == sums[: len(sums) - size]


def tiles(text: np.ndarray, item: np.ndarray, shortest: int = 5) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-hash arrays: (position in text, position in item, words)."""
    found: list[tuple[int, int, int]] = []
    taken, covered = np.zeros(len(text), bool), np.zeros(len(item), bool)

    def matches(size: int) -> tuple[np.ndarray, np.ndarray]:
        """Free windows of the item, and for each the first free equal window of the text."""
        if size > min(len(text), len(item)):
            return np.zeros(0, int), np.zeros(0, int)
        here, there = np.flatnonzero(_free_windows(taken, size)), np.flatnonzero(_free_windows(covered, size))
        hashes, first = np.unique(_window_hashes(text, size)[here], return_index=True)
        wanted = _window_hashes(item, size)[there]
        at = np.minimum(np.searchsorted(hashes, wanted), max(len(hashes) - 1, 0))
        same = hashes[at] == wanted if len(hashes) else np.zeros(len(wanted), bool)
        return there[same], here[first[at[same]]]

    most = min(len(text), len(item))
    while most >= shortest:
        low, high = shortest - 1, most  # a common run of some length contains one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        if low < shortest:
            break
        most = low
        for j, i in zip(*matches(low), strict=True):
            window, part = slice(i, i + low), slice(j, j + low)
            if not taken[window].any() and not covered[part].any() and (text[window] == item[part]).all():
                taken[window] = covered[part] = True
                found.append((int(i), int(j), low))
    return found


@dataclass
class BenchmarkIndex:
    """The items' words, and their seeds in order of hash."""

    item_ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, item_ids: Sequence[int | None], texts: Sequence[str | None], seed: int = 5) -> BenchmarkIndex:
        """Items with fewer than ``seed`` words have no seeds and are never found."""
        hashes, offsets = hash_words(texts)
        words = [hashes[a:b] for a, b in zip(offsets, offsets[1:])]
        runs = [shingle_hashes(w, seed) if len(w) >= seed else w[:0] for w in words]
        owners = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        seeds = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        return cls(list(item_ids), words, seeds[order], owners[order])

    def search(self, texts: Sequence[str | None], seed: int, coverage: float) -> list[list[dict]]:
        """The items that each text holds to at least ``coverage``, with the number of words found."""
        out: list[list[dict]] = [[] for _ in texts]
        hashes, offsets = hash_words(texts)
        if len(hashes) < seed or not len(self.seeds):
            return out
        runs = shingle_hashes(hashes, seed)
        at = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        hits = np.flatnonzero(self.seeds[at] == runs)
        texts_hit = np.searchsorted(offsets, hits, side="right") - 1
        inside = hits + seed <= offsets[texts_hit + 1]
        hits, texts_hit = hits[inside], texts_hit[inside]
        for i in np.unique(texts_hit):
            own = hits[texts_hit == i]
            first, last = np.searchsorted(self.seeds, runs[own]), np.searchsorted(self.seeds, runs[own], side="right")
            for k in np.unique(np.concatenate([self.owners[a:b] for a, b in zip(first, last, strict=True)])):
                # Only words near a seed can be part of a tile; a gap of unique values keeps stretches apart.
                item = self.words[k]
                near = np.zeros(offsets[i + 1] - offsets[i] + 1, np.int64)
                np.add.at(near, np.maximum(own - offsets[i] - len(item), 0), 1)
                np.add.at(near, np.minimum(own - offsets[i] + len(item), len(near) - 1), -1)
                keep = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                words = hashes[offsets[i] + keep]
                breaks = np.flatnonzero(np.diff(keep) > 1) + 1
                words = np.insert(words, breaks, np.uint64(_GAP) + np.arange(len(breaks), dtype=np.uint64))
                covered = sum(size for *_, size in tiles(words, item, seed))
                if covered >= coverage * len(item):
                    out[i].append({"item_id": self.item_ids[k], "words": covered, "coverage": covered / len(item)})
        return out


def benchmark_hits(benchmark: DataFrame, text: str = "text", coverage: float = 0.5, seed: int = 5, block_bytes: int = 32_000_000) -> Column:
    """Column expression: the benchmark items in a text, as an array of (item_id, words, coverage).

    An item counts when runs of at least ``seed`` words cover ``coverage`` of its words.  ``benchmark`` has
    item_id and text; items with equal texts are reported under the smallest id, null and very short ones
    never.  Items go to the executors in blocks of about ``block_bytes`` characters, so a benchmark of any
    size is searched in full while each task holds one block at a time.
    """
    items = benchmark.where(F.length("text") > 0).groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks = total // block_bytes + 1
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        columns.append(_search_column([r["item_id"] for r in rows], [r["text"] for r in rows], text, coverage, seed))
    return F.concat(*columns)


def _search_column(item_ids: list, texts: list[str], text: str, coverage: float, seed: int) -> Column:
    index = BenchmarkIndex.build(item_ids, texts, seed)

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [hits for part in text_slices(batch.tolist()) for hits in index.search(part, seed, coverage)]
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(search, "array<struct<item_id:bigint,words:bigint,coverage:double>>")(F.col(text))
