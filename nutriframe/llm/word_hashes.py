"""Hashes of words and word shingles, computed for a whole batch of texts at once.

A word is a run of bytes other than the ASCII white space characters, with A-Z lower-cased.  The
texts of a batch are treated as one byte array: a running polynomial sum (modulo 2**64) gives every
word's hash by one subtraction, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64)
        x ^= x >> np.uint64(33)
        x *= np.uint64(0xFF51AFD7ED558CCD)
        x ^= x >> np.uint64(33)
        x *= np.uint64(0xC4CEB9FE1A85EC53)
        x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


def hash_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes of ``texts`` in order, and where each text's words begin.

    The second array has one more entry than there are texts; text i owns the hashes between entries
    i and i + 1.  A missing text has no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found, counts, at = [], np.zeros(len(raw), np.int64), 0
    while at < len(raw):
        end, size = at, 0
        while end < len(raw) and (end == at or size + len(raw[end]) < _CHUNK):
            size += len(raw[end]) + 1
            end += 1
        hashes, starts = _hash_buffer(b"\n".join(raw[at:end]) + b"\n")
        edges = np.cumsum([0] + [len(r) + 1 for r in raw[at:end]])
        counts[at:end] = np.diff(np.searchsorted(starts, edges))
        found.append(hashes)
        at = end
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), offsets


def _hash_buffer(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = _LOWER[np.frombuffer(buffer, np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = change[::2], change[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(hashes), starts


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter, non-empty text counts as one run."""
    if not len(words):
        return words
    size_here = min(size, len(words))
    total = np.zeros(len(words) - size_here + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size_here):
            total = total * np.uint64(0x100000001B3) + words[i : i + len(total)]
        total += np.uint64(size_here)
    return mix(total)
