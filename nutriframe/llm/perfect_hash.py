"""A minimal perfect hash: n known keys get the slots 0 to n - 1 at about three bits a key.

Keys are marked in a bitmap at a hashed place.  Those that share a place with another key try again in the
next, smaller bitmap.  A key's slot is the number of marks before its own.  An unknown key may get a slot
too, so that the caller has to compare a fingerprint kept there.
"""

from __future__ import annotations

import numpy as np

from nutriframe.llm.word_hashes import mix

#: Places for each key that a bitmap has to serve.
_ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys (rows of two 64-bit words) fall in the bitmap of a level."""
    with np.errstate(over="ignore"):
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """Bitmaps of the levels for distinct keys, an array of shape (n, 2)."""
    levels = []
    while len(keys):
        size = -(-_ROOM * len(keys) // 64) * 64
        at = _places(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[at]]
    return levels


class PerfectHash:
    """Looks up slots in the bitmaps that ``build`` made."""

    def __init__(self, levels: list[bytes]):
        self.marks, self.ranks, total = [], [], 0
        for level in levels:
            words = np.frombuffer(level, np.uint8)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.marks.append(words)
            self.ranks.append(np.concatenate([[total], total + before]))
            total = int(self.ranks[-1][-1])
        self.n = total

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that no level knows, which are surely unknown."""
        out, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.marks, self.ranks)):
            at = _places(keys[open_keys], level, 8 * len(words))
            byte, bit = at >> 3, at & 7
            found = (words[byte] >> (7 - bit).astype(np.uint8)) & 1 == 1
            earlier = words[byte].astype(np.uint16) >> (8 - bit).astype(np.uint16)
            out[open_keys[found]] = (ranks[byte] + np.bitwise_count(earlier))[found]
            open_keys = open_keys[~found]
        return out
