"""Portable, seeded randomness for samples and folds.

A row's draw is the integer value of the first eight hex digits of
``md5('<seed>:<id>')``.  It depends only on the seed and the row's key, so
samples and folds do not change with partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit draw for ``key``: ``'42:1'`` gives 1494077868."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column | str, n_folds: int = 5, seed: int = DEFAULT_SEED) -> Column:
    """Fold number in 0..n_folds-1 from the seeded hash of ``key``."""
    return F.pmod(seeded_hash(key, seed), F.lit(n_folds)).cast("int")
