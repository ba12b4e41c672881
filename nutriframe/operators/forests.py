"""Random forests whose trees vote on held-out rows, grown in batches side by side.

A batch of trees is grown by one task, on the training rows that Spark sends there.  The task keeps those
rows and its trees, and lets the held-out rows pass by; their number does not matter.  Fitted trees leave the
task only as votes.

A tree is grown level by level.  One sort brings the rows of all open nodes into the order of the features
that their nodes have drawn, and running sums give the impurity of every possible split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MAX_DEPTH = 30

# Rows are counted in two halves of one number: those of class high above, all of them below.
_LOW_HALF = (1 << 32) - 1
_COUNTS = np.array([(times << 32) * high + times for times in range(16) for high in range(2)])


@dataclass
class Tree:
    """Nodes in arrays; the right child follows the left one.  A leaf's feature is -1, and ``high`` is its vote."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    high: np.ndarray

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """The vote on each row; ``columns`` has one line per feature."""
        node, width = np.zeros(columns.shape[1], np.int64), columns.shape[1]
        columns, offset = np.ravel(columns), self.feature * width
        rows = np.arange(len(node)) if self.feature[0] >= 0 else np.arange(0)
        while len(rows):
            at = node[rows]
            at = self.left[at] + (columns[offset[at] + rows] > self.threshold[at])
            node[rows] = at
            rows = rows[self.feature[at] >= 0]
        return self.high[node]


def _purity(high: np.ndarray, n: np.ndarray) -> np.ndarray:
    return (high * high + (n - high) ** 2) / n


def grow_tree(values: list[np.ndarray], ranks: np.ndarray, high: np.ndarray, tries: int, rng: np.random.Generator) -> Tree:
    """A tree on a bootstrap sample, split by Gini impurity on the best of ``tries`` features drawn per node.

    ``values`` are each feature's distinct values in order, ``ranks`` the rows' places among them.  Nodes are
    split until they are pure, no drawn feature helps, or the tree is ``MAX_DEPTH`` deep.  A cut between two
    values that have rows of one class only, and of the same, is never the best and is not scored.
    """
    bits = int(max(map(len, values))).bit_length()
    drawn = np.minimum(rng.poisson(1.0, len(high)), 15)
    rows = np.flatnonzero(drawn)
    packed = (drawn << 1 | high)[rows]  # how often the row was drawn, and its class
    node = np.zeros(len(rows), np.int64)
    n, n_high = np.array([drawn.sum()]), np.array([drawn[high].sum()])
    is_open = np.array([True])
    levels, first = [], 0
    ranks, width = np.ravel(ranks), len(high)
    for depth in range(MAX_DEPTH + 1):
        feature, threshold, left = np.full(len(n), -1), np.zeros(len(n)), np.zeros(len(n), np.int64)
        levels.append((feature, threshold, left, 2 * n_high > n))
        first += len(n)
        if depth == MAX_DEPTH or not len(rows):
            break
        best, cut = _purity(n_high, np.maximum(n, 1)) * (1 + 1e-12), np.zeros(len(n), np.int64)
        left_n, left_high = np.zeros_like(n), np.zeros_like(n)
        in_node = np.where(is_open, n_high << 32 | n, 0)
        before = np.cumsum(in_node) - in_node
        draws = rng.random((len(n), len(values))).argsort(axis=1)[:, :tries]
        for draw in draws.T:
            key = node << bits
            key |= ranks[(draw * width)[node] + rows]
            key <<= 5
            key |= packed
            key.sort()
            sums = np.cumsum(_COUNTS[key & 31])
            key >>= 5
            last = np.append(np.flatnonzero(key[1:] != key[:-1]), len(key) - 1)  # of each value in each node
            total, owner = sums[last], key[last] >> bits
            own = np.diff(total, prepend=0)
            own_high = own >> 32
            kind = (own_high > 0).astype(np.int8) + (own_high == own & _LOW_HALF)  # 1 has both classes
            scored = np.flatnonzero((owner[1:] == owner[:-1]) & ((kind[1:] != kind[:-1]) | (kind[1:] == 1)))
            if not len(scored):
                continue
            ends, of = last[scored], owner[scored]
            a = total[scored] - before[of]
            a, a_high = a & _LOW_HALF, a >> 32
            score = _purity(a_high, a) + _purity(n_high[of] - a_high, n[of] - a)
            groups = np.flatnonzero(np.diff(of, prepend=-1))
            top = np.zeros(len(n))
            top[of[groups]] = np.maximum.reduceat(score, groups)
            chosen = np.flatnonzero((score == top[of]) & (score > best[of]))
            chosen = chosen[np.flatnonzero(np.diff(of[chosen], prepend=-1))]  # the first of equal splits
            to, end = of[chosen], ends[chosen]
            mask = (1 << bits) - 1
            best[to], cut[to], feature[to] = score[chosen], key[end] & mask, draw[to]
            left_n[to], left_high[to] = a[chosen], a_high[chosen]
            for f in range(len(values)):
                own = draw[to] == f
                low, above = values[f][key[end[own]] & mask], values[f][key[end[own] + 1] & mask]
                middle = low + (above - low) / 2
                threshold[to[own]] = np.where(middle < above, middle, low)
        split = np.flatnonzero(feature >= 0)
        child = np.full(len(n), 2 * len(split))  # rows of a leaf go to a closed node behind the others
        child[split] = 2 * np.arange(len(split))
        left[split] = first + child[split]
        pair = lambda a, whole: np.stack([a[split], whole[split] - a[split]], axis=1).ravel()
        n, n_high = pair(left_n, n), pair(left_high, n_high)
        if not len(n):
            break
        is_open = (n_high > 0) & (n_high < n)
        node = child[node] + (ranks[(feature * width)[node] + rows] > cut[node])
        stay = np.append(is_open, [False, False])[node]
        if not stay.all():
            rows, node, packed = rows[stay], node[stay], packed[stay]
    return Tree(*map(np.concatenate, zip(*levels)))


def batch_votes(
    rows: DataFrame, n_batches: int, feature_sets: dict[str, Sequence[str]], n_trees: int, seed: int
) -> DataFrame:
    """For every held-out row of every batch, how many of the batch's trees vote for its class being high.

    ``rows`` has batch (0 .. n_batches - 1), held_out, row (a number that orders the rows), high and the
    features.  Each batch grows ``n_trees`` trees per feature set, each trying the square root of its number of
    features per split.  Returns batch, row and one column of votes per key of ``feature_sets``.  A batch
    without training rows returns nothing.
    """
    names = sorted({f for features in feature_sets.values() for f in features})
    places = {key: [names.index(f) for f in features] for key, features in feature_sets.items()}

    def grown(train: pd.DataFrame) -> dict[str, list[Tree]]:
        rng = np.random.default_rng([seed, int(train["batch"].iloc[0])])
        high = train["high"].to_numpy(bool)
        values, ranks = zip(*(np.unique(train[f].to_numpy(float), return_inverse=True) for f in names))
        ranks = np.stack(ranks).astype(np.int32)
        return {
            key: [grow_tree([values[i] for i in own], ranks[own], high, max(1, int(len(own) ** 0.5)), rng) for _ in range(n_trees)]
            for key, own in places.items()
        }

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        train, forests = [], None
        for frame in frames:
            held_out = frame["held_out"].to_numpy(bool)
            if not held_out.all():
                train.append(frame[~held_out])
            if not held_out.any() or not train:
                continue
            forests = forests or grown(pd.concat(train))
            test = frame[held_out]
            columns = test[names].to_numpy(float).T
            counts = {key: sum(tree.votes(columns[places[key]]).astype(np.int32) for tree in trees) for key, trees in forests.items()}
            yield test[["batch", "row"]].assign(**counts)

    # Training rows come first, in an order that does not depend on the shuffle.
    ordered = rows.select("batch", "held_out", "row", "high", *names).repartitionById(n_batches, "batch").sortWithinPartitions("held_out", "row")
    return ordered.mapInPandas(vote, "batch int, row long, " + ", ".join(f"{key} int" for key in feature_sets))
