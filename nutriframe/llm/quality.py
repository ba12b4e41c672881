"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its neighbours.  Labels exist only
for documents, so the lines of a bad document start as bad; after a first fit, its lines that look good
are relabelled and the field is fitted again.  A document's score is the length-weighted mean of its
lines' probabilities of being good, mapped to a probability by a one-variable logistic fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.llm import crf
from nutriframe.llm.text_batches import text_slices
from nutriframe.llm.training_rows import labelled_sample

GOOD, BAD = 0, 1
_BINS = 12
#: Symbols that prose uses seldom; a line full of them is a table, markup or noise.
_RARE = "|#$%&*<>{}[]\\^~=_+@/"
_CLASSES = np.zeros(0x250, np.uint8)
for _c in range(0x250):
    _t = chr(_c)
    _CLASSES[_c] = 1 if _t.isupper() else 2 if _t.isdigit() else 3 if _t in _RARE else 4 if _t in ".,;:!?'\"()-" else 0
_SHARED = 6
_OWN = 12
N_FEATURES = (_OWN + 2 * _SHARED) * _BINS


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bin 0 for none, then finer bins for small shares than for large ones."""
    share = part / np.maximum(whole, 1)
    return np.where(part > 0, 1 + np.searchsorted([0.01, 0.03, 0.06, 0.1, 0.15, 0.25, 0.4, 0.6, 0.8, 0.95], share), 0)


def line_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and lengths of all lines, and where each text's lines begin.

    A missing or empty text is one empty line.
    """
    lines, counts = [], []
    for text in texts:
        own = (text or "").split("\n")
        lines += own
        counts.append(len(own))
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    lengths = np.array([len(x) for x in lines], np.int64)
    codes = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _CLASSES[np.minimum(codes, len(_CLASSES) - 1)]
    ends = np.cumsum(lengths + 1)
    kind_counts = []
    for kind in (1, 2, 3, 4):
        sums = np.concatenate([[0], np.cumsum(kinds == kind)])
        kind_counts.append(sums[ends] - sums[ends - lengths - 1])
    words, distinct, repeats, edges, again = (np.zeros(len(lines), np.int64) for _ in range(5))
    seen: set[str] = set()
    starts = set(offsets.tolist())
    for i, line in enumerate(lines):
        if i in starts:
            seen = set()
        split = line.split()
        words[i] = len(split)
        distinct[i] = len(set(split))
        repeats[i] = sum(map(str.__eq__, split, split[1:]))
        again[i] = line in seen
        seen.add(line)
        if split:
            edges[i] = 1 + (line[0].isupper() + 2 * line[0].islower()) * 3 + (line[-1] in ".!?…\"'") + 2 * (line[-1] in ",;:")
    size = np.minimum(np.log2(lengths + 1).astype(np.int64), _BINS - 1)
    shared = [
        _share_bin(kind_counts[0], lengths), _share_bin(kind_counts[2], lengths), _share_bin(kind_counts[3], lengths),
        _share_bin(words - distinct, words), _share_bin(repeats, words), size,
    ]
    own = [
        *shared, _share_bin(kind_counts[1], lengths), np.minimum(edges, _BINS - 1), again,
        np.minimum(lengths // np.maximum(words, 1), _BINS - 1), np.minimum(np.log2(words + 1).astype(np.int64), _BINS - 1),
        (words == distinct) * np.minimum(words, _BINS - 1),
    ]
    columns = own
    first, last = np.zeros(len(lines), bool), np.zeros(len(lines), bool)
    first[offsets[:-1]] = True
    last[offsets[1:] - 1] = True
    for move, edge in ((1, first), (-1, last)):
        columns += [np.where(edge, _BINS - 1, np.roll(x, move)) for x in shared]
    features = np.stack(columns, axis=1) + np.arange(len(columns)) * _BINS
    return features, lengths + 1, offsets


@dataclass
class QualityModel:
    lines: crf.ChainModel
    slope: float
    base: float

    def raw(self, texts: Sequence[str | None]) -> np.ndarray:
        """Log-odds of the length-weighted mean probability of a good line."""
        if not len(texts):
            return np.zeros(0)
        features, lengths, offsets = line_features(texts)
        good = crf.marginals(self.lines, features, offsets)[:, GOOD] * lengths
        mean = np.add.reduceat(good, offsets[:-1]) / np.add.reduceat(lengths, offsets[:-1])
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw(texts) + self.base)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic fit, by Newton's method."""
    design, weight = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weight = weight - np.clip(np.linalg.solve(hessian, design.T @ (p - y) + 1e-2 * weight), -2, 2)
    return float(weight[0]), float(weight[1])


def fit_quality(texts: Sequence[str | None], good: Sequence[int]) -> QualityModel:
    """Fit on labelled texts (1 good, 0 bad); without any, every text scores 0.5."""
    if not len(texts):
        return QualityModel(crf.ChainModel(np.zeros((N_FEATURES, 2)), np.zeros((2, 2))), 0.0, 0.0)
    good = np.asarray(good, float)
    features, _, offsets = line_features(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    bad = good[owner] == 0
    states = np.where(bad, BAD, GOOD)
    for _ in range(2):
        model = crf.fit(features, states, offsets, N_FEATURES, 2)
        chance = crf.marginals(model, features, offsets)[:, BAD]
        worst = np.maximum.reduceat(chance, offsets[:-1])[owner]
        states = np.where(bad & ((chance >= 0.5) | (chance == worst)), BAD, GOOD)
    model = crf.fit(features, states, offsets, N_FEATURES, 2)
    fitted = QualityModel(model, 1.0, 0.0)
    fitted.slope, fitted.base = _logistic(fitted.raw(texts), good)
    return fitted


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 50_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    ``labels`` holds doc_id and quality; the rows are chosen by a hash of doc_id, so the same tables
    always give the same model.
    """
    rows = labelled_sample(documents, labels, "quality", max_rows, max_chars)
    return fit_quality([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Column expression: probability from 0 to 1 that the text is good; a null text counts as empty."""
    shared = model

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [shared.score(part) for part in text_slices(batch.tolist())]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return F.pandas_udf(score, "double")(F.col(text))
