"""Toxicity by weak supervision: many noisy voters, a generative label model, a linear classifier.

Each voter marks a document toxic, clean, or abstains.  The label model estimates, without labels, how
often every voter is right (expectation maximisation) and which voters repeat each other (correlation
of their votes that the class does not explain); repeated evidence is shared among correlated voters.
The classifier is a logistic regression on words and word beginnings, fitted to the model's posterior
labels.  Known labels add lexicon entries that the fixed list lacks, and set the share of toxic documents
and the score's calibration.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.training_rows import labelled_sample

#: Insults and slurs on character, by language; each word is one voter.
INSULTS = """
idiot idiots moron morons stupid dumb loser losers pathetic worthless scum disgusting clown trash garbage
imbecile fool jerk liar creep freak ugly vermin filth coward parasite bastard bitch asshole dumbass retard
idiotisch dumm dummkopf abschaum ekelhaft wertlos trottel arschloch
imbécile stupide débile ordure connard salaud minable
idiota idiotas estúpido estúpida imbécil basura escoria patético inútil gilipollas
""".split()
#: Phrases and shapes that point to abuse.
HOSTILE = [
    r"\b(?:you|they|he|she|u)(?: are|'re| r|'s| is)? (?:\w+ ){0,2}(?:idiot|moron|loser|clown|scum|trash|fool)s?\b",
    r"\b(?:this|that|these|those) (?:idiot|moron|loser|clown|scum|trash)s?\b",
    r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    r"\b(?:i|we) (?:hate|despise) (?:you|them|him|her)\b",
]
#: Vote for clean: no insult at all, or polite wording.
POLITE = [r"\b(?:please|thank you|thanks|merci|gracias|danke|bitte)\b"]
_WORD = re.compile(r"[^\W\d_]+")
_VOCABULARY = 5_000


def terms_of(text: str | None) -> set[str]:
    """The distinct words, and their first three to six letters as ``abc*`` where they are longer."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in (3, 4, 5, 6)))


def mined_terms(bags: Sequence[set[str]], toxic: np.ndarray, most: int = 150) -> list[str]:
    """Terms that labelled toxic texts hold and labelled clean ones hardly ever do, most frequent first.

    Of terms found in the same toxic texts, the shortest is kept.
    """
    inside, outside = Counter(), Counter()
    for bag, bad in zip(bags, toxic, strict=True):
        (inside if bad else outside).update(bag)
    lift = (len(toxic) - toxic.sum() + 1) / (toxic.sum() + 1)
    sure = [t for t, n in inside.items() if n >= 4 and n * lift >= 20 * (outside[t] * 1.0 + 0.5) and n >= 9 * outside[t]]
    chosen, holders = [], set()
    rows = {t: [] for t in sure}
    for i in np.flatnonzero(toxic):
        for t in rows.keys() & bags[i]:
            rows[t].append(i)
    for term in sorted(sure, key=lambda t: (-inside[t], len(t), t)):
        if len(chosen) < most and (key := tuple(rows[term])) not in holders:
            holders.add(key)
            chosen.append(term)
    return chosen


def votes(texts: Sequence[str | None], bags: Sequence[set[str]], lexicon: Sequence[str]) -> np.ndarray:
    """One row per text, one column per voter: 1 toxic, -1 clean, 0 no opinion."""
    hostile, polite = [re.compile(p) for p in HOSTILE], [re.compile(p) for p in POLITE]
    out = np.zeros((len(texts), len(lexicon) + len(hostile) + len(polite) + 1), np.int8)
    known = set(lexicon)
    for i, (text, bag) in enumerate(zip(texts, bags, strict=True)):
        low, hits = (text or "").lower(), known & bag
        row = [w in hits for w in lexicon] + [bool(p.search(low)) for p in hostile]
        out[i] = row + [-bool(p.search(low)) for p in polite] + [0 if hits else -1]
    return out


@dataclass
class LabelModel:
    """Log-odds that each possible vote adds, the voters' residual correlations, and the prior."""

    evidence: np.ndarray
    correlation: np.ndarray
    prior: float

    def posterior(self, cast: np.ndarray) -> np.ndarray:
        """Probability of toxic for each row of votes."""
        active = (cast != 0).astype(float)
        echoes = 1 + active @ np.abs(self.correlation)
        odds = np.take_along_axis(self.evidence.T, cast.astype(int) + 1, axis=0)
        total = np.log(self.prior / (1 - self.prior)) + (odds / echoes).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_label_model(cast: np.ndarray, prior: float, rounds: int = 25) -> LabelModel:
    """Estimate accuracies and correlations of the voters from their votes alone."""
    n, m = cast.shape
    prior = min(max(prior, 0.01), 0.99)
    model = LabelModel(np.zeros((m, 3)), np.zeros((m, m)), prior)
    if not n:
        return model
    toxic = np.where((cast > 0).any(axis=1), 0.9, 0.05)
    hot = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    for step in range(rounds):
        weight = toxic.sum(), (1 - toxic).sum()
        rates = [(np.tensordot(p, hot, (0, 0)) + 0.05) / (w + 0.15) for p, w in ((toxic, weight[0]), (1 - toxic, weight[1]))]
        model.evidence = np.log(rates[0] / rates[1])
        model.evidence[:, 1] = 0
        if step >= 5:
            expected = toxic[:, None] * (rates[0][:, 2] - rates[0][:, 0]) + (1 - toxic)[:, None] * (rates[1][:, 2] - rates[1][:, 0])
            rest = cast - expected
            scale = np.sqrt((rest**2).mean(axis=0)) + 1e-3
            model.correlation = (rest.T @ rest) / n / np.outer(scale, scale)
            np.fill_diagonal(model.correlation, 0)
            model.correlation[np.abs(model.correlation) < 0.1] = 0
        toxic = model.posterior(cast)
    return model


@dataclass
class ToxicityModel:
    """Weight of each term that counts, and the log-odds of a text without any."""

    weights: dict[str, float]
    base: float

    def score(self, text: str | None) -> float:
        hits = self.weights.keys() & terms_of(text)
        return float(1 / (1 + np.exp(-np.clip(self.base + sum(self.weights[w] for w in sorted(hits)), -30, 30))))


def fit_toxicity(texts: Sequence[str | None], toxic: Sequence[int], steps: int = 200) -> ToxicityModel:
    """Fit label model and classifier; ``toxic`` serves the lexicon, the prior and the final calibration."""
    if not len(texts):
        return ToxicityModel({}, 0.0)
    bags = [terms_of(t) for t in texts]
    known = np.asarray(toxic, float)
    lexicon = list(dict.fromkeys(INSULTS + mined_terms(bags, known)))
    cast = votes(texts, bags, lexicon)
    target = fit_label_model(cast, float(known.mean())).posterior(cast)
    seen, weighted = Counter(), Counter()
    for bag, p in zip(bags, target, strict=True):
        seen.update(bag)
        if p > 0.5:
            weighted.update(bag)
    rate = max(float((target > 0.5).mean()), 1e-6)
    # A term is a feature if toxic texts hold it clearly more, or less, often than chance.
    surprise = {w: (weighted[w] - n * rate) / np.sqrt(n * rate * (1 - rate) + 1e-9) for w, n in seen.items() if n >= 5}
    chosen = [w for w in sorted(surprise, key=lambda w: (-abs(surprise[w]), w)) if abs(surprise[w]) > 5][:_VOCABULARY]
    column = {w: i for i, w in enumerate(chosen)}
    pairs = np.array([(i, column[w]) for i, bag in enumerate(bags) for w in column.keys() & bag], np.int64).reshape(-1, 2)
    weight, base = np.zeros(len(chosen)), 0.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        total = base + np.bincount(pairs[:, 0], weight[pairs[:, 1]], len(texts))
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - target
        slope = np.append(np.bincount(pairs[:, 1], error[pairs[:, 0]], len(chosen)) / len(texts) + 1e-4 * weight, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weight, base = weight - move[:-1], base - move[-1]
    total = base + np.bincount(pairs[:, 0], weight[pairs[:, 1]], len(texts))
    if 0 < known.sum() < len(known):  # place the 0.5 mark where known labels are split best
        marks = np.quantile(total, np.linspace(0, 1, 200)) - 1e-6
        marks = np.concatenate([[0.0], (marks[1:] + marks[:-1]) / 2])
        right = [((total > m) == (known == 1)).mean() for m in marks]
        base -= marks[int(np.argmax(right))] if max(right) > right[0] + 0.002 else 0.0
    return ToxicityModel({w: float(x) for w, x in zip(chosen, weight, strict=True)}, float(base))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 5000, max_chars: int = 50_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    ``labels`` holds doc_id and toxic; the rows are chosen by a hash of doc_id.
    """
    rows = labelled_sample(documents, labels, "toxic", max_rows, max_chars)
    return fit_toxicity([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Column expression: probability from 0 to 1 that the text is toxic; a null text counts as empty."""
    shared = model

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.score(t) for t in batch], dtype="float64")

    return F.pandas_udf(score, "double")(F.col(text))
