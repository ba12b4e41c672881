"""A linear-chain conditional random field over sparse features, in numpy.

All chains of a batch lie end to end in flat arrays; ``offsets`` says where each begins.  Every
position has a fixed number of active feature numbers.  Recursions run over positions, for all chains
that are still long enough at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    """Weights per feature and state, and per pair of neighbouring states."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros((len(features), self.emission.shape[1]))
        for column in features.T:
            total += self.emission.take(column, axis=0)
        return total


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Flat positions by place in the chain: first positions of all chains, second ones, and so on."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, falling = offsets[:-1][order], -lengths[order]
    return [starts[: np.searchsorted(falling, -t, side="left")] + t for t in range(int(lengths.max(initial=0)))]


def _forward_backward(model: ChainModel, scores: np.ndarray, offsets: np.ndarray):
    steps = _steps(offsets)
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(model.transition)
    forward, backward = local.copy(), np.ones_like(local)
    for t, at in enumerate(steps):
        if t:
            forward[at] *= forward[at - 1] @ move
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for at in reversed(steps[1:]):
        back = (backward[at] * local[at]) @ move.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    return steps, local, move, forward, backward


def marginals(model: ChainModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of every state at every position, given the whole chain."""
    if not len(features):
        return np.zeros((0, len(model.transition)))
    *_, forward, backward = _forward_backward(model, model.scores(features), offsets)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def _decode(transition: np.ndarray, best: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Viterbi on the scores ``best``, which it overwrites."""
    came = np.zeros(best.shape, np.int64)
    steps = _steps(offsets)
    for at in steps[1:]:
        ways = best[at - 1][:, :, None] + transition
        came[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    states = best.argmax(axis=1)
    for at in reversed(steps[1:]):
        states[at - 1] = came[at, states[at]]
    return states


def viterbi(model: ChainModel, features: np.ndarray, offsets: np.ndarray, rest: int = 0) -> np.ndarray:
    """The most probable state sequence of every chain.

    Where the state ``rest`` leads by more than any neighbours could make up for, it is part of the best
    sequence.  Such positions cut long chains into short ones that are decoded side by side.
    """
    if not len(features):
        return np.zeros(0, np.int64)
    scores, move = model.scores(features), model.transition
    before = (move - move[:, [rest]]).max(axis=0)
    after = (move - move[rest]).max(axis=1)
    lead = scores[:, [rest]] - scores - np.maximum(before, 0) - np.maximum(after, 0)
    lead[:, rest] = np.inf
    sure = (lead > 0).all(axis=1)
    first = np.zeros(len(scores) + 1, bool)
    first[offsets] = True
    open_, near = ~sure, ~sure
    near[1:] |= open_[:-1] & ~first[1:-1]
    near[:-1] |= open_[1:] & ~first[1:-1]
    kept = np.flatnonzero(near)
    states = np.full(len(scores), rest)
    if len(kept):
        part = scores[kept]
        part[sure[kept][:, None] & (np.arange(scores.shape[1]) != rest)] = -np.inf
        starts = np.flatnonzero(first[kept] | (np.diff(kept, prepend=-2) > 1))
        states[kept] = _decode(move, part, np.append(starts, len(kept)))
    return states


def fit(
    features: np.ndarray, states: np.ndarray, offsets: np.ndarray, n_features: int, n_states: int,
    steps: int = 80, rate: float = 0.1, penalty: float = 1e-4,
) -> ChainModel:
    """Maximise the penalised likelihood of ``states`` by Adam on the exact gradient."""
    model = ChainModel(np.zeros((n_features, n_states)), np.zeros((n_states, n_states)))
    if not len(features):
        return model
    truth = np.eye(n_states)[states]
    inner = np.setdiff1d(np.arange(len(states)), offsets[:-1])
    seen = np.zeros((n_states, n_states))
    np.add.at(seen, (states[inner - 1], states[inner]), 1)
    flat, width = features.ravel(), features.shape[1]
    weights = [model.emission, model.transition]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        _, local, move, forward, backward = _forward_backward(model, model.scores(features), offsets)
        both = forward * backward
        error = both / both.sum(axis=1, keepdims=True) - truth
        pairs = forward[inner - 1][:, :, None] * move * (local * backward)[inner][:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        down = [
            np.stack([np.bincount(flat, np.repeat(error[:, s], width), n_features) for s in range(n_states)], axis=1),
            expected - seen,
        ]
        for i, weight in enumerate(weights):
            slope = down[i] / len(states) + penalty * weight
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            weight -= rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)
    return model
