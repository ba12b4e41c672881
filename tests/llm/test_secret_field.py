"""The field that finds secrets: exact decoding, and every token judged.  All credentials are made up for the tests."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from nutriframe.llm import crf, secret_scan


@pytest.fixture(scope="module")
def model():
    return secret_scan.fit_secrets([])


def test_decoding_equals_enumeration():
    rng = np.random.default_rng(3)
    for scale in (0.3, 1, 4):
        model = crf.ChainModel(rng.normal(size=(12, 3)) * 2, rng.normal(size=(3, 3)) * scale)
        lengths = rng.integers(1, 7, size=40)
        offsets = np.append(0, np.cumsum(lengths))
        features = rng.integers(0, 12, size=(offsets[-1], 2))
        scores, got = model.scores(features), crf.viterbi(model, features, offsets)
        for a, b in zip(offsets, offsets[1:]):
            value = lambda path: sum(scores[a + i, s] for i, s in enumerate(path)) + sum(model.transition[s, t] for s, t in zip(path, path[1:]))
            assert tuple(got[a:b]) == max(itertools.product(range(3), repeat=b - a), key=value)


def test_tokens_cover_all_but_white_space():
    texts = ["a-b=c 'é漢', x\n\n y..z", None, "", " \t", "😀😀 pw:1"]
    tokens = secret_scan.Tokens.of(texts)
    got = [(i, a, b) for i, a, b in zip(tokens.owners.tolist(), tokens.starts.tolist(), tokens.ends.tolist())]
    pattern = re.compile(r"[A-Za-z0-9+/_\-]+|[=.:\"'@,;]|[^\sA-Za-z0-9+/_\-=.:\"'@,;]+")
    assert got == [(i, *m.span()) for i, t in enumerate(texts) for m in pattern.finditer(t or "")]
    assert len(secret_scan.Tokens.of([]).owners) == 0


@pytest.mark.parametrize(("before", "secret"), [("use ", "QWERTYUIOPASDFGHJKLZXCVB"), ("login ", "AbCdEfGhIjKl"), ("pw: ", "correcthorsebattery"), ("credentials admin:", "correcthorse")])
def test_secrets_of_unusual_shape(model, before, secret):
    assert secret_scan.find_spans(model, [f"{before}{secret} here"]) == [[(len(before), len(before) + len(secret), "model")]]


def test_many_secrets_in_one_long_text(model):
    line = "use ghp_aK3kfLsmdkE7skdLsPdkfJ9kdQwErTyUiOpZ, token=abc123 and plain words\n"
    spans = secret_scan.find_spans(model, [line * 20_000])[0]
    one = secret_scan.find_spans(model, [line])[0]
    assert [s[2] for s in one] == ["model", "assign"]
    assert spans == [(a + i * len(line), b + i * len(line), k) for i in range(20_000) for a, b, k in one]
