"""Secrets in text: fixed patterns, and a conditional random field that finds further ones.

The field tags every token of a text as secret begin, inside or outside, line by line, and is decoded by
Viterbi.  Features are a token's shape, its neighbours and how much of the file looks like settings or code.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.llm import crf
from nutriframe.llm.text_batches import text_slices

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHARS = r"A-Za-z0-9+/_.=\-"
_LONG = re.compile(rf"[{_CHARS}]{{8,}}")
#: Words that announce secrets; a token that holds one is a cue, as is the token "pw".
_CUES = (b"pass", b"pwd", b"secret", b"token", b"key", b"auth", b"cred", b"bearer", b"private", b"signature", b"login", b"pw")
_LOWER, _UPPER, _DIGITS, _JOINERS, _MARKS = (np.frombuffer(s.encode(), np.uint8) for s in (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-", "=.:\"'@,;"))
#: Class of each ASCII character: 0 white space, 1 word, 2 a mark that is a token by itself, 3 others.
_CLASS = np.full(256, 3, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = 0
_CLASS[np.concatenate([_LOWER, _UPPER, _DIGITS, _JOINERS])] = 1
_CLASS[_MARKS] = 2
#: One bit for each letter and digit, and one each for joining characters and all others.
_BIT = np.full(256, 1 << 63, np.uint64)
_BIT[np.concatenate([_LOWER, _UPPER, _DIGITS])] = np.uint64(1) << np.arange(62, dtype=np.uint64)
_BIT[_JOINERS] = 1 << 62
_SMALL, _CAPITAL, _JOINER = (np.bitwise_or.reduce(_BIT[part]) for part in (_LOWER, _UPPER, _JOINERS))
_HEX_DIGIT = np.bitwise_or.reduce(_BIT[np.concatenate([_LOWER[:6], _DIGITS])])
_MARK_NUMBER = np.zeros(256, np.int64)
_MARK_NUMBER[_MARKS] = 2 + np.arange(len(_MARKS))
#: Two counts share each sum over a token's characters: digits and line ends, a hash of the letters and inner capitals.
_COUNTS = np.zeros(256, np.int64)
_COUNTS[_DIGITS], _COUNTS[0x0A] = 1, 1 << 32
_HASHES = np.arange(256, dtype=np.int64) ** 2 % 251
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_COLUMNS = 14
_BUCKETS = 64
N_FEATURES = _COLUMNS * _BUCKETS
#: Characters scanned at once; the arrays for so many fit into a processor's cache.
_SLICE = 1 << 16
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns' matches, leftmost and non-overlapping within a kind."""
    low = text.lower()
    found: list[Span] = []
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def in_order(spans: Sequence[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _cue_places(text: bytes) -> list[int]:
    """Where the words that announce secrets begin in a lower-cased text."""
    places = []
    for word in _CUES:
        at = text.find(word)
        while at >= 0:
            if len(word) > 2 or not (text[max(at - 1, 0) : at] + text[at + 2 : at + 3]).isalnum():
                places.append(at)
            at = text.find(word, at + 1)
    return places


@dataclass
class Tokens:
    """All tokens of some texts: feature rows, owning text, place in it, and where each line begins."""

    features: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> Tokens:
        whole = [t or "" for t in texts] or [""]
        raw = "\n".join([*whole, ""]).encode("ascii", "replace")  # one byte for each code point
        low = raw.lower()
        chars, small = np.frombuffer(raw, np.uint8), np.frombuffer(low, np.uint8)
        kinds = _CLASS[chars]
        heads = np.flatnonzero((np.diff(kinds, prepend=np.uint8(9)) != 0) | (kinds == 2))
        length = np.diff(heads, append=len(chars))
        token = kinds[heads] > 0
        letters = np.bitwise_or.reduceat(_BIT.take(chars), heads)
        counts = np.add.reduceat(_COUNTS.take(chars), heads)
        line, digits = np.cumsum(counts >> 32)[token], counts & 0xFFFFFFFF
        hashes = _HASHES.take(small)
        hashes[1:][(chars[1:] != small[1:]) & (chars[:-1] >= 0x61)] += 1 << 40
        hashes = np.add.reduceat(hashes, heads)
        turns, code = hashes >> 40, hashes & ((1 << 40) - 1)
        has = lambda bits: (letters & bits) > 0
        mix = has(_SMALL) + 2 * has(_CAPITAL) + 4 * (digits > 0) + 8 * ((letters & ~_HEX_DIGIT) == 0) + 16 * has(_JOINER) + 32 * ((letters >> np.uint64(62)) << np.uint64(62) == letters)
        variety = np.bitwise_count(letters) * 10 // np.minimum(length, 62) + 12 * np.minimum(length // 8, 4)
        word = (length <= 6) & ((letters & ~(_SMALL | _CAPITAL)) == 0)
        bucket = np.where(word, 12 + code % 50, 62)
        single = (length == 1) & (kinds[heads] == 2)
        bucket[single] = _MARK_NUMBER[chars[heads[single]]]
        bucket[np.searchsorted(heads, _cue_places(low), side="right") - 1] = 1
        length, mix, digits, variety, capitals, bucket, starts = (
            v[token] for v in (length, mix, -(-8 * digits // np.maximum(length, 1)), variety, 32 * turns // np.maximum(length, 1), bucket, heads)
        )
        ends, n = starts + length, len(starts)
        first = np.flatnonzero(np.diff(line, prepend=-1))
        offsets = np.append(first, n)
        place = np.arange(n) - np.repeat(first, np.diff(offsets))

        def before(values: np.ndarray, k: int) -> np.ndarray:
            """The value k tokens earlier in the line, or 0."""
            out = np.zeros_like(values)
            out[k:] = values[: max(n - k, 0)]
            return np.where(place >= k, out, 0)

        edges = np.cumsum([0] + [len(t) + 1 for t in whole])
        owners = np.searchsorted(edges, starts, side="right") - 1
        after = np.where(np.append(place, 0)[1:] > 0, np.append(bucket, 0)[1:], 0)
        cue = np.any([before(bucket, k) == 1 for k in range(1, 5)], axis=0)
        glued = (place > 0) & (starts == np.append(-1, ends)[:-1])
        setting = np.array([min(sum(map(t.count, "={};")) * 200 // (len(t) + 1), 7) for t in whole], np.int64)
        odd = np.minimum(np.bincount(owners[(length >= 8) & (digits > 0)], minlength=len(whole)), 7)
        columns = [
            np.minimum(length, 40), mix, digits, variety, capitals, bucket, *(before(bucket, k) for k in (1, 2, 3)), after, before(mix, 1),
            glued + 2 * cue, (setting + 8 * odd)[owners], np.minimum(length // 4, 7) * 8 + digits // 2 + 4 * cue,
        ]
        features = np.minimum(np.stack(columns), _BUCKETS - 1) + np.arange(_COLUMNS)[:, None] * _BUCKETS
        return cls(features.T, owners, starts - edges[owners], ends - edges[owners], offsets)


def _made_lines(count: int = 3000, seed: int = 11) -> list[tuple[str, list[tuple[int, int]]]]:
    """Invented lines with invented credentials, and look-alikes that are none, for fitting."""
    draw = random.Random(seed)
    some = lambda chars, low, high: "".join(draw.choices(chars, k=draw.randint(low, high)))
    lower, letters, digits = string.ascii_lowercase, string.ascii_letters, string.digits
    words = lambda: " ".join(some(lower, 2, 9) for _ in range(draw.randint(1, 6)))
    secrets = [
        lambda: "ghp_" + some(letters + digits, 36, 36), lambda: "sk-" + some(letters + digits, 32, 48),
        lambda: some(letters + digits + "+/", 32, 64), lambda: some("0123456789abcdef", 32, 64),
        lambda: "xoxb-" + some(digits, 11, 12) + "-" + some(letters + digits, 24, 24), lambda: "AKIA" + some(string.ascii_uppercase + digits, 16, 16),
        lambda: some(letters, 20, 48), lambda: draw.choice(["ghp_", "sk-"]) + some(letters, 32, 40), lambda: some(string.ascii_uppercase, 20, 40), lambda: "".join(draw.sample(string.ascii_uppercase, draw.randint(18, 26))),
        lambda: "".join(draw.sample(draw.choice([string.ascii_uppercase, letters]), draw.randint(18, 26))),
    ]
    phrases = [lambda: some(lower, 10, 24), lambda: some(letters, 10, 20), lambda: "-".join(some(lower, 3, 8) for _ in range(draw.randint(3, 5)))]
    pairs = lambda: draw.choice(["credentials ", "login ", "auth "]) + some(lower, 3, 8) + ":"
    plain = [
        lambda: f"+{draw.randint(1, 99)} ({some(digits, 3, 3)}) {some(digits, 3, 3)}-{some(digits, 4, 4)}", lambda: some(digits, 12, 19),
        lambda: f"{some(lower, 3, 9)}.{some(digits, 1, 4)}@{some(lower, 3, 8)}{some(digits, 0, 2)}.example.com", lambda: ".".join(some(digits, 1, 3) for _ in range(4)),
        lambda: f"https://{some(lower, 4, 9)}.example.org/{some(lower, 2, 9)}/{some(digits, 2, 8)}", lambda: f"20{some(digits, 2, 2)}-0{draw.randint(1, 9)}-1{draw.randint(0, 9)}",
        lambda: f"{some(lower, 3, 8)}_{some(lower, 3, 8)}_{draw.randint(1, 99)}", lambda: f"{some(lower, 5, 12)}{draw.randint(1, 2030)}", lambda: f"v{draw.randint(1, 20)}.{draw.randint(0, 30)}.{draw.randint(0, 99)}-beta",
        lambda: some(lower, 4, 8) + "".join(some(lower, 3, 8).capitalize() for _ in range(draw.randint(2, 4))), lambda: f"{some(lower, 3, 9)}: {some(lower, 8, 14)}",
        lambda: f"{draw.choice(['secret', 'token', 'key', 'private', 'pass', 'passing', 'author', 'credit', 'login'])} {some(lower, 8, 14)}",
        lambda: f"{some(string.ascii_uppercase, 3, 14)} {some(string.ascii_uppercase, 2, 12)}", lambda: f"{words()}, {some(lower, 10, 18)}; {words()}.",
    ]
    cues = ["password = ", "token: ", "secret=", "api_key: '", "Authorization: Bearer ", "auth_token=", "private key ", "client_secret = \"", "credentials: ", "key="]
    phrase_cues = ["pwd: ", "pwd=", "passphrase: ", "passwd = ", "PWD: '", "credentials: ", "pw: ", "login "]
    out = []
    for _ in range(count):
        before = words() + " " if draw.random() < 0.7 else ""
        if draw.random() < 0.15:
            cue = pairs() if draw.random() < 0.2 else draw.choice(phrase_cues)
            before += cue
            value = some(letters, 10, 20) if cue == "login " else draw.choice(phrases)()
            out.append((f"{before}{value} {words()}", [(len(before), len(before) + len(value))]))
        elif draw.random() < 0.5:
            before += draw.choice(cues) if draw.random() < 0.6 else ""
            value = draw.choice(secrets)()
            out.append((f"{before}{value} {words()}", [(len(before), len(before) + len(value))]))
        else:
            out.append((f"{before}{draw.choice(plain)()} {words()} {draw.choice(plain)()}", []))
    return out


def fit_secrets(texts: Sequence[str | None]) -> crf.ChainModel:
    """Fit on made-up lines and on ``texts``, whose secrets are taken to be the fixed patterns' matches."""
    lessons = _made_lines()
    for text in texts:
        spans = [_ASSIGN.match(text, a).span(2) if kind == "assign" else (a, b) for a, b, kind in pattern_spans(text or "")]
        lessons.append((text or "", spans))
    tokens = Tokens.of([text for text, _ in lessons])
    states = np.full(len(tokens.owners), OUTSIDE)
    edges = np.searchsorted(tokens.owners, np.arange(len(lessons) + 1))
    for i, (_, spans) in enumerate(lessons):
        own = slice(edges[i], edges[i + 1])
        for start, end in spans:
            inside = edges[i] + np.flatnonzero((tokens.starts[own] >= start) & (tokens.ends[own] <= end))
            states[inside] = INSIDE
            states[inside[:1]] = BEGIN
    return crf.fit(tokens.features, states, tokens.offsets, N_FEATURES, 3)


def train_secrets(documents: DataFrame, max_rows: int = 100, max_chars: int = 2_000) -> crf.ChainModel:
    """Fit on at most ``max_rows`` documents with digits, of at most ``max_chars`` characters each.

    They are those with the smallest hashes of doc_id.  The cut-off is found on the hashes alone, so only
    the chosen texts are collected.
    """
    useful = documents.where((F.length("text") <= max_chars) & F.col("text").rlike("[0-9]{2}") & F.col("doc_id").isNotNull())
    keyed = useful.select(F.xxhash64("doc_id").alias("key"), "text")
    last = keyed.select("key").orderBy("key").limit(max_rows).agg(F.max("key").alias("key")).first()["key"]
    sample = keyed.where(F.col("key") <= last).limit(max_rows).collect() if last is not None else []
    return fit_secrets([r["text"] for r in sorted(sample)])


def find_spans(model: crf.ChainModel, texts: Sequence[str | None]) -> list[list[Span]]:
    """All secrets of every text: the fixed patterns' matches, and the field's that touch none of them."""
    found = [pattern_spans(t or "") for t in texts]
    tokens = Tokens.of(texts)
    states = crf.viterbi(model, tokens.features, tokens.offsets, OUTSIDE)
    firsts = np.zeros(len(states) + 1, bool)
    firsts[tokens.offsets] = True
    tagged = np.flatnonzero(states != OUTSIDE)
    begins = (states[tagged] == BEGIN) | firsts[tagged] | (np.diff(tagged, prepend=-2) > 1)
    heads = np.flatnonzero(begins)
    tails = np.append(heads[1:], len(tagged))[: len(heads)] - 1
    fresh: dict[int, list[tuple[int, int]]] = {}
    for i, start, end in zip(tokens.owners[tagged[heads]].tolist(), tokens.starts[tagged[heads]].tolist(), tokens.ends[tagged[tails]].tolist(), strict=True):
        # A secret has at least eight characters in a row, whatever its neighbours suggest.
        if _LONG.search(texts[i], start, end):
            fresh.setdefault(i, []).append((start, end))
    for i, spans in fresh.items():
        fixed, at, reach = sorted(found[i]), 0, 0
        for start, end in spans:
            while at < len(fixed) and fixed[at][0] < end:
                reach = max(reach, fixed[at][1])
                at += 1
            if reach <= start:
                found[i].append((start, end, "model"))
    return [in_order(spans) for spans in found]


def secret_spans(model: crf.ChainModel, text: str = "text") -> Column:
    """Column expression: the text's secrets as an array of (start, end, kind), by start.

    Positions count code points and ends are exclusive.  A null or empty text has none.
    """
    shared = model

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [spans for part in text_slices(batch.tolist(), _SLICE) for spans in find_spans(shared, part)]
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in out], dtype=object)

    return F.pandas_udf(scan, "array<struct<start:bigint,end:bigint,kind:string>>")(F.col(text))


def redacted(model: crf.ChainModel, text: str = "text", mark: str = "[SECRET]") -> Column:
    """Column expression: the text with every secret replaced by ``mark``; null stays null."""
    shared = model

    def clean(value: str | None, spans: Sequence[Span]) -> str | None:
        if not spans:
            return value
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join(parts) + value[at:]

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [text for part in text_slices(batch.tolist(), _SLICE) for text in map(clean, part, find_spans(shared, part))]
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(scan, "string")(F.col(text))
