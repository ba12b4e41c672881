"""Judge web addresses by host rules and by a weighted vocabulary.

Rules name a host (with all its subdomains) and the beginning of a path; the longest fitting rule decides.
Addresses without a rule are searched for terms by an Aho-Corasick automaton: one strict term, or several
different soft ones, block the address.  A term counts only where it stands between non-letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block an address by themselves.
STRICT_TERMS = ("porn", "xxx", "casino", "escorts", "viagra", "cialis", "hentai", "camgirls", "payday-loans", "warez")
#: Terms that block an address when enough different ones meet.  Everyday words of shops and news are left out.
SOFT_TERMS = ("sex", "sexy", "nude", "erotic", "fetish", "bet", "bets", "betting", "gambling", "poker", "slots", "jackpot", "roulette", "keygen", "torrent")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """Block or allow a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def address_parts(url: Column) -> tuple[Column, Column, Column]:
    """The part after ``://`` up to ``/``, ``?`` or ``#`` in lower case, the path after it, and all after ``://``.

    All are empty for a null address and for one without ``://``.
    """
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"^(?s).*?://", "\u0000"), "\u0000", -1))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*(/?[^?#]*)", 1), rest


def _best_rule(rules: Mapping[str, Sequence[Rule]], host: str, path: str) -> Rule | None:
    found = []
    while host:
        found += [r for r in rules.get(host, ()) if path.startswith(r.path)]
        host = host.partition(".")[2]
    return max(found, key=lambda r: (len(r.text), len(r.host)), default=None)


def _terms(automaton: ahocorasick.Automaton, text: str) -> tuple[set[str], set[str]]:
    """The strict and the soft terms that stand in the text between characters other than letters."""
    hits: tuple[set[str], set[str]] = set(), set()
    for end, (term, strict) in automaton.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalpha()) and not text[end + 1 : end + 2].isalpha():
            hits[not strict].add(term)
    return hits


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
    soft_needed: int = 2, url: str = "url",
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, strict_hits and soft_hits for every page.

    ``rule`` is the deciding rule's text or null; the hits list the distinct terms found in the whole
    address, query and fragment included.  Null and malformed addresses have empty parts and are allowed.
    """
    host, path, rest = address_parts(F.col(url))
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    terms = [(t, True) for t in strict] + [(t, False) for t in soft if t not in strict]

    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, kind in terms:
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for hosts, paths, whole in batches:
            out = []
            for h, p, address in zip(hosts, paths, whole, strict=True):
                rule = _best_rule(by_host, h, p)
                hard, mild = _terms(automaton, address.translate(_LOWER)) if terms else (set(), set())
                blocked = rule.verdict == "block" if rule else bool(hard) or len(mild) >= soft_needed
                out.append((rule.text if rule else None, "block" if blocked else "allow", sorted(hard), sorted(mild)))
            yield pd.DataFrame(out, columns=["rule", "verdict", "strict_hits", "soft_hits"])

    judged = F.pandas_udf(judge, "rule string, verdict string, strict_hits array<string>, soft_hits array<string>")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), rest.alias("rest"))
    return parts.withColumn("judged", judged("host", "path", "rest")).select("page_id", "host", "path", "judged.*")
