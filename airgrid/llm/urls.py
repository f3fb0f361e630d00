"""URL filter: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass.  A term counts
where no letter or digit touches it.  One strict term blocks a URL, and so do
several different soft terms.
"""

from __future__ import annotations

from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from airgrid.llm.tables import per_batch

#: Verdict, host and start of the path; the longest rule that fits decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: One of these blocks a URL.
STRICT_TERMS = ("casino", "escort", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx")

#: Several different ones of these block a URL.
SOFT_TERMS = (
    "adult", "bet", "bets", "bonus", "cheap", "crack", "dating", "deals", "discount", "farm", "free", "gambling", "hot", "keygen",
    "loan", "lottery", "nude", "pharmacy", "pills", "poker", "replica", "sex", "slots", "torrent", "win",
)
MAX_SOFT_TERMS = 1

_FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_FOLD), slash + path


def fitting_rule(host: str, path: str, rules: tuple = RULES) -> tuple[str | None, str | None]:
    """The longest rule for this host or a parent domain of it whose path starts this path, and its verdict."""
    best = verdict = None
    for kind, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = f".{host}".endswith(f".{domain}") and path.startswith(slash + start)
        if fits and len(rule) > len(best or ""):
            best, verdict = rule, kind
    return best, verdict


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    automaton.make_automaton()
    return automaton


def count_terms(url: str | None, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> tuple[int, int]:
    """How many different strict and soft terms stand alone in a URL."""
    text, found = (url or "").lower(), set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def judge_urls(pages: DataFrame) -> DataFrame:
    """Judge every page by its ``url``; one row for each row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block), and the
    numbers of different ``strict_terms`` and ``soft_terms``.  A null or empty URL has no terms and is allowed.
    """

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for url in batch.column(1).to_pylist():
            host, path = split_url(url)
            rule, verdict = fitting_rule(host, path)
            strict, soft = count_terms(url)
            rows.append((host, path, rule, verdict or ("block" if strict or soft > MAX_SOFT_TERMS else "allow"), strict, soft))
        kinds = [pa.string()] * 4 + [pa.int64()] * 2
        columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)]
        return pa.record_batch([batch.column(0), *columns], ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    schema = "page_id long, host string, path string, rule string, verdict string, strict_terms long, soft_terms long"
    return per_batch(pages.select("page_id", "url"), judge, schema)
