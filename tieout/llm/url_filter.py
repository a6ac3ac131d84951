"""URL filtering for web pages: explicit allow/block rules first, then a weighted blocklist of terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tieout.llm.batches import make_text_udf
from tieout.llm.documents import text_or_empty

# A URL is blocked when the total weight of its distinct terms reaches this threshold.
BLOCKING_WEIGHT = 6

# Terms for adult, gambling, counterfeit and spam sites. One strict, two soft or three weak terms block a URL.
STRICT_TERMS = """
    porn porno xxx hentai camgirl camgirls sexcam livesex casino casinos onlinecasino sportsbook viagra cialis levitra
    warez keygen
""".split()
SOFT_TERMS = """
    adult sex sexy nude nudes erotic escort escorts fetish bet bets betting gambling poker slots jackpot roulette
    blackjack pills steroids payday replica cracked torrent spam
""".split()
WEAK_TERMS = """
    hot girls webcam dating win bonus spins odds lottery prize cheap free discount pharmacy loans cash ads click track
""".split()
DEFAULT_VOCABULARY = {
    **dict.fromkeys(STRICT_TERMS, BLOCKING_WEIGHT),
    **dict.fromkeys(SOFT_TERMS, 4),
    **dict.fromkeys(WEAK_TERMS, 2),
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a lower-case host and its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is allow or block, not {self.verdict!r}"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Mapping[str, int] = DEFAULT_VOCABULARY,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``term_weight`` columns.

    The longest matching rule sets the verdict, with ties broken by rule order. If none matches, ``rule`` is null and
    the page is blocked when its total term weight reaches ``BLOCKING_WEIGHT``. A term that reaches it alone is strict.
    Terms are matched against the full percent-decoded, lower-cased URL. Each counts once, and only when it is not
    adjacent to a letter.

    A URL that is null or lacks ``://`` has an empty host and path, which match no rule. No shuffle is required.
    """
    url = text_or_empty(url_column)
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    matches_type = "struct<strict: array<string>, soft: array<string>, weight: int>"
    matches = make_text_udf(partial(_make_term_finder, dict(vocabulary)), matches_type)(
        url
    )
    parsed = pages.withColumns(
        {
            "host": host,
            "path": path,
            "strict_terms": matches["strict"],
            "soft_terms": matches["soft"],
            "term_weight": matches["weight"],
        }
    )
    term_verdict = when(col("term_weight") >= BLOCKING_WEIGHT, "block").otherwise(
        "allow"
    )
    with_rule = parsed.withColumn(
        "rule", _match_longest_rule(rules, col("host"), col("path"))
    )
    return with_rule.withColumns(
        {"rule": col("rule.name"), "verdict": coalesce("rule.verdict", term_verdict)}
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _make_term_finder(vocabulary: Mapping[str, int]):
    automaton = ahocorasick.Automaton()
    for term in vocabulary:
        automaton.add_word(term.lower(), term)
    automaton.make_automaton()
    terms_type = pa.list_(pa.string())
    matches_type = pa.struct(
        {"strict": terms_type, "soft": terms_type, "weight": pa.int32()}
    )

    def match_terms(url: str) -> tuple[list[str], list[str], int]:
        padded = f" {unquote(url).lower()} "
        matched = {
            term
            for end_index, term in (automaton.iter(padded) if vocabulary else ())
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        }
        strict = {term for term in matched if vocabulary[term] >= BLOCKING_WEIGHT}
        return (
            sorted(strict),
            sorted(matched - strict),
            sum(vocabulary[term] for term in matched),
        )

    return lambda urls: pa.array(
        [match_terms(url) for url in urls.to_pylist()], matches_type
    )
