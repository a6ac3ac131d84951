"""Test rule-based and term-based URL filtering on synthetic URLs."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_rows, plan_of, records, read_table_rows
from tieout.frames import create_local_frame
from tieout.llm.jobs import URL_RULES, url_verdicts
from tieout.llm.url_filter import (
    BLOCKING_WEIGHT,
    DEFAULT_VOCABULARY,
    UrlRule,
    classify_urls,
)


def run_url_filter(spark, urls, *args):
    pages_df = create_local_frame(
        spark,
        [(url, 1, 2, 3) for url in urls],
        "url string, host int, rule int, verdict int",
    )
    return classify_urls(pages_df, *args)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net#/x", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x\n://É.org/fr/a\nb://c", "É.org", "/fr/a\nb://c", "org/fr/", "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.net/", "", None, None)],
    ]
    result_df = run_url_filter(spark, [case[0] for case in cases], URL_RULES)
    assert_same_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = [
        ("http://CASINO24.example/", ["casino"], [], "block"),
        ("http://a.example/?q=%70orn", ["porn"], [], "block"),
        ("http://a.example/" + "x/" * 100_000 + "warez", ["warez"], [], "block"),
        ("http://poker-bets.example/", [], ["bets", "poker"], "block"),
        ("http://free.example/cheap/cash", [], ["cash", "cheap", "free"], "block"),
        ("http://poker.example/poker/poker", [], ["poker"], "allow"),
        ("http://adult-education.example/", [], ["adult"], "allow"),
        ("http://essex.example/alphabets/specialist/écasino", [], [], "allow"),
    ]
    result_df = run_url_filter(spark, [case[0] for case in cases])
    assert_same_rows(
        result_df.select("url", "strict_terms", "soft_terms", "verdict"), cases
    )


def test_handles_empty_input_or_vocabulary_and_rejects_invalid_rule(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert (
        run_url_filter(spark, ["http://casino.example/"], (), {}).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "net")


def test_job_matches_per_term_reference_search(spark, medium_data):
    verdicts_df = url_verdicts(spark, medium_data)
    plan = plan_of(verdicts_df)
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    urls = {
        row["page_id"]: row["url"].lower()
        for row in read_table_rows(medium_data, "pages")
    }
    for row in records(verdicts_df):
        url = urls.pop(row["page_id"])
        weight = sum(
            weight
            for term, weight in DEFAULT_VOCABULARY.items()
            if term in re.findall("[a-z]+", url)
        )
        assert row["term_weight"] == weight
        assert row["rule"] or (row["verdict"] == "block") == (weight >= BLOCKING_WEIGHT)
    assert not urls
