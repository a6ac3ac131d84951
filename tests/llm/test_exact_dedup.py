"""Test exact deduplication against a pure-Python reference that groups by text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_same_rows, plan_of
from tieout.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tieout.llm.jobs import exact_duplicate_groups
from tieout.operators import sieve
from tieout.plans.catalog import equivalent_sql

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\t\r\nb",
    "a\x0bb",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a\xa0b",
    "ab",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(WHITESPACE_VARIANTS),
    *[(doc_id, "a third of all rows") for doc_id in range(140, 100, -1)],
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 2], ids=["md5", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(spark, either_size, content_hash):
    actual = find_exact_duplicates(documents(spark, ROWS), content_hash=content_hash)
    assert_same_rows(actual.drop("row_key"), expected(ROWS))
    assert not re.search("Python|Arrow|Pandas", plan_of(actual))


@pytest.mark.parametrize(
    "sieve_words", [1, sieve.SIEVE_WORDS], ids=["full sieve", "sparse sieve"]
)
def test_keeps_one_unmodified_row_per_group(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual_rows = [
        tuple(row) for row in deduplicated.select("doc_id", "text").collect()
    ]
    assert set(actual_rows) <= set(ROWS)
    assert_same_rows(
        [row[:1] for row in actual_rows], [row[:1] for row in expected(ROWS) if row[3]]
    )


def test_handles_custom_column_names_and_empty_input(spark):
    docs = documents(spark, [(2, "a"), (1, "a")]).withColumnsRenamed(
        {"doc_id": "my id", "text": "my.text"}
    )
    assert (
        drop_exact_duplicates(docs, id_column="my id", text_column="my.text").first()[
            "my id"
        ]
        == 1
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_equivalent_sql(spark, medium_data):
    assert_matches_sql(
        exact_duplicate_groups(spark, medium_data),
        equivalent_sql(exact_duplicate_groups),
        medium_data,
    )
