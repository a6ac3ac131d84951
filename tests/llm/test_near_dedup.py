"""Test near-duplicate clustering against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    load_document_rows,
    random_words,
    split_words,
)
from tests.support import assert_same_rows
from tieout.frames import create_local_frame
from tieout.llm import linking
from tieout.llm.jobs import near_duplicate_groups
from tieout.llm.linking import BlockConfig
from tieout.llm.near_dedup import MultiIndex, drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(rows, threshold_pct):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, len(words) > 0))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )
        if (is_similar or rows[i] == rows[j]) and components[i] != components[j]:
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (row[0], len(shingles[i]), rows[components[i]][0], components[i] == i)
        for i, row in enumerate(rows)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(30)}"
    return words


def make_near_duplicate_corpus():
    """Generate copies of varying similarity, a transitive chain with disjoint ends, and texts sharing only a passage."""
    rng = random.Random(4)
    original = random_words(rng, 150)
    passage = random_words(rng, 100)
    chain_words = random_words(rng, 500)
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(220)]
    texts += [chain_words[start : start + 120] for start in range(0, 380, 8)]
    texts += [random_words(rng, rng.randrange(40)) + passage for _ in range(120)]
    texts += [random_words(rng, rng.randrange(9), 3) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_signatures_within_hamming_radius_share_a_key(spark):
    index = MultiIndex(chunks=4, width=3)
    rng = np.random.default_rng(1)
    original = rng.integers(0, 1 << 16, index.length).astype("<u2")
    masks = [
        np.isin(range(index.length), positions)
        for positions in combinations(range(index.length), index.radius)
    ]
    signatures = [
        original.tobytes(),
        *[(original ^ mask).tobytes() for mask in masks],
        (~original).tobytes(),
    ]
    keys = index.keys(
        create_local_frame(spark, enumerate(signatures), "node long, signature binary")
    )
    candidates = (
        keys.join(keys.where("node = 0").select("key"), "key").select("node").distinct()
    )
    assert_same_rows(candidates, zip(range(len(signatures) - 1)))


def test_index_is_sized_for_similarity_threshold():
    assert all(
        MultiIndex.for_similarity(threshold).miss_rate(threshold) <= 1e-5
        for threshold in (0.5, 0.8, 0.85, 1)
    )
    with pytest.raises(ValueError, match="too few"):
        MultiIndex.for_similarity(0.01)


@pytest.mark.parametrize(
    ("percent", "blocks"),
    [
        (80, BlockConfig()),
        (85, BlockConfig(members=25, anchors=3)),
        (85, BlockConfig(payload_bytes=20_000, anchors=0)),
    ],
    ids=["whole groups", "small blocks", "no anchors"],
)
def test_matches_brute_force_regardless_of_block_config(spark, percent, blocks):
    rows = make_near_duplicate_corpus()
    actual = find_near_duplicates(documents(spark, rows), percent / 100, blocks=blocks)
    assert_same_rows(actual.drop("row_key"), brute_force_near_duplicates(rows, percent))


def test_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    original_link_tiles = linking._link_tiles
    row_counts = []

    def spy_link_tiles(tiles, *args, **kwargs):
        row_counts.append(tiles.count())
        return original_link_tiles(tiles, *args, **kwargs)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    members = spark.range(3000).selectExpr("0L AS group", "id AS node", "1 AS bytes")
    payloads = members.selectExpr("node", "unhex(if(node < 3, node, 9)) AS payload")
    edges = linking.find_spanning_edges(
        members,
        payloads,
        lambda data, _: lambda i: data == data[i],
        BlockConfig(members=100),
    )
    assert edges.count() < 1.3 * 3000 and sum(row_counts) < 2.5 * 3000


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark, as_if_large):
    def make_text(num_words):
        return " ".join(f"n{i}" for i in range(num_words))

    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + " and more"),
        (2, make_text(24)),
        (3, make_text(21).upper()),
        (4, make_text(28)),
    ]
    expected = brute_force_near_duplicates(rows, 85)
    assert {(3, 17, 2, False), (4, 24, 4, True)} < set(expected)
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), 0.85).drop("row_key"), expected
    )


def test_drop_near_duplicates_preserves_columns_and_handles_empty_input(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A  b"), (1, "A  b"), (3, None), (3, None), (4, "")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, "A  b"), (3, None), (4, "")]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_data):
    assert_same_rows(
        near_duplicate_groups(spark, medium_data),
        brute_force_near_duplicates(load_document_rows(medium_data), 85),
    )
