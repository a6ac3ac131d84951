"""Test feature selection against a per-window reference, and fingerprint similarity on synthetically edited texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nvl

from tests.llm.corpora import EDGE_CASE_ROWS, documents, load_document_rows
from tests.support import assert_same_rows
from tieout.frames import create_local_frame
from tieout.llm import fingerprints
from tieout.llm.batches import to_byte_buffers
from tieout.llm.fingerprints import (
    WINDOW_BYTES,
    compare_versions,
    fingerprint,
    likeness,
    rank_entropy_classes,
)


def random_letters(rng: random.Random, size: int) -> str:
    return "".join(rng.choices("eeettaaoinshrdlucmfw   ", k=size))


def windows(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]


def entropy_class(window: bytes) -> int:
    return fingerprints._entropy_classes(np.frombuffer(window, np.uint8))[0]


def test_rolling_entropy_matches_per_window_entropy():
    text = (
        random_letters(random.Random(1), 500)
        + "-" * 50
        + "".join(map(chr, range(40, 400)))
    )
    expected = [
        -sum(
            count * math.log2(count / WINDOW_BYTES)
            for count in Counter(window).values()
        )
        for window in windows(text)
    ]
    actual = fingerprints._entropy_classes(np.frombuffer(text.encode(), np.uint8))
    np.testing.assert_allclose(
        actual,
        1000 * np.array(expected) / WINDOW_BYTES / math.log2(WINDOW_BYTES),
        atol=1.001,
    )


def test_feature_selection_matches_reference_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(fingerprints, "_STRETCH", 256)
    rng = random.Random(2)
    precedence = fingerprints._build_precedence_table(None)
    texts = [
        random_letters(rng, rng.choice([0, 5, 40, 69, 70, 71, 300, 900]))
        for _ in range(40)
    ] + ["-" * 200]
    expected, offset, span = [], 0, fingerprints.NEIGHBOURHOOD_SIZE
    for text in texts:
        ranks = [precedence[entropy_class(window)] for window in windows(text)]
        votes = Counter(
            min(range(pos, pos + span), key=ranks.__getitem__)
            for pos in range(len(ranks) - span + 1)
        )
        selected = [
            pos
            for pos, count in votes.items()
            if count >= fingerprints.MIN_POPULARITY and ranks[pos] <= 1000
        ]
        expected += [offset + pos for pos in selected]
        offset += len(text)
    assert (
        fingerprints._select_feature_starts(
            precedence, *to_byte_buffers(pa.array(texts))
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("size", [4000, 1_200_000])
def test_similarity_approximates_overlap_fraction(spark, size):
    rng = random.Random(size)
    text = random_letters(rng, size)
    other = random_letters(rng, size)
    new_suffix = text[: 3 * size // 4] + other[: size // 4]
    new_prefix = other[: size // 2] + text[: size // 2]
    pairs = [
        (text, text, 1.0),
        (text, new_suffix, 0.75),
        (text, new_prefix, 0.5),
        (text, other, 0.0),
    ]
    df = create_local_frame(spark, pairs, "one string, other string, share double")
    base = fingerprint(col("one"))
    other = fingerprint(col("other"))
    direct_score = compare_versions(col("one"), col("other"))[1]["likeness"]
    for overlap, *scores in df.select(
        "share", likeness(base, other), likeness(other, base), direct_score
    ).collect():
        assert len(set(scores)) == 1 and scores[0] == pytest.approx(
            overlap, abs=0.1 if 0 < overlap < 1 else 0.001
        )


def test_edge_case_texts_have_unique_fingerprints_and_match_themselves(spark):
    digests = documents(spark, EDGE_CASE_ROWS).select(
        nvl("text", lit("")), fingerprint(col("text")).alias("digest")
    )
    by_text = {text: bytes(digest) for text, digest in digests.collect()}
    assert (
        len(set(by_text.values())) == len(by_text) == digests.distinct().count()
        and by_text[""] == b""
    )
    similarities = digests.select(
        likeness(col("digest"), col("digest")), likeness(col("digest"), lit(None))
    )
    assert_same_rows(
        similarities, [(1.0, float(not text)) for _, text in EDGE_CASE_ROWS]
    )
    assert documents(spark, []).select(fingerprint(col("text"))).isEmpty()


def test_most_frequent_entropy_class_ranks_last(spark, small_data):
    rows = load_document_rows(small_data)[:4]
    ranks = rank_entropy_classes(documents(spark, rows))
    counts = Counter(
        entropy_class(window) for _, text in rows for window in windows(text)
    )
    assert sorted(ranks) == list(range(1001)) and counts[ranks.index(1000)] == max(
        counts.values()
    )
    assert (
        documents(spark, rows)
        .where(fingerprint(col("text"), ranks) != fingerprint(col("text")))
        .count()
    )
