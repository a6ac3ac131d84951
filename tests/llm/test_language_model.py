"""Test the sharded n-gram tries against a dictionary-based reference model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_document_rows,
    random_words,
    split_words,
)
from tests.support import assert_same_rows, records
from tieout.llm import parcels
from tieout.llm.jobs import language_model_scores
from tieout.llm.language_model import (
    NgramModel,
    SizeLimits,
    score_texts,
    train_language_model,
)
from tieout.llm.ngram_trie import CODE_VALUES, EliasFano, quantise

TINY_LIMITS = SizeLimits(block_bytes=3000, shard_tokens=700, numbered_words=40)


class ReferenceModel:
    def __init__(self, texts, order=3, discount=0.9, prior=0.1):
        self.order = order
        self.discount = discount
        self.prior = prior
        streams = [("start", *split_words(text), "end") for text in texts]
        self.counts = Counter(
            stream[i : i + n]
            for stream in streams
            for n in range(1, order + 1)
            for i in range(len(stream) - n + 1)
        )
        self.fan_outs = Counter(ngram[:-1] for ngram in self.counts)
        self.tokens, self.distinct = sum(len(stream) - 1 for stream in streams), max(
            self.fan_outs[()] - 1, 0
        )

    def scores(self, text):
        stream = ("start", *split_words(text), "end")
        num_known = 0
        base_score = 0.0
        score = 0.0
        for i in range(1, len(stream)):
            count = self.counts[stream[i : i + 1]]
            probability = (count + self.prior) / (
                self.tokens + self.prior * (self.distinct + 1)
            )
            num_known = num_known + (count > 0)
            base_score = base_score + math.log10(probability)
            for start in reversed(range(max(i - self.order + 1, 0), i)):
                if context_count := self.counts[stream[start:i]]:
                    probability *= self.rounded(
                        self.discount * self.fan_outs[stream[start:i]] / context_count
                    )
                    probability += self.rounded(
                        (self.counts[stream[start : i + 1]] - self.discount)
                        / context_count
                    )
            score += math.log10(probability)
        return len(stream) - 1, num_known, base_score, score

    @staticmethod
    def rounded(probability):
        return (
            CODE_VALUES[1 + round(254 * math.sqrt(-math.log10(probability) / 14))]
            if probability > 0
            else 0
        )


def assert_scores(scored, reference, rows):
    def sort_by_id(results):
        return np.array(
            sorted(
                (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in results
            )
        )

    actual = scored.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    np.testing.assert_allclose(
        sort_by_id(actual),
        sort_by_id((doc_id, *reference.scores(text)) for doc_id, text in rows),
        1e-9,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(*[st.lists(st.integers(0, 40) | st.integers(0, 1 << 50), min_size=1)] * 2)
def test_elias_fano_round_trips_values_and_finds_successors(values, targets):
    values, targets = np.sort(values), np.array(targets + values)
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_size_and_quantisation_error_are_bounded():
    assert (
        len(EliasFano.encode(np.arange(10_000) * 1000)) * 8 / 10_000
        < 2 + math.log2(1000) + 0.1
    )
    probabilities = np.logspace(-12, 0, 500)
    assert (
        np.abs(np.log10(CODE_VALUES[quantise(probabilities)] / probabilities)).max()
        < 0.06
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers((1 << 24) - 2, 1 << 24)
        | st.integers(0, (1 << 64) - 1),
        min_size=1,
    )
)
def test_record_compression_round_trips(values):
    assert (
        parcels.decompress_records(
            len(values), parcels.compress_records([np.array(values, np.uint64)])
        )[0].tolist()
        == values
    )


@pytest.mark.parametrize(("order", "fan_out"), [(2, 256), (3, 3), (4, 256)])
def test_scores_are_independent_of_sharding_block_size_word_hashing_and_fan_out(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(order)
    rows = [
        (
            doc_id,
            " ".join(random_words(rng, rng.randrange(80), 400) + ["of", "the"] * 10),
        )
        for doc_id in range(200)
    ]
    model = train_language_model(
        documents(spark, rows[:150]), order=order, sizes=TINY_LIMITS
    )
    assert model.shards > 9 and model.numbered < model.distinct
    reference = ReferenceModel([text for _, text in rows[:150]], order)
    assert_scores(
        score_texts(documents(spark, rows), model, sizes=TINY_LIMITS), reference, rows
    )


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path):
    train_language_model(documents(spark, EDGE_CASE_ROWS), f"{tmp_path}/a model")
    model = NgramModel.load(spark, f"{tmp_path}/a model")
    reference = ReferenceModel([text for _, text in EDGE_CASE_ROWS])
    assert_scores(
        score_texts(documents(spark, EDGE_CASE_ROWS), model), reference, EDGE_CASE_ROWS
    )
    assert score_texts(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "texts", [[], [None], ["a " * 3000]], ids=["no text", "no word", "empty shards"]
)
def test_handles_empty_or_degenerate_training_data(spark, texts):
    model = train_language_model(documents(spark, enumerate(texts)), sizes=TINY_LIMITS)
    rows = [(1, "a b c d a a"), (2, "")]
    assert_scores(
        score_texts(documents(spark, rows), model), ReferenceModel(texts), rows
    )


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, small_data):
    rows = load_document_rows(small_data)
    scored = language_model_scores(spark, small_data)
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceModel([text for doc_id, text in rows if not held_out[doc_id]])
    assert_scores(scored, reference, rows)
    expected_splits = [
        (*assignment, reference.tokens) for assignment in held_out.items()
    ]
    assert_same_rows(
        scored.select("doc_id", "held_out", "train_tokens"), expected_splits
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in records(scored)
            if row["held_out"]
        )
        > 0
    )
