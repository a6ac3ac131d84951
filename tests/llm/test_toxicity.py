"""Evaluate the toxicity classifier on held-out rows. All toxic words and phrases are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_words
from tests.support import assert_same_rows, records, read_table_rows
from tieout.frames import create_local_frame
from tieout.llm.jobs import toxicity_scores
from tieout.llm.toxicity import (
    FtrlParams,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_corpus(size):
    """Build a corpus where every fifth text has a toxic unigram, bigram or skip-gram. Paired words are benign alone."""
    rng, rows = random.Random(3), []
    for doc_id in range(size):
        toxic_phrase = rng.choice(["Zorkface!", "utter blorp", f"go x{doc_id} away"])
        parts = [
            *random_words(rng, 40),
            "utter a b",
            "a b blorp",
            "go a b c",
            "a b c away",
            *[toxic_phrase] * (doc_id % 5 == 0),
        ]
        rows.append((doc_id, " ".join(rng.sample(parts, len(parts)))))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_frame(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return train_toxicity_model(
        documents(spark, make_labelled_corpus(1000)), labels, max_examples_per_class=400
    )


def test_learns_unigrams_bigrams_and_skip_grams(spark, model):
    held_out_df = documents(spark, make_labelled_corpus(1000)[800:])
    filtered_df = drop_toxic(held_out_df, model)
    assert filtered_df.dtypes == held_out_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(800, 1000) if doc_id % 5],
    )


def test_learns_toxicity_from_term_frequency(spark, labels):
    rng, rows = random.Random(6), []
    for doc_id in range(1000):
        words = random_words(rng, 60)
        for position in (10, 30, 50)[: 3 if doc_id % 5 == 0 else 1]:
            words[position] = "blorp"
        rows.append((doc_id, " ".join(words)))
    frequency_model = train_toxicity_model(documents(spark, rows), labels)
    filtered_df = drop_toxic(documents(spark, rows[800:]), frequency_model)
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(800, 1000) if doc_id % 5],
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    scored = records(
        score_toxicity(
            documents(spark, [*EDGE_CASE_ROWS, (1, LONG_TEXT + " zorkface")]), model
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row["score"] < 1 for row in scored
    )
    assert [row["doc_id"] for row in scored if row["predicted"]] == [1]
    assert len({row["score"] for row in scored if not row["text"]}) == 1
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_weights_are_unaffected_by_duplicates_nulls_partitioning_and_reload(
    spark, model, labels, tmp_path
):
    dirty_labels_df = labels.union(labels).union(
        create_local_frame(
            spark, [(None, 1), (3, None), (0, 0), (900, 7)], LABEL_SCHEMA
        )
    )
    docs_df = documents(
        spark,
        [*make_labelled_corpus(1000), *make_labelled_corpus(50), (None, "x")],
        partitions=5,
    )
    train_toxicity_model(docs_df, dirty_labels_df, max_examples_per_class=400).save(
        spark, f"{tmp_path}/model"
    )
    reloaded = ToxicityModel.of(
        spark.read.parquet(f"{tmp_path}/model").orderBy("feature")
    )
    assert np.array_equal(reloaded.features, model.features) and np.array_equal(
        reloaded.weights, model.weights
    )


def test_l1_penalty_produces_sparse_model(spark, model, labels):
    dense_model = train_toxicity_model(
        documents(spark, make_labelled_corpus(1000)),
        labels,
        max_examples_per_class=400,
        ftrl=FtrlParams(l1=0),
    )
    assert len(model.features) < len(dense_model.features) / 10


@pytest.mark.parametrize("marks", [[], [(1003, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, marks):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    trained_model = train_toxicity_model(
        docs_df, create_local_frame(spark, marks, LABEL_SCHEMA)
    )
    assert drop_toxic(docs_df, trained_model, threshold=0.01).count() == 5


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    label_rows = read_table_rows(medium_data, "labels")
    scored = records(toxicity_scores(spark, medium_data))
    label_by_id = {row["doc_id"]: row["toxic"] for row in label_rows}
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored
        if row["held_out"] and row["doc_id"] in label_by_id
    }
    assert set(held_out) == {
        doc_id for doc_id in label_by_id if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        predicted == label_by_id[doc_id] for doc_id, predicted in held_out.items()
    ) >= 0.92 * len(held_out)

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scored)
