"""End-to-end pipeline tests on a synthetic corpus with duplicates, toxic text and fake credentials."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words, tokenizer_file
from tests.support import assert_same_rows, to_multiset
from tieout.frames import create_local_frame
from tieout.llm.jobs import BYTE_TOKENIZER, END_ID, SEQUENCE_TOKENS
from tieout.sources.staging import materialize


def write_data_dir(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        " ".join(random_words(rng, 80) + ["zorkface"] * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    injected = [
        (300, texts[1].replace(" ", "\n ")),
        (301, texts[2] + " one more"),
        (302, "my password=made-up here"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)]
    data_dir = write_data_dir(
        spark, tmp_path, [*enumerate(texts), *injected, *EDGE_CASE_ROWS], labels
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, data_dir))
        assert output.dtypes == docs.dtypes
        docs, removed[name] = output, to_multiset(docs.select("doc_id")) - to_multiset(
            output.select("doc_id")
        )
    assert removed == {
        "toxicity": to_multiset(zip(range(0, 200, 4))),
        "exact_dedup": to_multiset(zip([300, 1001, 1001, 1003, None, None])),
        "near_dedup": to_multiset([(301,)]),
        "secret_scan": to_multiset([]),
    }
    assert_same_rows(
        docs.where("doc_id = 302").select("text", "n_chars"),
        [("my [REDACTED] here", 18)],
    )

    packed = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert_same_rows(packed.where("start = 0").select("doc_id"), docs.select("doc_id"))
    *ids, last_id = np.frombuffer(
        packed.where("doc_id = 302").first().ids, "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)).decode(ids),
        last_id,
    ) == ("my [REDACTED] here", END_ID)


@pytest.mark.parametrize(
    ("rows", "doc_ids"), [([], []), ([(2, "a b"), (1, "a b"), (3, "c")], [[1, 3]])]
)
def test_command_line_writes_padded_sequences(
    spark, tmp_path, monkeypatch, rows, doc_ids
):
    monkeypatch.setattr(
        "sys.argv",
        [
            "corpus_pipeline",
            write_data_dir(spark, tmp_path, rows, []),
            f"{tmp_path}/out",
        ],
    )
    corpus_pipeline.main()
    written = spark.read.parquet(f"{tmp_path}/out").select("doc_ids", length("ids"))
    assert_same_rows(written, [(ids, 4 * SEQUENCE_TOKENS) for ids in doc_ids])
