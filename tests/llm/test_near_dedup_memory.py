"""Test on synthetic data that per-task memory in the near-duplicate search does not grow with input size."""

from __future__ import annotations

import random

from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import documents, random_words
from tests.support import assert_same_rows
from tieout.llm import near_dedup
from tieout.llm.near_dedup import MultiIndex, find_near_duplicates

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_keys_from_one_input_partition_are_counted_across_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_KEYS_PER_TASK", 4000)
    captured_keys, original_keys = [], MultiIndex.keys

    def spy_keys(index, signatures):
        captured_keys.append(original_keys(index, signatures))
        return captured_keys[-1]

    monkeypatch.setattr(MultiIndex, "keys", spy_keys)
    nodes = spark.range(0, 2001, 1, 1).selectExpr(
        "id AS node", "unhex(sha2(string(id % 2000), 256)) AS signature"
    )
    assert_same_rows(
        near_dedup._find_shared_keys(nodes, MultiIndex(2, 8)).select("size", "first"),
        [(2, 0)] * 16,
    )
    keys_per_task = [
        row["count"]
        for row in captured_keys[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(keys_per_task) == 2001 * 16 and max(keys_per_task) < 5000


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            assert batch.nbytes < 3 << 20
            yield batch

    texts = [
        " ".join(random_words(random.Random(seed), 200)) + " " * 100_000
        for seed in range(2)
    ]
    docs = documents(
        spark, [(doc_id, texts[doc_id % 2]) for doc_id in range(80)]
    ).select("doc_id", "text")
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    groups = find_near_duplicates(
        docs.repartition(1).mapInArrow(check_batch_sizes, docs.schema)
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == original_limit
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(doc_id, doc_id % 2) for doc_id in range(80)],
    )
