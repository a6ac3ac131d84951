"""Test shard balance, assignment stability and clockwise probing of the consistent hash ring."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, to_multiset
from tieout.llm.jobs import SHARDS, shard_assignments
from tieout.llm.sharding import assign_shards, build_hash_ring, write_shards


def loads(assigned_df, num_shards):
    """Return the row count of each shard, after asserting that its slots are contiguous."""
    slots_by_shard = defaultdict(list)
    for shard, slot in assigned_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_shard_sizes_differ_by_at_most_one_despite_key_skew(spark, either_size, shards):
    rows = [*EDGE_CASE_ROWS, *[(doc_id, "") for doc_id in range(120)], *[(5, "")] * 67]
    assigned_df = assign_shards(documents(spark, rows), shards, virtual_nodes=4)
    counts = loads(assigned_df, shards)
    assert max(counts) - min(counts) <= 1
    assert_same_rows(
        assigned_df.select("doc_id", "text", "hash"), [(*row, "theirs") for row in rows]
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    assigned_df = assign_shards(
        spark.range(5000).selectExpr("id", "xxhash64(id) AS at"),
        10,
        key="id",
        slack=0.02,
    )
    counts = loads(assigned_df, 10)
    capacity = math.ceil(1.02 * 500)
    ring_positions, ring_shards = zip(*build_hash_ring(10, 128))
    skipped_shards = []
    for key_hash, shard in assigned_df.select("at", "shard").collect():
        probe_order = (ring_shards * 2)[bisect.bisect_right(ring_positions, key_hash) :]
        skipped_shards += probe_order[: probe_order.index(shard)]
    assert max(counts) == capacity and {counts[shard] for shard in skipped_shards} == {
        capacity
    }


def test_adding_a_shard_moves_few_keys_and_repartitioning_moves_none(spark):
    def collect_assignments(df, num_shards):
        return to_multiset(assign_shards(df, num_shards, key="id").drop("slot"))

    baseline = collect_assignments(spark.range(20_000), 20)
    assert collect_assignments(spark.range(20_000).repartition(5), 20) == baseline
    assert (
        collect_assignments(spark.range(20_000), 21) - baseline
    ).total() < 0.15 * 20_000


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents(spark, []), 0)


def test_job_output_round_trips_as_balanced_shards(spark, small_data, tmp_path):
    assigned_df = shard_assignments(spark, small_data)
    write_shards(assigned_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select(*assigned_df.columns), assigned_df)
    counts = loads(written_df, SHARDS)
    assert max(counts) - min(counts) <= 1 < min(counts)
