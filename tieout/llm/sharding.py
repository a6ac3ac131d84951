"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its hash whose
shard has capacity. All keys in an arc (the range between two nodes) share a probe sequence, so overflow is planned from
per-arc row counts. Rows are then joined to the plan by their rank within the arc.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct, xxhash64

from tieout.frames import create_local_frame
from tieout.functions.columns import column
from tieout.llm.ranks import bucketise, join_by_rank
from tieout.sources.staging import materialize

_PLAN_SCHEMA = "arc int, first_rank long, rows long, shard int, first_slot long"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard to each row.

    Without ``slack``, shard sizes differ by at most one row. With it, each shard is capped at ``1 + slack`` times the
    mean size, rounded up, and fewer rows move when rows or shards are added. Null keys are hashed like any other key.
    Rows with equal keys map to the same ring position, but may be split across shards when one reaches capacity.

    All columns are materialized and shuffled once, so select only those that are needed.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    tokens, owners = zip(*build_hash_ring(num_shards, virtual_nodes))
    hashed = df.select(xxhash64(column(key)).alias("hash"), struct("*").alias("row"))
    with_arc = materialize(
        hashed.withColumn("arc", bucketise(col("hash"), tokens) % len(tokens))
    )
    arc_counts = dict(with_arc.groupBy("arc").count().collect())
    plan = create_local_frame(
        df.sparkSession, _plan_overflow(arc_counts, owners, slack), _PLAN_SCHEMA
    )
    assigned_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + col("place"))
    )
    return (
        join_by_rank(with_arc, "arc", ["hash"], plan)
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str, *, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard with each file sorted by slot."""
    partitioned = df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the ring as sorted ``(token, shard)`` pairs. Adding a shard leaves existing tokens unchanged."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _plan_overflow(
    arc_counts: Mapping[int, int], owners: Sequence[int], slack: float
) -> Iterator[tuple]:
    """Map each arc's rank ranges to shard slots. Every arc tries its primary shard before any arc overflows."""
    num_shards = max(owners) + 1
    total_rows = sum(arc_counts.values())
    capacity, remainder = (
        (math.ceil((1 + slack) * total_rows / num_shards), 0)
        if slack
        else divmod(total_rows, num_shards)
    )
    loads, pending, hops = [0] * num_shards, dict(sorted(arc_counts.items())), 0
    while pending:
        for arc, num_rows in pending.items():
            shard = owners[(arc + hops) % len(owners)]
            # Remainder rows go one each to the first shards that exceed the base capacity.
            allocated = min(num_rows, capacity + (remainder > 0) - loads[shard])
            if allocated > 0:
                yield arc, arc_counts[arc] - num_rows, allocated, shard, loads[shard]
                pending[arc] -= allocated
                loads[shard] += allocated
                remainder -= loads[shard] > capacity
        pending, hops = {
            arc: num_rows for arc, num_rows in pending.items() if num_rows
        }, hops + 1
