"""Join a plan computed from aggregate counts back to individual rows by their rank within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from tieout.operators.ordering import OrderedGroups
from tieout.sources.staging import materialize

LANES = 64


def join_by_rank(
    df: DataFrame, group_column: str, order_by: Sequence[str], plan: DataFrame
) -> DataFrame:
    """Join each row to the ``plan`` step that covers its rank, adding its zero-based index in that step as ``place``.

    Each step covers ``rows`` rows of its group, starting at ``first_rank``. The number of groups and steps must be
    bounded by parameters, because the plan and one row of salt bucket offsets per group are broadcast.

    Rows are ranked first by a salt (``_lane``, a hash of the ``order_by`` columns) and then by those columns. This
    spreads a large group across many tasks and makes the ranks independent of the input partitioning.
    """
    salted = df.withColumn("_lane", pmod(xxhash64(*order_by), lit(LANES)).cast("int"))
    running_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_lane")
    )
    buckets = (
        salted.groupBy(group_column, "_lane")
        .count()
        .withColumn("_before", running_count - col("count"))
    )
    offset_by_salt = map_from_entries(collect_list(struct("_lane", "_before")))
    offsets = materialize(
        buckets.groupBy(group_column).agg(offset_by_salt.alias("_before"))
    )
    ranked = (
        OrderedGroups(salted, [group_column, "_lane"], order_by)
        .position("_position")
        .rows
    )
    index_in_step = (
        col("_before")[col("_lane")] + col("_position") - 1 - col("first_rank")
    )
    joined = ranked.join(broadcast(offsets), group_column).join(
        broadcast(plan), group_column
    )
    matched = joined.withColumn("place", index_in_step).where(
        "place >= 0 AND place < rows"
    )
    return matched.drop("_lane", "_before", "_position", "first_rank", "rows")


def bucketise(value: Column, bounds: Sequence[int]) -> Column:
    """Return the bucket index of ``value``: the number of ascending ``bounds`` <= it, found by binary search."""
    if not bounds:
        return lit(0)
    # Passing the array literal as a single string takes one JVM call instead of one per value.
    bounds_array = split(lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
