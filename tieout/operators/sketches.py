"""Cheap approximate statistics for profiling tables before reconciliation. Shuffles fixed-size sketches, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tieout.frames import union_by_name
from tieout.functions.columns import unpivot, column, total
from tieout.operators.skew import count_rows_per_key

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
HLL_BITS = 14

# A frequent-items sketch of this size has a maximum error of 0.03% of the row count.
TRACKED_ITEMS = 10_000

# Sketches are merged in two stages so that no single task receives one from every input partition.
_MERGE_GROUPS = 128


def estimate_distinct(rows: DataFrame) -> DataFrame:
    """Return the exact ``total_rows`` and an approximate distinct count per column. Null counts as one value."""
    hashes = [xxhash64(column(name)) for name in rows.columns]
    sketches = [
        hll_sketch_agg(value, HLL_BITS).alias(f"sketch_{index}")
        for index, value in enumerate(hashes)
    ]
    partial_df = (
        _assign_merge_groups(rows)
        .groupBy("_group")
        .agg(count("*").alias("rows"), *sketches)
    )
    estimates = [
        _estimate_distinct_count(hll_union_agg(f"sketch_{index}"))
        for index in range(len(hashes))
    ]
    merged_df = partial_df.agg(
        total("rows").alias("total_rows"), array(*estimates).alias("estimates")
    )
    return merged_df.select(
        "total_rows", posexplode("estimates").alias("place", "estimate")
    ).select(
        lit(rows.columns)[col("place")].alias("column_name"),
        "total_rows",
        least("estimate", "total_rows").alias("distinct_estimate"),
    )


def estimate_overlap(
    source1: DataFrame, source2: DataFrame, key: str, period: Column
) -> DataFrame:
    """Estimate cumulative distinct keys by calendar ``period`` for each source, their union and their intersection."""
    keys_df = union_by_name(
        source.select(period.alias("period"), column(key).cast("string").alias(side))
        for source, side in ((source1, "key1"), (source2, "key2"))
    )
    # Hash the keys first because the sketch would otherwise ignore empty strings.
    hashes = {side: when(isnotnull(side), xxhash64(side)) for side in ("key1", "key2")}
    partial = _assign_merge_groups(keys_df).groupBy("period", "_group")
    partial = partial.agg(
        *[hll_sketch_agg(value, HLL_BITS).alias(side) for side, value in hashes.items()]
    )
    per_period_df = partial.groupBy("period").agg(
        *[hll_union_agg(side).alias(side) for side in hashes]
    )
    cumulative_window = Window.orderBy("period")
    cumulative_df = per_period_df.select(
        "period",
        *[hll_union_agg(side).over(cumulative_window).alias(side) for side in hashes],
    )
    count1, count2, union_count = map(
        _estimate_distinct_count, (col("key1"), col("key2"), hll_union("key1", "key2"))
    )
    return cumulative_df.select(
        "period",
        count1.alias("source1_keys"),
        count2.alias("source2_keys"),
        union_count.alias("all_keys"),
        greatest(least(count1 + count2 - union_count, count1, count2), lit(0)).alias(
            "shared_keys"
        ),
    )


def estimate_heavy_keys(
    rows: DataFrame, columns: Sequence[str], min_fraction: float = 0.0025
) -> DataFrame:
    """Return each column's heavy hitters with approximate row counts.

    A heavy hitter is a non-null value estimated to occur in at least ``min_fraction`` of the rows.
    """
    if min_fraction * TRACKED_ITEMS < 10:
        raise ValueError(
            f"A share below {10 / TRACKED_ITEMS} is within the sketch's error"
        )
    unpivoted_df = rows.select(
        unpivot(
            {"column_name": name, "value": column(name).cast("string")}
            for name in columns
        )
    )
    partial_df = (
        _assign_merge_groups(unpivoted_df)
        .groupBy("column_name", "_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {TRACKED_ITEMS})").alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"),
    )
    # At most 1 / min_fraction values can reach the threshold.
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / min_fraction)})")
    top_k_df = merged_df.select("column_name", "rows", inline(top_k))
    heavy_hitters_df = top_k_df.where(
        isnotnull("item") & (col("count") >= min_fraction * col("rows"))
    )
    return heavy_hitters_df.select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("rows_estimate"),
    )


def find_missing_keys(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys in ``rows`` that are missing from ``other_df``, with their row counts.

    Uses map-side aggregation, a single shuffle and no join. An approximate filter that grows with ``other_df`` would
    cost more, so the result is exact.
    """
    missing_df = count_rows_per_key([key], rows, other_df).where(
        column(key).isNotNull() & (col("_right_rows") == 0)
    )
    return missing_df.select(column(key), col("_left_rows").alias("rows"))


def _assign_merge_groups(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
