"""Skew-resistant joins using hot key detection and salting.

Placeholder ids, empty references and pooled card receipts make skewed keys common in financial data. Spark's adaptive
skew handling covers neither full outer joins nor joins to an aggregate, so hot keys are detected and salted here.
Detection only affects partitioning: an undetected hot key is joined without salting and gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from tieout.frames import is_small, materialise, union_by_name, none_if_empty
from tieout.functions.columns import all_of, all_not_null, column, holds, quoted

HOT_KEY_SETTING = "spark.tieout.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Caps the hot key list, which is broadcast. Any key beyond the cap accounts for less than 0.01% of the work.
MAX_HOT_KEYS = 10_000

# The sampling fraction is chosen so that a key at the hot key threshold is sampled about this many times.
_SAMPLES_PER_HOT_KEY = 1_000

# Margin, in sampled rows, added to a key's smaller side, which the sample may have missed entirely.
_UNSEEN_KEY_SAMPLES = 8

_ROW_COUNT_COLUMNS = ("_left_rows", "_right_rows")

# Salt buckets are hash-partitioned, so several small buckets per task balance better than a single large one.
_SLICES_PER_TASK = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the number of salt buckets beyond which splitting a key no longer reduces skew."""
    return _SLICES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_rows_per_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Count rows per key in the first (``_left_rows``) and second (``_right_rows``) DataFrame, without a join."""
    key_cols = [quoted(key) for key in keys]
    tagged_df = union_by_name(
        df.select(*key_cols, lit(index == 0).alias("_is_left"))
        for index, df in enumerate(dfs)
    )
    return tagged_df.groupBy(*key_cols).agg(
        count_if("_is_left").alias("_left_rows"),
        count_if(~col("_is_left")).alias("_right_rows"),
    )


def find_hot_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame | None:
    """Return the keys that would overload a task in one DataFrame or a join of two, or None if there are none.

    The result has the key columns, ``_left_rows`` and ``_right_rows``. Counts are estimated for one DataFrame and exact
    for a join. Detection scans the key columns and shuffles only a small sample. The sample may miss a key's smaller
    side entirely, so for a join, keys that are frequent on either side are then recounted on the full data.
    """
    threshold = get_hot_key_threshold(dfs[0].sparkSession)
    if threshold <= _SAMPLES_PER_HOT_KEY or (len(dfs) == 2 and all(map(is_small, dfs))):
        return _top_hot_keys(count_rows_per_key(keys, *dfs), _estimated_join_rows())
    fraction = _SAMPLES_PER_HOT_KEY / threshold
    samples = [
        df.select(*map(quoted, keys)).sample(fraction, seed)
        for seed, df in enumerate(dfs)
    ]
    estimates_df = count_rows_per_key(keys, *samples).withColumns(
        {name: col(name) / fraction for name in _ROW_COUNT_COLUMNS}
    )
    if len(dfs) == 1:
        return _top_hot_keys(estimates_df, _estimated_join_rows())
    frequent_df = estimates_df.where(greatest(*_ROW_COUNT_COLUMNS) > 1 / fraction)
    candidates_df = _top_hot_keys(
        frequent_df,
        greatest(*_ROW_COUNT_COLUMNS)
        * (least(*_ROW_COUNT_COLUMNS) + _UNSEEN_KEY_SAMPLES / fraction),
    )
    if candidates_df is None:
        return None
    exact_counts_df = count_rows_per_key(
        keys, *[broadcast_join(df, candidates_df, keys, "left_semi") for df in dfs]
    )
    return _top_hot_keys(exact_counts_df, _estimated_join_rows())


def broadcast_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a DataFrame known to be small, such as the hot keys, without shuffling ``df``.

    Keys are compared with null-safe equality.
    """
    aliases = {key: f"_bounded_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(
        broadcast(small_df.withColumnsRenamed(aliases)), join_condition, how
    ).drop(*aliases.values())


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or full ``left.join(right, keys, how)``, salting hot keys on either side."""
    # Spark broadcasts a small side instead of shuffling, except in a full join.
    is_broadcast = how != "full" and is_small(left) and is_small(right)
    return salted_join(
        left,
        right,
        keys,
        how,
        None if is_broadcast else find_hot_keys(keys, left, right),
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_is_value: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key; ``how`` is left, inner, left_semi or left_anti.

    The table is broadcast if it passes the size check. Otherwise both sides are shuffled and the hot keys of ``df``
    are salted. If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    keys_like = df if keys_like is None else keys_like
    if null_is_value:
        key_struct = struct(*map(quoted, keys))
        df, table, keys_like = (
            frame.withColumn("_key", key_struct) for frame in (df, table, keys_like)
        )
        return lookup_join(
            df, table.drop(*keys), ["_key"], how, keys_like=keys_like
        ).drop("_key")
    if is_small(table):
        joined_df = df.join(broadcast(table), list(keys), how)
    else:
        joined_df = salted_join(df, table, keys, how, find_hot_keys(keys, keys_like))
    return joined_df.select(
        *map(quoted, dict.fromkeys([*df.columns, *joined_df.columns]))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Join two DataFrames, salting each given hot key on its larger side and replicating its smaller side."""
    if hot_keys_df is None:
        return left.join(right, list(keys), how)
    layout_df = build_salt_layout(hot_keys_df, keys)
    joined_df = add_salt(left, keys, layout_df, "left").join(
        add_salt(right, keys, layout_df, "right"), [*keys, "_salt"], how
    )
    if how not in ("inner", "left_semi", "left_anti"):
        # Drop unmatched replicas: their key exists on the other side, but not necessarily in every salt bucket.
        is_left_replica = col("_left_copy")
        is_right_replica = col("_right_copy")
        joined_df = joined_df.where(
            ~holds(
                (is_left_replica & is_right_replica.isNull())
                | (is_right_replica & is_left_replica.isNull())
            )
        )
    return joined_df.drop("_salt", "_left_copy", "_right_copy")


def build_salt_layout(hot_keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each hot key's number of salt buckets (``_slices``) and which side to replicate across them."""
    spark = hot_keys_df.sparkSession
    num_buckets = least(
        ceil(_SLICES_PER_TASK * _estimated_join_rows() / get_hot_key_threshold(spark)),
        lit(get_max_slices(spark)),
    )
    left_is_smaller = col("_left_rows") < col("_right_rows")
    # Null keys never match, so they are salted on both sides without replication.
    return hot_keys_df.select(
        *map(quoted, keys),
        num_buckets.cast("int").alias("_slices"),
        (all_not_null(keys) & left_is_smaller).alias("_left_copy"),
        (all_not_null(keys) & ~left_is_smaller).alias("_right_copy"),
    )


def add_salt(
    df: DataFrame, keys: Sequence[str], layout_df: DataFrame, side: str
) -> DataFrame:
    """Add ``_salt`` to the left or right ``side`` so that each matching pair of rows shares exactly one salt value."""
    replica_col = f"_{side}_copy"
    salt = expr("if(_slices IS NULL, 0, pmod(_spread, _slices))")
    if not layout_df.where(replica_col).isEmpty():
        salt = explode(
            when(col(replica_col), expr("sequence(0, _slices - 1)")).otherwise(
                array(salt)
            )
        )
    side_layout_df = layout_df.select(*map(quoted, keys), "_slices", replica_col)
    joined_df = broadcast_join(
        df.withColumn("_spread", _salt_hash(df, keys)), side_layout_df, keys
    )
    return joined_df.select(
        *map(quoted, df.columns),
        holds(col(replica_col)).alias(replica_col),
        salt.alias("_salt"),
    )


def _top_hot_keys(counts_df: DataFrame, estimated_rows: Column) -> DataFrame | None:
    hot_keys_df = counts_df.where(
        estimated_rows >= get_hot_key_threshold(counts_df.sparkSession)
    )
    return none_if_empty(
        materialise(hot_keys_df.orderBy(estimated_rows.desc()).limit(MAX_HOT_KEYS))
    )


def _estimated_join_rows() -> Column:
    return expr("greatest(_left_rows, 1D) * greatest(_right_rows, 1D)")


def _salt_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash that distributes rows, including exact duplicates, and is stable across task retries.

    It uses only the partition id and up to two columns, so the other columns can still be pruned from the scan.
    """
    scalar_types = (StringType, NumericType, DateType, TimestampType)
    scalar_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, scalar_types) and field.name not in keys
    ]
    return F.hash(*map(quoted, scalar_cols[:2]), spark_partition_id())
