"""Bounded-size Bloom filters for pre-filtering a large DataFrame without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tieout.functions.columns import holds
from tieout.sources.staging import materialize

# Bloom filter size in 64-bit words, which is also the maximum number of rows broadcast per filter.
SIEVE_WORDS = 1 << 19


def build_bloom_filter(keys_df: DataFrame, key: Column) -> DataFrame:
    """Build a single-hash Bloom filter with one bit set for each key in ``keys_df``."""
    word_index, bit_mask = _bit_position(key)
    return materialize(
        keys_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(bit_mask).alias("_sieve_bits")
        )
    )


def with_bloom_filter_flag(
    rows: DataFrame, key: Column, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column marking keys that may be in the Bloom filter, without shuffling ``rows``.

    There are no false negatives. False positives increase as the filter fills up, but they only slow down the exact
    step that follows and don't affect its result.
    """
    word_index, bit_mask = _bit_position(key)
    joined_df = rows.join(
        broadcast(bloom_filter), word_index == col("_sieve_word"), "left"
    )
    return joined_df.withColumn(
        name, holds(col("_sieve_bits").bitwiseAND(bit_mask) != 0)
    ).drop(*bloom_filter.columns)


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` occurs in ``keys_df``, plus any false positives."""
    return (
        with_bloom_filter_flag(
            rows, col(key), build_bloom_filter(keys_df, col(key)), "_passes"
        )
        .where("_passes")
        .drop("_passes")
    )


def _bit_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return pmod(key_hash, lit(SIEVE_WORDS)), bit_mask
