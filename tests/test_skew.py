"""Tests that salted joins and bucketed windows match native Spark results and reduce partition skew."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tests.support import assert_same_rows, plan_of, settings
from tieout.frames import create_local_frame
from tieout.operators.ordering import OrderedGroups, exact_quantiles
from tieout.operators.skew import balanced_join, find_hot_keys, lookup_join


def create_skewed_frame(spark, value_col: str, key_counts: dict):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    rows = [(*key, i % 7) for i, key in enumerate(keys)]
    return create_local_frame(spark, rows, f"k string, n double, {value_col} int")


@pytest.fixture
def left(spark):
    key_counts = {
        ("a", 1.0): 80,
        ("b", 1.0): 2,
        ("c", 1.0): 20,
        ("l", 1.0): 40,
        (None, 1.0): 40,
        ("a", None): 30,
    }
    return create_skewed_frame(
        spark,
        "x",
        key_counts | {("nan", math.nan): 30, ("zero", -0.0): 30, ("rare", 1.0): 1},
    )


@pytest.fixture
def right(spark):
    key_counts = {
        ("a", 1.0): 2,
        ("b", 1.0): 80,
        ("c", 1.0): 20,
        ("r", 1.0): 40,
        (None, 1.0): 15,
        ("a", None): 1,
    }
    return create_skewed_frame(
        spark,
        "y",
        key_counts | {("nan", math.nan): 1, ("zero", 0.0): 1, ("rare", 1.0): 1},
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_balanced_join_matches_native_join(left, right, as_if_large, how):
    joined_df = balanced_join(left, right, ["k", "n"], how)
    assert "_salt" in plan_of(joined_df)
    assert_same_rows(joined_df, left.join(right, ["k", "n"], how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(left, right, either_size, how):
    lookup_df = right.groupBy("k", "n").count()
    assert_same_rows(
        lookup_join(left, lookup_df, ["k", "n"], how),
        left.join(lookup_df, ["k", "n"], how),
    )


def test_lookup_join_supports_null_safe_keys(left, either_size):
    joined_df = lookup_join(
        left, left.groupBy("k", "n").count(), ["k", "n"], null_is_value=True
    )
    assert_same_rows(
        joined_df,
        left.withColumn("count", F.count("*").over(Window.partitionBy("k", "n"))),
    )


def test_detects_hot_keys_at_default_threshold(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    assert [row.k for row in find_hot_keys(["k"], df).collect()] == [-1]
    assert find_hot_keys(["k"], df.where("k >= 0")) is None


def test_detects_hot_join_keys_when_one_side_is_small(spark):
    large_df, small_df = (
        spark.range(40 * rows_per_key).selectExpr("id % 40 AS k")
        for rows_per_key in (50_000, 100)
    )
    assert_same_rows(
        find_hot_keys(["k"], large_df, small_df),
        [(key, 50_000, 100) for key in range(40)],
    )


def test_hot_key_with_exact_duplicates_is_distributed_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "0 AS v"
    )
    right_df = spark.range(-1, 60_000).toDF("k").where("k % 3 != 0")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(
        spark,
        no_aqe_conf
        | {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.tieout.hotKeyRows": "500",
        },
    ):
        assert largest_partition_share(df.join(right_df, "k", "full")) > 1 / 3
        assert (
            largest_partition_share(balanced_join(df, right_df, ["k"], "full")) < 1 / 6
        )
        assert (
            largest_partition_share(
                OrderedGroups(df, ["k"], ["v"])
                .position("place")
                .rows.where("place > 0")
            )
            < 1 / 6
        )


def test_ordered_groups_match_native_window_functions(spark, either_size):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 8 + [None] * 4 + [f"k{n % 20}"]),
            n or None,
            rng.choice([None, *range(9)]),
        )
        for n in range(300)
    ]
    rng.shuffle(rows)
    df = create_local_frame(spark, rows, "k string, t int, v int")
    value_col = coalesce("v", lit(0))
    groups = (
        OrderedGroups(df, ["k"], ["t"])
        .position("place")
        .running_sum("so_far", value_col)
        .running_max("top", when(col("v") == 0, col("place")))
        .group_sum("all", value_col)
        .previous("before", ["v"])
    )
    window = Window.partitionBy("k").orderBy(asc_nulls_last("t"))
    expected = df.withColumn("place", row_number().over(window)).select(
        "*",
        F.sum(value_col).over(window),
        F.max(when(col("v") == 0, col("place"))).over(window),
        F.sum(value_col).over(Window.partitionBy("k")),
        lag(struct("v")).over(window),
    )
    assert_same_rows(groups.rows, expected)


def test_exact_quantiles(spark, either_size):
    rng = random.Random(2)
    histogram = [
        (key, rng.randrange(50), rng.randint(1, 4))
        for key in ["a"] * 90 + [None] * 40 + ["b"]
    ]
    quantiles = {
        "low": Fraction(1, 100),
        "middle": Fraction(1, 2),
        "high": Fraction(99, 100),
    }
    expected = []
    for key in ("a", "b", None):
        values = sorted(
            value
            for group, value, weight in histogram
            if group == key
            for _ in range(weight)
        )
        expected.append(
            (
                key,
                len(values),
                *[values[math.ceil(q * len(values)) - 1] for q in quantiles.values()],
            )
        )
    actual = exact_quantiles(
        create_local_frame(spark, histogram, "k string, v int, w bigint"),
        ["k"],
        "v",
        "w",
        quantiles,
    )
    assert_same_rows(actual, expected)
