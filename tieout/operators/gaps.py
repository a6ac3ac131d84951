"""Estimate the distribution of amount differences (gaps) in matched pairs, to help choose a tolerance.

Each quantile's search range is narrowed iteratively, using exact counts of all pairs at or below candidate thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tieout.frames import union_by_name, none_if_empty
from tieout.functions.money import CENT
from tieout.operators.books import JOIN_KEY, Books
from tieout.operators.ordering import OrderedGroups
from tieout.operators.pair_counts import find_hot_and_high_fanout_keys
from tieout.operators.skew import broadcast_join, lookup_join, salted_join
from tieout.sources.staging import materialize

# The search stops once an estimate's rank error is within this fraction of the pair count.
RELATIVE_RANK_ERROR = 0.005

# Number of log-spaced subranges that each iteration splits a search range into.
_NUM_SUBRANGES = 8

# Sentinel, in cents, larger than any possible difference between two monetary amounts.
_UNBOUNDED_GAP = 4 * 10**18


def estimate_gap_quantiles(books: Books, percent_levels: Sequence[int]) -> DataFrame:
    """Estimate the gap per statement currency and percentile, with the exact count of pairs that have a nonzero gap.

    Each estimate is an observed gap with a relative rank error of at most 0.5%.
    """
    bank_lines, postings = (
        df.dropna(subset=[JOIN_KEY, "magnitude"]) for df in books.items()
    )
    cents = (col("magnitude") / CENT).cast("long")
    bank_lines = bank_lines.select(
        JOIN_KEY, struct("currency").alias("group"), cents.alias("charged")
    )
    counter = _PairCounter(bank_lines, postings.select(JOIN_KEY, cents.alias("booked")))

    # Each quantile lies in (`low`, `high`], where `high` is an observed gap and `through` is its cumulative pair count.
    initial_counts = counter.count(
        bank_lines.select("group")
        .distinct()
        .withColumn("limits", lit([0, _UNBOUNDED_GAP]))
    )
    ranges = initial_counts.selectExpr(
        "group",
        "counts[0].pairs AS equal",
        "counts[1].pairs AS through",
        "counts[1].gap AS high",
    )
    ranges = ranges.withColumns(
        {"gap_count": expr("through - equal"), "low": lit(0).cast("long")}
    )
    ranges = ranges.where("gap_count > 0").withColumn(
        "percent_level", explode(lit(list(percent_levels)))
    )
    target_rank = expr(
        "equal + (CAST(gap_count AS decimal(22,0)) * percent_level + 99) DIV 100"
    )
    ranges = materialize(ranges.withColumn("target", target_rank))
    is_unconverged = (
        f"through - target > {RELATIVE_RANK_ERROR} * gap_count AND high - low > 1"
    )
    while (unconverged := none_if_empty(ranges.where(is_unconverged))) is not None:
        ranges = materialize(
            union_by_name(
                [
                    ranges.where(f"NOT ({is_unconverged})"),
                    _narrow_search_ranges(unconverged, counter),
                ]
            )
        )
    # Take the minimum over higher percentiles to keep estimates monotonic when levels are closer than the rank error.
    monotonic_gap = "min(high) OVER (PARTITION BY group ORDER BY percent_level DESC)"
    estimate = f"CAST({monotonic_gap} * {CENT} AS decimal(20,2)) AS gap_estimate"
    return ranges.selectExpr("group.currency", "percent_level", "gap_count", estimate)


def _narrow_search_ranges(ranges: DataFrame, counter: _PairCounter) -> DataFrame:
    splits = [
        expr(f"bigint((low + 1) * pow(high / (low + 1), {i / _NUM_SUBRANGES}))")
        for i in range(1, _NUM_SUBRANGES)
    ]
    # Also probe one cent below the upper bound, so a quantile within a run of equal gaps converges immediately.
    clamped_splits = [
        greatest(col("low") + 1, least(split, col("high") - 1))
        for split in (*splits, col("high"))
    ]
    thresholds = ranges.groupBy("group").agg(
        array_distinct(flatten(collect_list(array(*clamped_splits)))).alias("limits")
    )
    with_counts = ranges.join(counter.count(thresholds), "group")
    lower_bound = array_max(
        F.filter("counts", lambda count: count["pairs"] < col("target"))
    )
    upper_bound = array_min(
        F.filter("counts", lambda count: count["pairs"] >= col("target"))
    )
    new_bounds = {
        "low": greatest("low", lower_bound["limit"]),
        "high": least("high", upper_bound["gap"]),
        "through": least("through", upper_bound["pairs"]),
    }
    return with_counts.withColumns(new_bounds).drop("counts")


class _PairCounter:
    """Computes exact counts of the pairs whose gap is at or below a threshold.

    Most references are joined once and aggregated into a histogram. High-fanout references skip the join: each
    statement line uses a cumulative count of the postings sorted by amount. Both strategies give the same counts.
    """

    def __init__(self, bank_lines: DataFrame, postings: DataFrame):
        hot_keys, high_fanout_keys = find_hot_and_high_fanout_keys(
            bank_lines, postings, [JOIN_KEY]
        )
        self._swept = None
        if high_fanout_keys is not None:
            high_fanout_dfs = [
                broadcast_join(df, high_fanout_keys, [JOIN_KEY], "left_semi")
                for df in (bank_lines, postings)
            ]
            self._swept = [
                materialize(df.groupBy(*df.columns).count()) for df in high_fanout_dfs
            ]
            bank_lines, postings = (
                broadcast_join(df, high_fanout_keys, [JOIN_KEY], "left_anti")
                for df in (bank_lines, postings)
            )
        pairs = salted_join(
            bank_lines, postings, [JOIN_KEY], "inner", hot_keys
        ).withColumn("gap", expr("abs(charged - booked)"))
        self._histogram = materialize(
            pairs.groupBy("group", "gap").agg(F.count("*").alias("pairs"))
        )

    def count(self, thresholds: DataFrame) -> DataFrame:
        """Return a ``counts`` array per ``group``, with the pair count and max gap within each of its ``limits``."""
        thresholds = materialize(thresholds)

        def join_thresholds(df: DataFrame) -> DataFrame:
            return (
                lookup_join(df, thresholds, ["group"], "inner")
                .withColumn("limit", explode("limits"))
                .drop("limits")
            )

        partial_counts = [join_thresholds(self._histogram).where("gap <= limit")]
        partial_counts += [
            thresholds.selectExpr("group", "explode(limits) AS limit", "0L AS pairs")
        ]
        if self._swept:
            partial_counts.append(
                _count_pairs_by_sweep(join_thresholds(self._swept[0]), self._swept[1])
            )
        counts = (
            union_by_name(partial_counts)
            .groupBy("group", "limit")
            .agg(F.sum("pairs").alias("pairs"), F.max("gap").alias("gap"))
        )
        return counts.groupBy("group").agg(
            expr("array_sort(collect_list(struct(limit, pairs, gap))) AS counts")
        )


def _count_pairs_by_sweep(bank_lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the postings within ``limit`` of each statement amount by subtracting cumulative counts at the two bounds.

    The lower bound uses the same sweep on negated amounts, which also finds the posting nearest to that bound.
    """
    sign = explode(lit([1, -1]))
    endpoints = bank_lines.withColumn("sign", sign).selectExpr(
        "*", "sign * charged + limit AS at", "0L AS postings"
    )
    amounts = postings.withColumn("sign", sign).selectExpr(
        JOIN_KEY, "sign", "sign * booked AS at", "count AS postings"
    )
    points = union_by_name([endpoints, amounts]).withColumn(
        "is_end", isnotnull("limit")
    )
    sweep = OrderedGroups(points, [JOIN_KEY, "sign"], ["at", "is_end"])
    sweep = sweep.running_sum("reached", col("postings")).group_sum(
        "every", col("postings")
    )
    sweep = sweep.running_max("nearest", when(~col("is_end"), col("at"))).rows.where(
        "is_end"
    )
    pair_count = "count * if(sign = 1, reached, reached - every) AS pairs"
    return sweep.selectExpr(
        "group", "limit", pair_count, "nearest - sign * charged AS gap"
    )
