"""Count a join's matched and flagged pairs without generating all m x n rows of a high-fanout key.

Most keys have few rows on at least one side and are joined directly. A high-fanout key, such as a placeholder
reference, is frequent on both sides. Its flagged count is its m x n pairs minus the agreeing pairs, which can be
counted from aggregated rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, least, lit

from tieout.frames import union_by_name, none_if_empty
from tieout.functions.columns import all_not_null, any_of, column, holds, quoted
from tieout.operators.agreement import count_agreeing_pairs, check_group_key
from tieout.operators.comparisons import BoundComparison
from tieout.operators.skew import broadcast_join, find_hot_keys, salted_join
from tieout.sources.staging import materialize

Checks = Mapping[str, Sequence[BoundComparison]]

# A hot key is high-fanout when its smaller side has more rows than this.
HIGH_FANOUT_ROWS = 16


def compute_partial_pair_counts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    checks: Checks,
    left_cols: Sequence[str] = (),
    right_cols: Sequence[str] = (),
    how: str = "full",
) -> DataFrame:
    """Partial counts, to be summed by the caller, over a join of frames that share no column but the keys.

    The counts are ``pairs``, ``left_only``, ``right_only`` and, under each check's name, the pairs that any of its
    comparisons flags. ``carry`` lists the keys or columns of ``left`` by which the caller wants to group, and
    ``carry_right`` the columns of ``right`` by which it wants to group the rows that are only there.
    """
    hot_keys, high_fanout_keys = find_hot_and_high_fanout_keys(left, right, keys)
    left, right, checks = _project_compared_columns(
        left, [*keys, *left_cols], right, [*keys, *right_cols], checks
    )
    group_cols = list(dict.fromkeys([*left_cols, *right_cols]))
    if high_fanout_keys is None:
        return _count_pairs_by_join(
            left, right, keys, checks, group_cols, how, hot_keys
        )

    low_fanout_dfs = [
        broadcast_join(side, high_fanout_keys, keys, "left_anti")
        for side in (left, right)
    ]
    # Materialize the high-fanout rows because every check group reads them again.
    high_fanout_dfs = [
        materialize(broadcast_join(side, high_fanout_keys, keys, "inner"))
        for side in (left, right)
    ]
    join_counts = _count_pairs_by_join(
        *low_fanout_dfs, keys, checks, group_cols, how, hot_keys
    )
    counts = union_by_name(
        [
            join_counts,
            *_count_high_fanout_pairs(*high_fanout_dfs, keys, checks, left_cols),
        ]
    )
    return counts.fillna(0, ["pairs", "left_only", "right_only", *map(quoted, checks)])


def find_hot_and_high_fanout_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the join's hot keys and their high-fanout subset, with exact counts. Each is None if empty."""
    hot_keys = find_hot_keys(keys, left, right)
    is_high_fanout = all_not_null(keys) & (
        least("_left_rows", "_right_rows") > HIGH_FANOUT_ROWS
    )
    return hot_keys, (
        None if hot_keys is None else none_if_empty(hot_keys.where(is_high_fanout))
    )


def _project_compared_columns(
    left: DataFrame,
    left_cols: Sequence[str],
    right: DataFrame,
    right_cols: Sequence[str],
    checks: Checks,
) -> tuple[DataFrame, DataFrame, Checks]:
    """Project each side to the given columns and distinct compared expressions, and rebind the checks to them."""
    exprs = {"left": {}, "right": {}}

    def assign_alias(side: str, expr: Column) -> Column:
        name, _ = exprs[side].setdefault(
            str(expr), (f"_{side}_{len(exprs[side])}", expr)
        )
        return col(name)

    rebound_checks = {
        name: [
            replace(
                c,
                left=assign_alias("left", c.left),
                right=assign_alias("right", c.right),
            )
            for c in check
        ]
        for name, check in checks.items()
    }
    left, right = (
        df.select(
            *map(quoted, dict.fromkeys(cols)),
            *[expr.alias(name) for name, expr in exprs[side].values()],
        )
        for side, df, cols in (("left", left, left_cols), ("right", right, right_cols))
    )
    return left, right, rebound_checks


def _count_pairs_by_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    checks: Checks,
    group_cols: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    left = left.withColumn("_in_left", lit(True))
    right = right.withColumn("_in_right", lit(True))
    is_matched = holds(col("_in_left") & col("_in_right"))
    flags = {
        "pairs": is_matched,
        "left_only": isnull("_in_right"),
        "right_only": isnull("_in_left"),
    }
    flags |= {
        name: is_matched & any_of(comparison.flag for comparison in check)
        for name, check in checks.items()
    }
    joined = salted_join(left, right, keys, how, hot_keys)
    return joined.select(
        *map(quoted, group_cols),
        *[flag.cast("long").alias(name) for name, flag in flags.items()],
    )


def _count_high_fanout_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    checks: Checks,
    group_cols: Sequence[str],
) -> list[DataFrame]:
    """Return partial counts that flag every pair for each non-empty check, then subtract the agreeing pairs.

    Checks that differ only in one decimal tolerance are grouped to share one aggregation and one sweep.
    """
    check_groups = defaultdict(dict)
    for name, check in checks.items():
        if check:
            check_groups[check_group_key(check)][name] = check
    names = [name for group in check_groups.values() for name in group]
    totals = left.select(
        *map(quoted, group_cols),
        *[col("_right_rows").alias(name) for name in ("pairs", *names)],
    )
    corrections = [
        count_agreeing_pairs(left, right, keys, group, group_cols).withColumns(
            {name: -column(name) for name in group}
        )
        for group in check_groups.values()
    ]
    return [totals, *corrections]
