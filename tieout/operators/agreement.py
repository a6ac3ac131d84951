"""Count matching row pairs for hot keys that have too many pairs to enumerate.

Exact comparisons require equal values, so rows can be grouped by those values. A null matches any value, so the values
to compare depend on the null patterns of both rows. Each side is therefore aggregated once per null pattern of the
other side, with the irrelevant values masked. Tolerance comparisons are then evaluated within each group, using narrow
value bands.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    isnull,
    lit,
    struct,
    substring,
    try_add,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import all_of, any_of, column, quoted
from tieout.operators.comparisons import BoundComparison
from tieout.operators.skew import MAX_HOT_KEYS, balanced_join

_MAX_BROADCAST_PATTERNS = 1_000_000
_TOLERANCES_PER_BAND = 32


def check_group_key(check: Sequence[BoundComparison]) -> Hashable:
    """Return a key shared by checks that can be counted together, which differ in at most a single decimal tolerance."""
    sweep_index = _sweep_comparison_index(check)
    return tuple(
        (
            str(comparison.left),
            str(comparison.right),
            comparison.null_safe,
            "swept" if i == sweep_index else comparison.tolerance,
        )
        for i, comparison in enumerate(check)
    )


def count_agreeing_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    check_group: Mapping[str, Sequence[BoundComparison]],
    passthrough: Sequence[str],
) -> DataFrame:
    """Return partial counts of passing pairs in a column per check, plus the ``passthrough`` columns of ``left``.

    The inputs must contain at most ``MAX_HOT_KEYS`` distinct keys.
    """
    check = next(iter(check_group.values()))
    left = _with_values(left, "_a", [comparison.left for comparison in check])
    right = _with_values(right, "_b", [comparison.right for comparison in check])
    left_counts = _count_values_by_null_pattern(
        left, "_a", right, "_b", keys, check, passthrough
    )
    right_counts = _count_values_by_null_pattern(
        right, "_b", left, "_a", keys, check, ()
    )
    group_keys = [*keys, "_a_nulls", "_b_nulls", "_exact"]
    if (sweep_index := _sweep_comparison_index(check)) is not None:
        joined, match_counts = _sweep_join(
            left_counts,
            right_counts,
            group_keys,
            sweep_index,
            [
                comparisons[sweep_index].tolerance
                for comparisons in check_group.values()
            ],
        )
    else:
        tolerances = {
            i: comparison.tolerance
            for i, comparison in enumerate(check)
            if comparison.tolerance is not None
        }
        min_tolerance_index = min(tolerances, key=tolerances.get, default=None)
        within_tolerance = all_of(
            ~check[i].differs(col(f"_a{i}"), col(f"_b{i}")) for i in tolerances
        )
        joined = _band_join(
            left_counts,
            right_counts,
            group_keys,
            min_tolerance_index,
            tolerances.get(min_tolerance_index, 0),
        ).where(within_tolerance)
        match_counts = [col("_b_rows")] * len(check_group)
    pair_counts = [
        (coalesce("_a_rows", lit(0)) * count).alias(name)
        for name, count in zip(check_group, match_counts)
    ]
    return joined.select(*map(quoted, passthrough), *pair_counts).where(
        any_of(column(name) > 0 for name in check_group)
    )


def _sweep_comparison_index(check: Sequence[BoundComparison]) -> int | None:
    """Return the index of the only comparison with a tolerance if that is a non-negative decimal, otherwise None."""
    tolerances = {
        i: comparison.tolerance
        for i, comparison in enumerate(check)
        if comparison.tolerance is not None
    }
    eligible = [
        i
        for i, tolerance in tolerances.items()
        if isinstance(tolerance, Decimal) and tolerance >= 0
    ]
    return eligible[0] if len(tolerances) == len(eligible) == 1 else None


def _with_values(df: DataFrame, prefix: str, values: Sequence[Column]) -> DataFrame:
    """Add the compared values as numbered columns, and a null pattern column with one digit per value."""
    null_pattern = concat_ws(
        "", *[when(value.isNull(), "1").otherwise("0") for value in values]
    )
    return df.withColumns(
        {
            **{f"{prefix}{i}": value for i, value in enumerate(values)},
            f"{prefix}_nulls": null_pattern,
        }
    )


def _count_values_by_null_pattern(
    df: DataFrame,
    prefix: str,
    other_df: DataFrame,
    other_prefix: str,
    keys: Sequence[str],
    check: Sequence[BoundComparison],
    passthrough: Sequence[str],
) -> DataFrame:
    """Count the rows of ``df`` per distinct combination of values, for each null pattern in ``other_df``."""
    patterns = other_df.select(*map(quoted, keys), f"{other_prefix}_nulls").distinct()
    if 2 ** len(check) * MAX_HOT_KEYS <= _MAX_BROADCAST_PATTERNS:
        joined = df.join(broadcast(patterns), list(keys))
    else:
        joined = balanced_join(df, patterns, keys)
    masked_values = []
    for i, comparison in enumerate(check):
        other_is_null = substring(f"{other_prefix}_nulls", i + 1, 1) == "1"
        masked_values.append(
            when(~other_is_null, col(f"{prefix}{i}")).alias(f"{prefix}{i}")
        )
        if comparison.null_safe:
            joined = joined.where(isnull(f"{prefix}{i}") == other_is_null)
    grouped = joined.groupBy(
        *map(quoted, dict.fromkeys([*keys, *passthrough])),
        "_a_nulls",
        "_b_nulls",
        *masked_values,
    )
    exact_indices = [
        i
        for i, comp in enumerate(check)
        if (comp.tolerance or 0) <= 0 and i != _sweep_comparison_index(check)
    ]
    exact_values = [col(f"{prefix}{i}").alias(str(i)) for i in exact_indices]
    return grouped.agg(F.count("*").alias(f"{prefix}_rows")).withColumn(
        "_exact", struct(lit(0), *exact_values)
    )


def _sweep_join(
    left: DataFrame,
    right: DataFrame,
    group_keys: Sequence[str],
    index: int,
    tolerances: Sequence[Decimal],
) -> tuple[DataFrame, list[Column]]:
    """Return the union of both sides and, per tolerance, a column counting the right rows in range of each left row.

    Counts are derived from running sums. Each right value is assigned to the one or two bands it overlaps at the
    largest tolerance. A band holds a fixed number of distinct decimals, which keeps the window partitions small.
    """
    # Including the tolerances in coalesce widens the decimal type to fit them, as the window frame bounds require.
    left_value, right_value = (
        coalesce(f"{prefix}{index}", lit(0), *map(lit, tolerances))
        for prefix in ("_a", "_b")
    )
    max_tolerance = max(tolerances)
    band_width = _TOLERANCES_PER_BAND * max_tolerance or 1
    left_band, *right_bands = (
        floor(value / band_width)
        for value in (
            left_value,
            right_value - max_tolerance,
            right_value + max_tolerance,
        )
    )
    banded_left = left.withColumns({"_band": left_band, "_at": left_value})
    banded_right = right.withColumn("_at", right_value).withColumn(
        "_band", explode(array_distinct(array(*right_bands)))
    )

    def count_in_range(start: str, end: str) -> Column:
        window_spec = (
            f"PARTITION BY {', '.join(map(quoted, group_keys))}, _band ORDER BY _at"
        )
        return expr(
            f"coalesce(sum(_b_rows) OVER ({window_spec} RANGE BETWEEN {start} AND {end}), 0)"
        )

    def count_within_tolerance(tolerance: Decimal) -> Column:
        lower = f"{tolerance:f}BD PRECEDING"
        upper = f"{tolerance:f}BD FOLLOWING"
        unbounded = "UNBOUNDED PRECEDING"
        return (
            count_in_range(unbounded, upper)
            - count_in_range(unbounded, lower)
            + count_in_range(lower, lower)
        )

    return union_by_name([banded_left, banded_right]), [
        count_within_tolerance(tolerance) for tolerance in tolerances
    ]


def _band_join(
    left: DataFrame,
    right: DataFrame,
    group_keys: Sequence[str],
    index: int | None,
    tolerance: Decimal | float,
) -> DataFrame:
    """Join on the group keys and, if the tolerance is positive, on the same or adjacent value bands."""
    if tolerance <= 0:
        return left.join(right, list(group_keys))
    left_band, right_band = (
        coalesce(floor(col(f"{prefix}{index}") / (2 * tolerance)), lit(0))
        for prefix in ("_a", "_b")
    )
    candidate_bands = array(
        *[try_add(right_band, lit(offset)) for offset in (-1, 0, 1)]
    )
    return left.withColumn("_band", left_band).join(
        right.withColumn("_band", explode(candidate_bands)), [*group_keys, "_band"]
    )
