"""Window computations and order statistics over groups that may be too large for one task."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tieout.frames import with_row_id
from tieout.functions.columns import asc_nulls_last, column, quoted
from tieout.operators.skew import (
    broadcast_join,
    find_hot_keys,
    get_hot_key_threshold,
    get_max_slices,
)
from tieout.sources.staging import materialize

_TOP_N_BUCKETS = 256


class OrderedGroups:
    """Skew-aware window functions partitioned by ``keys`` and sorted by ``order``. Each method adds one column.

    A standard window processes each group in a single task. This class range-partitions hot groups into slices,
    runs the window per slice, and combines the results using a summary with one row per slice. The summary's size
    is bounded by the number of hot keys plus the number of slices. Without hot keys, a standard window is used.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        keys_like: DataFrame | None = None,
    ):
        """If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``."""
        keys_like = rows if keys_like is None else keys_like
        if not keys:
            rows, keys_like = (
                df.withColumn("_everything", lit(True)) for df in (rows, keys_like)
            )
            keys = ["_everything"]
        hot_keys = find_hot_keys(keys, keys_like)
        self._sliced = hot_keys is not None
        self._rows = (
            _assign_range_slices(rows, keys, order, hot_keys) if self._sliced else rows
        )
        self._slice_keys = [*keys, "_slice"] if self._sliced else list(keys)
        self._in_slice = Window.partitionBy(*map(quoted, self._slice_keys)).orderBy(
            *asc_nulls_last(order)
        )
        self._over_slices = Window.partitionBy(*map(quoted, keys)).orderBy("_slice")

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop("_slice", "_everything")

    def position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self._add(
            name,
            F.row_number().over(self._in_slice).cast("long"),
            count("*"),
            F.sum,
            _add_carry,
        )

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum through the current row. ``value`` must be non-null."""
        return self._add(
            name, F.sum(value).over(self._so_far()), F.sum(value), F.sum, _add_carry
        )

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the running maximum through the current row."""
        return self._add(
            name, F.max(value).over(self._so_far()), F.max(value), F.max, greatest
        )

    def group_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum over the entire group. ``value`` must be non-null."""
        window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._add(
            name,
            F.sum(value).over(window),
            F.sum(value),
            F.sum,
            _coalesce_carry,
            last_slice=Window.unboundedFollowing,
        )

    def previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of ``columns`` lagged by one row, which is null for the first row of each group."""
        values = struct(*map(quoted, columns))
        is_last_in_slice = lead(lit(True)).over(self._in_slice).isNull()
        marked = self._with_rows(
            self._rows.withColumn("_closing", when(is_last_in_slice, values))
        )
        result = marked._add(
            name, lag(values).over(self._in_slice), F.max("_closing"), last, coalesce
        )
        return self._with_rows(result._rows.drop("_closing"))

    def _so_far(self) -> WindowSpec:
        return self._in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _add(
        self,
        name: str,
        window_expr: Column,
        slice_agg: Column,
        cross_slice_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        last_slice: int = -1,
    ) -> OrderedGroups:
        rows = self._rows.withColumn(name, window_expr)
        if self._sliced:
            hot_rows = self._rows.where(col("_slice") >= 0)
            summary = hot_rows.groupBy(*map(quoted, self._slice_keys)).agg(
                slice_agg.alias("_carried")
            )
            carry_window = self._over_slices.rowsBetween(
                Window.unboundedPreceding, last_slice
            )
            carry_df = summary.withColumn(
                "_carried", cross_slice_agg("_carried").over(carry_window)
            )
            rows = broadcast_join(rows, carry_df, self._slice_keys)
            rows = rows.withColumn(name, combine(column(name), col("_carried"))).drop(
                "_carried"
            )
        return self._with_rows(rows)

    def _with_rows(self, rows: DataFrame) -> OrderedGroups:
        clone = copy.copy(self)
        clone._rows = rows
        return clone


def _add_carry(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _coalesce_carry(own: Column, carried: Column) -> Column:
    return coalesce(carried, own)


def _assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_slice``: a range partition ID that increases with the sort order for hot keys, and -1 for other keys."""
    spark = rows.sparkSession
    hot_row_count = sum(
        row["_left_rows"] for row in hot_keys.select("_left_rows").collect()
    )
    num_slices = min(
        math.ceil(hot_row_count / get_hot_key_threshold(spark)) + 1,
        get_max_slices(spark),
    )
    # The row ID lets exact duplicates span slices. Materialize it so that task retries can't assign different IDs.
    hot_rows = materialize(
        with_row_id(broadcast_join(rows, hot_keys, keys, "left_semi"), "_copy")
    )
    partitioned = hot_rows.repartitionByRange(
        num_slices, *asc_nulls_last([*keys, *order, "_copy"])
    ).drop("_copy")
    # Spark resamples the range bounds on every evaluation, so materialize the slices before they are read.
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    return (
        broadcast_join(rows, hot_keys, keys, "left_anti")
        .withColumn("_slice", lit(-1))
        .unionByName(sliced)
    )


def top_n(
    rows: DataFrame, order: Sequence[Column], limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked from 1. Each task emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1, after prefiltering within a fixed number of buckets."""

    def rank_and_limit(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*map(quoted, partition_cols)).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).where(column(rank_col) <= limit)

    candidates = rank_and_limit(
        rows.withColumn("_list", spark_partition_id() % _TOP_N_BUCKETS),
        [*keys, "_list"],
    )
    return rank_and_limit(candidates.drop("_list"), keys)


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    levels: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's total weight n and, for each named quantile level q, the value at rank ``ceil(q * n)``.

    In ``histogram``, ``weight_col`` holds the number of occurrences of the value in ``value_col``.
    """
    ranked = OrderedGroups(histogram, keys, [value_col]).running_sum(
        "_through", column(weight_col)
    )
    ranked = ranked.group_sum("_all", column(weight_col)).rows
    cum_weight, total_weight = (
        col(name).cast("decimal(28,0)") for name in ("_through", "_all")
    )
    quantiles = [
        F.min(
            when(
                cum_weight * level.denominator >= total_weight * level.numerator,
                column(value_col),
            )
        ).alias(name)
        for name, level in levels.items()
    ]
    return ranked.groupBy(*map(quoted, keys)).agg(
        F.sum(column(weight_col)).alias(weight_col), *quantiles
    )
