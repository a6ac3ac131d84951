"""One-to-one matching: each row is matched at most once, even with duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.money import net_amount
from tieout.operators.books import JOIN_KEY, Books
from tieout.operators.ordering import OrderedGroups
from tieout.operators.reconciliation import MATCHED, pairing_status
from tieout.operators.skew import count_rows_per_key, lookup_join
from tieout.sources.staging import materialize


def match_in_order(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Within each key, match the kth left row with the kth right row. Null keys never match.

    Every row appears exactly once, with its ``status``. The sides may only share the key columns. Joining on key and
    row number distributes hot keys across tasks. Each sort order should leave only exact duplicates tied, so that row
    numbering is deterministic across task retries.
    """
    return _join_on_position(
        _add_position(left, keys, left_order),
        _add_position(right, keys, right_order),
        keys,
    )


def match_by_lag(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lags: Sequence[int],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Match like ``match_in_order``, with one pass per lag: the right date must be that many days after the left.

    Each pass considers only rows that are still unmatched, and matches record their ``lag``. A pass always consumes a
    date's first unmatched rows, so its result depends only on daily row counts. The passes therefore run on those
    counts, and the rows themselves are numbered and joined only once.
    """
    group_cols = [*keys, date_col]
    match_ranges = _compute_daily_match_ranges(
        count_rows_per_key(group_cols, left, right).dropna(subset=group_cols),
        keys,
        date_col,
        lags,
    )
    left_with_ranges = lookup_join(
        _add_position(left, group_cols, left_order),
        match_ranges,
        group_cols,
        keys_like=left,
    )
    range_cols = [col(f"_quota_{pass_idx}") for pass_idx in range(len(lags))]
    match_range = coalesce(
        *[
            when(col("_position") <= match_range["through"], match_range)
            for match_range in range_cols
        ]
    )
    aligned_left = left_with_ranges.withColumn("_quota", match_range).select(
        *[name for name in left.columns if name != date_col],
        date_add(date_col, col("_quota.lag")).alias(date_col),
        col("_quota.lag"),
        (col("_position") + coalesce("_quota.shift", lit(0))).alias("_position"),
    )
    return _join_on_position(
        aligned_left, _add_position(right, group_cols, right_order), group_cols
    ).drop(date_col)


def match_in_passes(books: Books, max_days_late: int = 3) -> DataFrame:
    """Match on reference and absolute amount, then on currency and absolute amount at posting lags of 0, 1, ... days.

    Every row appears once, in full, in the ``line`` or ``posting`` struct. Matches have both structs and a ``pass_no``.
    """
    lines = _prepare_match_side(
        books.statement, "line", F.abs("amount"), "transaction_date", "transaction_id"
    )
    postings = _prepare_match_side(
        books.ledger,
        "posting",
        F.abs(net_amount()),
        "posting_date",
        "gl_transaction_id",
    )
    sort_orders = [
        [*(f"{side}_{name}" for name in ("day", "id", JOIN_KEY, "currency")), side]
        for side in ("line", "posting")
    ]

    def add_join_keys(sides: Sequence[DataFrame], *key_names: str) -> list[DataFrame]:
        return [
            df.withColumns({name: col(f"{side}_{name}") for name in key_names})
            for df, side in zip(sides, ("line", "posting"))
        ]

    first_pass = materialize(
        match_in_order(
            *add_join_keys((lines, postings), JOIN_KEY),
            [JOIN_KEY, "magnitude"],
            *sort_orders,
        )
    )
    unmatched = [
        first_pass.where(isnull("posting")).select(*lines.columns),
        first_pass.where(isnull("line")).select(*postings.columns),
    ]
    lags = range(max_days_late + 1)
    lag_passes = match_by_lag(
        *add_join_keys(unmatched, "currency", "day"),
        ["currency", "magnitude"],
        "day",
        lags,
        *sort_orders,
    )
    pass_results = [
        first_pass.where(col("status") == MATCHED).withColumn("pass_no", lit(1)),
        materialize(lag_passes.withColumn("pass_no", col("lag") + 2)),
    ]
    return union_by_name(
        df.select("pass_no", "magnitude", "line", "posting") for df in pass_results
    )


def _prepare_match_side(
    df: DataFrame, side: str, magnitude: Column, date_col: str, id_col: str
) -> DataFrame:
    sort_cols = {
        "day": date_col,
        "id": id_col,
        JOIN_KEY: JOIN_KEY,
        "currency": "currency",
    }
    return df.select(
        struct("*").alias(side),
        magnitude.alias("magnitude"),
        *[col(source).alias(f"{side}_{name}") for name, source in sort_cols.items()],
    )


def _add_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return OrderedGroups(df, keys, order_by).position("_position").rows


def _join_on_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    left = left.withColumn("_in_1", lit(True))
    right = right.withColumn("_in_2", lit(True))
    status = pairing_status(isnotnull("_in_1"), isnotnull("_in_2"))
    joined = left.join(right, [*keys, "_position"], "full")
    return joined.select(status.alias("status"), "*").drop(
        "_position", "_in_1", "_in_2"
    )


def _compute_daily_match_ranges(
    daily_counts: DataFrame, keys: Sequence[str], date_col: str, lags: Sequence[int]
) -> DataFrame:
    """Compute the last matched left position (``through``) and right-side offset (``shift``) per key, date and pass.

    Window partitions have one row per date, so they stay small even for hot keys.
    """
    date_window = Window.partitionBy(*keys).orderBy(unix_date(date_col))
    daily_counts = daily_counts.withColumns(
        {"_left_used": lit(0), "_right_used": lit(0)}
    )
    for pass_idx, lag in enumerate(lags):
        lead_window = date_window.rangeBetween(lag, lag)
        lag_window = date_window.rangeBetween(-lag, -lag)
        daily_counts = daily_counts.withColumns(
            {
                "_offered": F.max("_right_rows").over(lead_window),
                "_gone": F.max("_right_used").over(lead_window),
            }
        ).withColumn(
            "_taken",
            expr("least(_left_rows - _left_used, coalesce(_offered - _gone, 0))"),
        )
        match_range = expr(
            f"struct({lag} AS lag, _left_used + _taken AS through, _gone - _left_used AS shift)"
        )
        daily_counts = daily_counts.withColumns(
            {
                f"_quota_{pass_idx}": match_range,
                "_left_used": col("_left_used") + col("_taken"),
                "_right_used": col("_right_used")
                + coalesce(F.max("_taken").over(lag_window), lit(0)),
            }
        )
    return daily_counts.where("_left_used > 0").select(
        *keys, date_col, *[f"_quota_{pass_idx}" for pass_idx in range(len(lags))]
    )
