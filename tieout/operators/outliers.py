"""Robust outlier detection and range rules fitted to historical amounts. All quantiles are exact."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
)

from tieout.functions.columns import column, quoted
from tieout.operators.ordering import OrderedGroups, exact_quantiles
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

MEDIAN = Fraction(1, 2)


def find_mad_outliers(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, threshold: int = 50
) -> DataFrame:
    """Return rows whose absolute amount is more than ``threshold`` MADs from the group median.

    MAD is the median absolute deviation, and groups with a MAD of zero are skipped. Even-sized groups use the lower
    median. Both medians are computed from one histogram of distinct amounts, so the input rows are never sorted.
    """
    df = df.where(column(amount_col).isNotNull())
    hist = _histogram(df.withColumn("_value", F.abs(column(amount_col))), group_cols)
    medians = materialize(
        exact_quantiles(
            hist, group_cols, "_value", "_rows", {"group_median": MEDIAN}
        ).drop("_rows")
    )
    mad_keys = [*group_cols, "group_median"]
    deviations = lookup_join(hist, medians, group_cols, null_is_value=True)
    deviations = deviations.withColumn(
        "_value", F.abs(col("_value") - col("group_median"))
    )
    stats = exact_quantiles(
        deviations, mad_keys, "_value", "_rows", {"group_spread": MEDIAN}
    ).drop("_rows")
    stats = stats.withColumn(
        "group_spread", col("group_spread").cast(df.schema[amount_col].dataType)
    )

    joined = lookup_join(
        df,
        materialize(stats.where(col("group_spread") > 0)),
        group_cols,
        "inner",
        null_is_value=True,
    )
    deviation = F.abs(F.abs(column(amount_col)) - col("group_median"))
    score = deviation.cast("double") / col("group_spread").cast("double")
    return joined.where(deviation > threshold * col("group_spread")).withColumn(
        "outlier_score", score
    )


def fit_ranges(
    history: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    tail: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return each group's ``train_rows`` and the ``min_value`` and ``max_value`` that trim ``tail`` from each end."""
    values = history.withColumn("_value", column(amount_col)).where(isnotnull("_value"))
    levels = {"min_value": tail, "max_value": 1 - tail}
    ranges = exact_quantiles(
        _histogram(values, group_cols), group_cols, "_value", "_rows", levels
    )
    return ranges.withColumnRenamed("_rows", "train_rows")


def evaluate_ranges(
    ranges: DataFrame, test_df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Add the group's ``test_rows`` and out-of-range ``test_violations`` counts to each fitted range."""
    amounts = test_df.select(
        *map(quoted, group_cols), column(amount_col).alias("_value")
    ).where(isnotnull("_value"))
    joined = lookup_join(amounts, ranges, group_cols, "inner", null_is_value=True)
    is_out_of_range = ~col("_value").between(col("min_value"), col("max_value"))
    return (
        ranges.unionByName(joined, allowMissingColumns=True)
        .groupBy(*map(quoted, ranges.columns))
        .agg(
            count("_value").alias("test_rows"),
            count_if(is_out_of_range).alias("test_violations"),
        )
    )


def ranges_to_rules(
    ranges: DataFrame, group_cols: Sequence[str], amount_col: str, dataset: str
) -> DataFrame:
    """Convert fitted ranges to rule table rows, with one custom rule scoped to each group."""
    escaped = [regexp_replace(column(name), r"(['\\])", r"\\$1") for name in group_cols]
    literals = [concat(lit("'"), text, lit("'")) for text in escaped]
    filters = [
        concat(lit(f"{quoted(name)} <=> "), coalesce(literal, lit("NULL")))
        for name, literal in zip(group_cols, literals)
    ]
    bounds = [col(name).cast("string") for name in ("min_value", "max_value")]
    condition = format_string(
        "NOT (%s) OR column_name BETWEEN %s AND %s",
        concat_ws(" AND ", *filters),
        *bounds,
    )
    labels = [coalesce(column(name).cast("string"), lit("null")) for name in group_cols]
    return (
        OrderedGroups(ranges, [], group_cols)
        .position("rule_id")
        .rows.select(
            "rule_id",
            lit(dataset).alias("dataset"),
            concat_ws("_", lit(f"usual_{amount_col}"), *labels).alias("rule_name"),
            lit("custom").alias("rule_type"),
            lit(amount_col).alias("target_column"),
            col("min_value").cast("double"),
            col("max_value").cast("double"),
            lit(None).cast("string").alias("regex_pattern"),
            condition.alias("sql_condition"),
        )
    )


def _histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return materialize(
        df.groupBy(*map(quoted, group_cols), "_value").agg(count("*").alias("_rows"))
    )
