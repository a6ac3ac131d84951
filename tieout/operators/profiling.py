"""Exact profiling of tables and candidate join keys for reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    substr,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from tieout.frames import union_by_name
from tieout.functions.columns import (
    all_not_null,
    unpivot,
    asc_nulls_last,
    column,
    quoted,
    safe_divide,
    total,
)
from tieout.functions.dates import format_utc_timestamp
from tieout.operators.ordering import OrderedGroups, top_n
from tieout.operators.skew import count_rows_per_key
from tieout.sources.staging import materialize


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return rows.agg(
        count("*").alias("total_rows"), lit(len(rows.columns)).alias("column_count")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and null statistics, plus the table shape, in a single scan."""
    null_counts = [expr(f"count_if({quoted(name)} IS NULL)") for name in rows.columns]
    counts = rows.agg(
        count("*").alias("total_rows"), array(*null_counts).alias("nulls")
    )
    per_column = counts.select(
        "total_rows", posexplode("nulls").alias("place", "null_count")
    )
    column_name, data_type = (
        lit(list(values))[col("place")] for values in zip(*rows.dtypes)
    )
    return per_column.select(
        column_name.alias("column_name"),
        (col("place") + 1).alias("column_position"),
        data_type.alias("data_type"),
        "total_rows",
        lit(len(rows.columns)).alias("column_count"),
        "null_count",
        safe_divide(100 * col("null_count"), col("total_rows")).alias(
            "null_percentage"
        ),
    )


def sample_values(
    rows: DataFrame, first_by: Sequence[str] = (), limit: int = 3
) -> DataFrame:
    """Unpivot the first ``limit`` rows to string values, sorting by ``first_by`` and then the remaining columns."""
    sample_df = top_n(
        rows,
        asc_nulls_last(dict.fromkeys([*first_by, *rows.columns])),
        limit,
        "_sample_no",
    )
    values = unpivot(
        {"column_name": field.name, "sample_value": _cast_to_string(field)}
        for field in rows.schema
    )
    return sample_df.select(col("_sample_no").alias("sample_no"), values)


def find_duplicate_ids(
    rows: DataFrame, id_col: str, arrival_col: str = "received_at"
) -> DataFrame:
    """Return duplicate IDs, treating null as a single ID. ``versions`` above 1 indicates conflicting content."""
    # Group by content first to spread a skewed placeholder ID across all tasks.
    versions = rows.groupBy(
        *[quoted(name) for name in rows.columns if name != arrival_col]
    ).agg(
        count("*").alias("_copies"),
        F.min(arrival_col).alias("_first"),
        F.max(arrival_col).alias("_last"),
    )
    per_id = versions.groupBy(column(id_col).alias("id_value")).agg(
        F.sum("_copies").alias("occurrences"),
        (F.sum("_copies") - 1).alias("surplus"),
        count("*").alias("versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_id.where(col("occurrences") > 1)


def find_id_sequence_gaps(rows: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Return the missing number ranges between IDs that consist of ``prefix`` and digits. Other IDs are ignored."""
    digits = substr(column(id_col), lit(len(prefix) + 1))
    valid_df = rows.where(
        column(id_col).startswith(prefix) & digits.rlike(r"\A[0-9]{1,18}\z")
    )
    numbers = valid_df.select(digits.cast("long").alias("number"))
    # Only the endpoints of consecutive runs can border a gap, so only those need sorting.
    boundaries = numbers.distinct().selectExpr(
        "number", "explode(array(number - 1, number)) AS boundary"
    )
    endpoints = boundaries.groupBy("boundary").agg(
        F.min("number").alias("number"), count("*").alias("numbers")
    )
    endpoints = materialize(
        endpoints.where("numbers = 1").selectExpr(
            "boundary", "boundary < number AS starts_run"
        )
    )
    ordered = (
        OrderedGroups(endpoints, [], ["boundary"])
        .previous("previous", ["boundary"])
        .rows
    )
    return ordered.where("starts_run AND previous IS NOT NULL").selectExpr(
        "previous.boundary + 1 AS first_missing",
        "boundary AS last_missing",
        "boundary - previous.boundary AS missing",
    )


def find_fanout_keys(
    source1: DataFrame, source2: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return shared join keys that repeat on at least one side, with the surplus pairs that inflate the match rate."""
    counts = count_rows_per_key(keys, source1, source2).where(all_not_null(keys))
    n_left = col("_left_rows")
    n_right = col("_right_rows")
    cardinality = (
        when(n_left == 1, "one_to_many")
        .when(n_right == 1, "many_to_one")
        .otherwise("many_to_many")
    )
    return counts.where(n_left * n_right > 1).select(
        *map(quoted, keys),
        n_left.alias("source1_rows"),
        n_right.alias("source2_rows"),
        (n_left * n_right).alias("pairs"),
        (n_left * n_right - least(n_left, n_right)).alias("surplus_pairs"),
        cardinality.alias("shape"),
    )


def evaluate_join_keys(source1: DataFrame, source2: DataFrame) -> DataFrame:
    """Profile each shared column as a candidate join key, multiplying per-value counts instead of running the join."""
    shared_columns = [name for name in source1.columns if name in source2.columns]
    if not shared_columns:
        raise ValueError("The sources share no column")
    n_left = col("_left_rows")
    n_right = col("_right_rows")
    is_shared = (n_left > 0) & (n_right > 0)
    metrics = [
        count_if(n_left > 0).alias("source1_distinct"),
        count_if(n_right > 0).alias("source2_distinct"),
        count_if(is_shared).alias("shared_values"),
        total(when(is_shared, n_left)).alias("source1_rows_covered"),
        total(when(is_shared, n_right)).alias("source2_rows_covered"),
        total(n_left * n_right).alias("pairs"),
    ]

    def evaluate_key(name: str) -> DataFrame:
        same_type = source1.schema[name].dataType == source2.schema[name].dataType
        value = (column(name) if same_type else column(name).cast("string")).alias(
            "value"
        )
        sides = [
            source.select(value).where(isnotnull("value"))
            for source in (source1, source2)
        ]
        return count_rows_per_key(["value"], *sides).agg(
            lit(name).alias("column_name"), *metrics
        )

    return union_by_name(map(evaluate_key, shared_columns))


def _cast_to_string(field: StructField) -> Column:
    value = column(field.name)
    return (
        format_utc_timestamp(value)
        if isinstance(field.dataType, TimestampType)
        else value.cast("string")
    )
