"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(frame: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples. Floats are rounded to 12 significant digits, and NaNs compare equal."""
    return Counter(
        _normalise_value(row)
        for row in (records(rows) if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())


def plan_of(frame: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue()


def count_shuffled_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written in its final physical plan."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    frame.collect()
    return sum_shuffle_records(frame._jdf.queryExecution().executedPlan())


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value
