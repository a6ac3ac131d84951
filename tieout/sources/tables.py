"""Batch and streaming readers for the named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

MAX_SETTINGS_ROWS = 10_000
BATCH_BYTES_PER_CORE = 1 << 30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table as a batch DataFrame."""
    return spark.read.parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream. The maximum micro-batch size scales with the cluster's parallelism."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    reader = reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that path.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def collect_settings_rows(settings: DataFrame) -> list[Row]:
    """Collect a manually maintained table, such as rules, to embed in a query plan. Raise if it is too large."""
    rows = settings.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"One run takes at most {MAX_SETTINGS_ROWS} rules or mappings; split them over several runs"
        )
    return rows
