"""Shared helpers for starting, resuming and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.stored import StoredTable

BatchWriter = Callable[[DataFrame, int], None]


def start_stream(
    stream: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query. It stops once caught up, unless ``every`` sets a trigger interval like ``1 minute``.

    On restart, Spark retries the uncommitted batch with the same id. Writes are therefore exactly-once if
    ``write_batch`` uses that id as the ``StoredTable`` load id.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.foreachBatch(write_batch).start()


def deduplicate_and_flag_new(stream: DataFrame) -> DataFrame:
    """Deduplicate each batch and set ``is_new`` on rows not seen in an earlier batch. Requires update mode.

    Unlike ``dropDuplicates``, aggregation combines duplicates before the shuffle, so a hot row causes no task skew.
    There is no watermark because duplicates can arrive at any time. State grows without bound, so use RocksDB.
    """
    # In a stream, current_timestamp is the batch timestamp, which stays the same when the batch is retried.
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    return grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("is_new"))


def make_stateful_writer(table: StoredTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a writer to fully consume already committed batches, since Spark only saves state as rows are read."""

    def write_or_drain(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_or_drain
