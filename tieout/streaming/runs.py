"""Track the current status of each run from a stream of audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from tieout.operators.audit import RECONCILIATION
from tieout.operators.lineage import is_failed_validation, parse_events
from tieout.sources.staging import materialize
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import (
    deduplicate_and_flag_new,
    make_stateful_writer,
    start_stream,
)

_STATUS_SCHEMA = (
    "run_id string, events bigint, started_at timestamp, ended_at timestamp, "
    "last_event struct<reversed_seq: bigint, event_id: string, event_type: string>, "
    "failed_validations bigint, reconciled boolean"
)


class RunMonitor:
    """Maintains one status row per run to identify runs that stopped before reconciliation.

    Events may be late, out of order or duplicated. Each is merged into its run's status when it is first seen.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._runs = StoredTable(spark, f"{folder}/runs", _STATUS_SCHEMA)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        is_failed = is_failed_validation().alias("failed")
        parsed_events = parse_events(events).select(
            "event_id", "run_id", "seq", "event_type", "event_ts", is_failed
        )
        write_batch = make_stateful_writer(self._runs, self._write)
        return start_stream(
            deduplicate_and_flag_new(parsed_events),
            self.folder,
            write_batch,
            every=every,
            output_mode="update",
        )

    def statuses(self) -> DataFrame:
        """Return the current status of each run. The last event is the one with the highest ``seq``."""
        runs = self._runs.current(["run_id"]).withColumn(
            "last_event", col("last_event.event_type")
        )
        return runs.withColumnRenamed("last_event", "last_event_type")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        status_updates = batch_df.where("is_new").selectExpr(
            "run_id",
            "1L AS events",
            "event_ts AS started_at",
            "event_ts AS ended_at",
            "struct(~seq AS reversed_seq, event_id, event_type) AS last_event",
            "bigint(failed) AS failed_validations",
            f"event_type = '{RECONCILIATION}' AS reconciled",
        )
        # Materialize because the upsert reads its input twice and a stateful batch must be computed only once.
        self._runs.upsert(
            batch_id,
            materialize(_merge_run_statuses(status_updates)),
            ["run_id"],
            _merge_run_statuses,
        )


def _merge_run_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("run_id").agg(
        F.sum("events").alias("events"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("last_event").alias("last_event"),
        F.sum("failed_validations").alias("failed_validations"),
        bool_or("reconciled").alias("reconciled"),
    )
