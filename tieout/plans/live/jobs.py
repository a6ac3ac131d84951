"""Each job reads its tables as streams, stops once all available input is processed, and returns its current output.

Given the ``output_dir`` of a previous or interrupted run, a job resumes from there and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.common import LINEAGE_LOG, UPLOADS, resolve_output_dir, read_books
from tieout.plans.validation.stored_rules import load_statement_and_rules
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.tables import read_table, stream_table
from tieout.streaming.reconciliation import StreamingReconciliation
from tieout.streaming.runs import RunMonitor
from tieout.streaming.statement import (
    StreamingDeduplicator,
    LedgerLookup,
    StreamingValidator,
    MatchRateMonitor,
)
from tieout.streaming.uploads import StreamingIngestion


def stream_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming statement lines, route them to accepted and rejected outputs, and return daily counts."""
    _, rules = load_statement_and_rules(spark, data_dir)
    job = StreamingValidator(spark, resolve_output_dir(spark, output_dir), rules)
    job.start(stream_table(spark, data_dir, STATEMENT)).awaitTermination()
    return job.daily_counts()


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the statement stream, including lines that feeds redeliver days later."""
    job = StreamingDeduplicator(spark, resolve_output_dir(spark, output_dir))
    job.start(stream_table(spark, data_dir, STATEMENT)).awaitTermination()
    return job.lines.read()


def stream_ledger_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each statement line in the static ledger as soon as it arrives."""
    job = LedgerLookup(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, LEDGER),
    )
    job.start(stream_table(spark, data_dir, STATEMENT)).awaitTermination()
    return job.verdicts.read()


def stream_match_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each channel's match rate over a one-week sliding window, and alert when it is below 90%."""
    job = MatchRateMonitor(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, LEDGER),
    )
    job.start(stream_table(spark, data_dir, STATEMENT)).awaitTermination()
    return job.windows()


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    close: bool = True,
) -> DataFrame:
    """Replay the full statement and ledger as streams, reporting a row as missing if no match arrives within a week.

    Closing flushes the rows still pending a match, so a later run rejects new rows. To keep processing as the tables
    grow, leave the streams open with ``close=False``.
    """
    job = StreamingReconciliation(spark, resolve_output_dir(spark, output_dir))
    job.replay(read_books(spark, data_dir), close=close)
    return job.results.read()


def stream_upload_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest files as they are uploaded, deduplicating by content, and count them per dataset and format."""
    job = StreamingIngestion(spark, resolve_output_dir(spark, output_dir))
    job.start(stream_table(spark, data_dir, UPLOADS)).awaitTermination()
    return job.totals()


def stream_run_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's status from the audit event stream to identify runs that stopped before reconciliation."""
    job = RunMonitor(spark, resolve_output_dir(spark, output_dir))
    job.start(stream_table(spark, data_dir, LINEAGE_LOG)).awaitTermination()
    return job.statuses()
