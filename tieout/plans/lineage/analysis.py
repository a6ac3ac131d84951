"""Jobs that analyze the audit log of previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tieout.functions.dates import in_utc_month, to_utc_date
from tieout.operators import lineage
from tieout.operators.incremental import get_monthly_progress, audit_table, merge_events
from tieout.plans.common import LINEAGE_LOG, resolve_output_dir
from tieout.sources.tables import read_table


def lineage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the audit log into one table, extracting each event's key metrics from its payload."""
    return lineage.flatten_events(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audit events by type and find the latest of each."""
    return lineage.summarize_event_types(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of the most recent audit event."""
    return lineage.get_latest_event(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure count and latest status per feed, based on the logged validations."""
    return lineage.rule_history(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_match_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's logged match rate across runs, and count how long it has stayed below 90%."""
    return lineage.match_rate_trend(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged load with the feed's previous load to detect truncated files and schema drift."""
    return lineage.detect_source_drift(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the audit log for missing parent events, invalid timestamps, corrupt payloads and inconsistent totals."""
    return lineage.check_log_integrity(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reconciliation back to all of its upstream source loads."""
    return lineage.find_upstream_sources(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all results downstream of data that failed validation."""
    return lineage.trace_failure_impact(read_table(spark, data_dir, LINEAGE_LOG))


def lineage_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audit log losslessly to ``lineage`` as JSON Lines, and return the data read back."""
    log = read_table(spark, data_dir, LINEAGE_LOG)
    return lineage.export_events(
        log, f"{resolve_output_dir(spark, output_dir)}/lineage"
    )


def audit_log_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log into the persistent ``audit`` table in monthly batches, and count stored events per day and type.

    The latest month is still being written to, so it is merged again at the end to pick up late-arriving events.
    """
    log = read_table(spark, data_dir, LINEAGE_LOG)
    table = audit_table(spark, f"{resolve_output_dir(spark, output_dir)}/audit")
    months = list(get_monthly_progress("event_ts", log))
    for month in months:
        merge_events(table, log.where(in_utc_month("event_ts", month)))
    if months:
        merge_events(
            table,
            read_table(spark, data_dir, LINEAGE_LOG).where(
                in_utc_month("event_ts", months[-1])
            ),
        )
    return (
        table.read()
        .groupBy(to_utc_date("event_ts").alias("event_date"), "event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("run_id").alias("runs"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
