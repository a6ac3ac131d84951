"""Single-step audited jobs. Each appends its events to the ``audit`` table and returns the logged metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.audit import (
    RECONCILIATION,
    SOURCE,
    TRANSFORMATION,
    VALIDATION,
    AuditedRun,
)
from tieout.operators.books import JOIN_KEY, STANDARD_COMPARISONS
from tieout.operators.lineage import payload_field, parse_events
from tieout.operators.preparation import deduplicate_deliveries, with_net_amount
from tieout.operators.reconciliation import SUMMARY_COUNTS
from tieout.plans.common import (
    BASIC_RULES,
    MANUAL_ENTRIES,
    load_tracked,
    resolve_output_dir,
)
from tieout.sources.schemas import LEDGER, STATEMENT


def lineage_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the raw statement, ledger and manual entries as sources, with their row and column counts."""
    run = AuditedRun(spark)
    load_tracked(run, data_dir, STATEMENT, LEDGER, MANUAL_ENTRIES)
    events = _save_and_read_events(run, SOURCE, output_dir)
    return events.select(
        "dataset",
        payload_field("source_type", "string"),
        payload_field("column_count", "int"),
        "record_count",
    )


def lineage_transformation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered statement and ledger rows, and log the output row counts."""
    run = AuditedRun(spark)
    for table in load_tracked(run, data_dir, STATEMENT, LEDGER):
        run.transform(
            table,
            "drop_repeats",
            deduplicate_deliveries(table.rows),
            ignoring="received_at",
        )
    events = _save_and_read_events(run, TRANSFORMATION, output_dir)
    return events.select(
        "dataset",
        payload_field("transformation_type", "string"),
        payload_field("output_row_count", "bigint"),
    )


def lineage_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the statement and ledger against their basic rules, and log both the rules and the results."""
    run = AuditedRun(spark)
    for table in load_tracked(run, data_dir, STATEMENT, LEDGER):
        run.create_rules(BASIC_RULES[table.dataset], table.dataset)
        run.validate(table, BASIC_RULES[table.dataset])
    metric_names = ("total_rows", "passed_rules", "failed_rules")
    metrics = [
        payload_field(f"validation_results.{name}", "bigint") for name in metric_names
    ]
    return _save_and_read_events(run, VALIDATION, output_dir).select(
        "dataset", *metrics
    )


def lineage_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and log the standard reconciliation of the statement and ledger."""
    run = AuditedRun(spark)
    statement, ledger = load_tracked(run, data_dir, STATEMENT, LEDGER)
    ledger_with_net = run.transform(
        ledger, "derive_column", with_net_amount(ledger.rows), column="net_amount"
    )
    run.reconcile(statement, ledger_with_net, JOIN_KEY, STANDARD_COMPARISONS)
    metrics = [
        payload_field(f"match_results.{name}", "bigint") for name in SUMMARY_COUNTS
    ]
    return _save_and_read_events(run, RECONCILIATION, output_dir).select(
        *metrics, payload_field("match_results.match_rate", "double")
    )


def _save_and_read_events(
    run: AuditedRun, event_type: str, output_dir: str | None
) -> DataFrame:
    return parse_events(
        run.save(f"{resolve_output_dir(run.spark, output_dir)}/audit"), event_type
    )
