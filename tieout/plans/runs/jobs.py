"""Multi-step pipelines that record an audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, transform, when

from tieout.operators.audit import RECONCILIATION, AuditedRun, Tracked
from tieout.operators.books import JOIN_KEY, STANDARD_COMPARISONS, Books
from tieout.operators.comparisons import Comparison
from tieout.operators.lineage import payload_field, parse_events
from tieout.operators.preparation import (
    append_entries,
    deduplicate_deliveries,
    with_net_amount,
)
from tieout.operators.reconciliation import (
    MATCHED,
    SUMMARY_COUNTS,
    Comparisons,
    with_gate,
)
from tieout.operators.validation import RowRules
from tieout.plans.common import (
    BASIC_RULES,
    CASH_BOOK,
    CASH_KEY,
    CASH_STATEMENT,
    MANUAL_ENTRIES,
    load_tracked,
    resolve_output_dir,
)
from tieout.sources.exports import export_results
from tieout.sources.files import detect_format
from tieout.sources.schemas import FILE_SCHEMAS, LEDGER, STATEMENT, TABLE_SCHEMAS
from tieout.sources.staging import materialize
from tieout.sources.tables import read_table, get_table_path

FULL_COMPARISONS = (
    *STANDARD_COMPARISONS,
    Comparison("transaction_type", "account_name"),
    Comparison("channel", "source_document"),
)


def reconcile_files(
    spark: SparkSession,
    statement_path: str,
    ledger_path: str,
    output_dir: str,
    comparisons: Comparisons = FULL_COMPARISONS,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Load, validate and reconcile a statement and a ledger in any supported format, and return a single-row report.

    Writes ``matched_records`` as CSV, then ``lineage`` and ``report`` as JSON Lines. Each output is overwritten, so
    the job is safe to rerun after an interruption.
    """
    run = AuditedRun(spark)
    inputs = []
    rule_count_columns = []
    for dataset, path in ((STATEMENT, statement_path), (LEDGER, ledger_path)):
        file_format = detect_format(spark, path)
        schemas = TABLE_SCHEMAS if file_format == "parquet" else FILE_SCHEMAS
        inputs.append(
            run.load(path, file_format, schemas[dataset], dataset, required=[JOIN_KEY])
        )
    rule_results = run.validate_all(inputs, BASIC_RULES).collect()
    for side, dataset in (("bank", STATEMENT), ("ledger", LEDGER)):
        pass_flags = [row.passed for row in rule_results if row.dataset == dataset]
        rule_count_columns += [
            lit(pass_flags.count(True)).alias(f"{side}_passed_rules")
        ]
        rule_count_columns += [
            lit(pass_flags.count(False)).alias(f"{side}_failed_rules")
        ]

    recon = Books(*[tracked.rows for tracked in inputs]).reconcile(comparisons)
    classified_df, observation = recon.observed()
    matched_df = recon.result_sets(classified_df)[MATCHED]
    export_results(
        matched_df, f"{output_dir}/matched_records", "csv", single_file=single_file
    )
    summary_df = run.log_reconciliation(*inputs, observation.get)

    export_results(run.events().coalesce(1), f"{output_dir}/lineage", "json")
    report_df = summary_df.select(
        *rule_count_columns,
        "*",
        lit(sum(run.report()["events"].values())).alias("lineage_events"),
    )
    return export_results(report_df, f"{output_dir}/report", "json")


def reconciliation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and reconcile the statement and ledger tables, then export the matched records and audit trail."""
    paths = get_table_path(data_dir, STATEMENT), get_table_path(data_dir, LEDGER)
    return reconcile_files(spark, *paths, resolve_output_dir(spark, output_dir))


def cash_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_only: bool = False,
) -> DataFrame:
    """Load, validate and reconcile the cash statement and cash book, and return the run's audit trail.

    Events are appended to the ``audit`` table. Set ``load_only`` to skip validation and reconciliation.
    """
    run = AuditedRun(spark)
    statement, cash_book = load_tracked(run, data_dir, CASH_STATEMENT, CASH_BOOK)
    if not load_only:
        run.validate_all([statement, cash_book], BASIC_RULES)
        run.reconcile(statement, cash_book, CASH_KEY, ["amount", "entry_date"])
    return _save_and_read_audit_trail(
        run, resolve_output_dir(spark, output_dir)
    ).select(
        "seq",
        "event_id",
        "event_type",
        "parent_seqs",
        when(col("event_type") != RECONCILIATION, col("record_count")).alias(
            "record_count"
        ),
        payload_field("column_count", "int"),
        *[
            payload_field(f"validation_results.{name}", "int")
            for name in ("passed_rules", "failed_rules")
        ],
        *[
            payload_field(f"match_results.{name}", "bigint")
            for name in SUMMARY_COUNTS[2:]
        ],
    )


def clean_then_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a period close: deduplicate, quarantine invalid rows, reconcile valid rows and check the match rate.

    Writes ``quarantine/<dataset>`` with each row's rejection reasons, ``exceptions`` and the ``audit`` events.
    """
    run = AuditedRun(spark)
    output_root = resolve_output_dir(spark, output_dir)
    valid_inputs = []
    duplicate_counts = []
    rejected_counts = []
    for side, raw in zip(
        ("bank", "ledger"), load_tracked(run, data_dir, STATEMENT, LEDGER)
    ):
        deduped, valid = _deduplicate_and_quarantine(
            run, raw, f"{output_root}/quarantine/{raw.dataset}"
        )
        valid_inputs.append(valid)
        duplicate_counts.append(
            lit(run.count(raw) - run.count(deduped))
            .cast("long")
            .alias(f"{side}_repeats")
        )
        rejected_counts.append(
            lit(run.count(deduped) - run.count(valid))
            .cast("long")
            .alias(f"{side}_rejected")
        )

    recon = Books(*[tracked.rows for tracked in valid_inputs]).reconcile()
    classified_df, observation = recon.observed()
    export_results(recon.exceptions(classified_df), f"{output_root}/exceptions")
    summary_df = run.log_reconciliation(*valid_inputs, observation.get, keys=[JOIN_KEY])
    run.save(f"{output_root}/audit")
    return export_results(
        with_gate(summary_df).select(*duplicate_counts, *rejected_counts, "*"),
        f"{output_root}/report",
        "json",
    )


def audited_ledger_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the ledger for reconciliation and record every transformation with its parent and output row count.

    Writes the ``prepared_ledger`` table and appends the events to ``audit``.
    """
    run = AuditedRun(spark)
    output_root = resolve_output_dir(spark, output_dir)
    [ledger] = load_tracked(run, data_dir, LEDGER)
    entries_df = read_table(spark, data_dir, MANUAL_ENTRIES).drop("entry_no")
    combined = run.transform(
        ledger,
        "append_entries",
        append_entries(ledger.rows, entries_df),
        table=MANUAL_ENTRIES,
    )
    deduped = run.transform(
        combined,
        "drop_repeats",
        deduplicate_deliveries(combined.rows),
        ignoring="received_at",
    )
    exported_df = export_results(
        with_net_amount(deduped.rows), f"{output_root}/prepared_ledger"
    )
    prepared = run.transform(deduped, "derive_column", exported_df, column="net_amount")
    run.set_count(deduped, run.count(prepared))
    return _save_and_read_audit_trail(run, output_root).select(
        "seq",
        "event_id",
        "event_type",
        payload_field("transformation_type", "string"),
        get("parent_seqs", 0).alias("parent_seq"),
        "record_count",
    )


def _deduplicate_and_quarantine(
    run: AuditedRun, raw: Tracked, quarantine: str
) -> tuple[Tracked, Tracked]:
    """Return the deduplicated rows and their valid subset, writing invalid rows to the ``quarantine`` path."""
    deduped_df = materialize(deduplicate_deliveries(raw.rows))
    deduped = run.transform(raw, "drop_repeats", deduped_df, ignoring="received_at")
    run.validate(deduped, BASIC_RULES[deduped.dataset])
    rules = RowRules(deduped.rows, BASIC_RULES[deduped.dataset])
    valid_df, invalid_df = rules.split(deduped.rows)
    export_results(invalid_df.withColumn("reasons", rules.reasons()), quarantine)
    return deduped, run.transform(
        deduped, "filter_rows", valid_df, quarantine=quarantine
    )


def _save_and_read_audit_trail(run: AuditedRun, output_dir: str) -> DataFrame:
    """Save the run's audit events and return them with parsed payloads and parent sequence numbers."""
    events_df = parse_events(run.save(f"{output_dir}/audit"))
    parent_seqs = transform(
        "parent_ids",
        lambda parent_id: array_position(lit(run.event_ids), parent_id).cast("int"),
    )
    return events_df.withColumns(
        {"seq": col("seq").cast("int"), "parent_seqs": parent_seqs}
    )
