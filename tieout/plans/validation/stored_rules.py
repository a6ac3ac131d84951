"""Validation jobs that use the user-defined rules stored in the rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.frames import materialise
from tieout.functions.dates import to_utc_date
from tieout.operators.audit import AuditedRun, utc_now
from tieout.operators.rules import Rule, load_stored_rules
from tieout.operators.validation import (
    RowRules,
    scorecard,
    validate,
    validate_all,
    rank_failed_rules,
)
from tieout.plans.common import (
    MANUAL_ENTRIES,
    RULES,
    load_tracked,
    resolve_output_dir,
    read_tables,
)
from tieout.sources.exports import export_results
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.tables import read_table

VALIDATED = (STATEMENT, LEDGER, MANUAL_ENTRIES)

# A stored rule's dataset is a table name, SHARED (applies to both statement and ledger) or DRAFT (still being tested).
SHARED, DRAFT = "both", "draft"


def validation_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each dataset's stored rules, export the summary and detailed reports, and return one row per rule.

    Every rule and every validation is logged to ``audit``.
    """
    run = AuditedRun(spark)
    report_dir = resolve_output_dir(spark, output_dir)
    rules = _load_rules(spark, data_dir, *VALIDATED)
    tables = load_tracked(run, data_dir, *VALIDATED)
    for dataset in VALIDATED:
        run.create_rules(rules[dataset], dataset)
    results = run.validate_all(tables, rules).drop("error_code")
    export_reports(results, {table.dataset: table.rows for table in tables}, report_dir)
    run.save(f"{report_dir}/audit")
    return results


def export_reports(
    results: DataFrame, tables: dict[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write timestamped summary (per dataset) and detailed (per rule) CSV reports, and return the summary."""
    now, results = utc_now(), materialise(results)

    def export_report(report_df: DataFrame, name: str) -> DataFrame:
        path = f"{output_dir}/validation_{name}_{now:%Y%m%d_%H%M%S}"
        return export_results(
            report_df.withColumn("timestamp", lit(now)), path, "csv", single_file=True
        )

    export_report(results, "detailed")
    return export_report(scorecard(results, tables), "summary")


def shared_rules_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the shared rules to the statement and ledger, and return per-rule results with each table's totals."""
    run = AuditedRun(spark)
    rules = _load_rules(spark, data_dir, SHARED)[SHARED]
    results = run.validate_all(
        load_tracked(run, data_dir, STATEMENT, LEDGER),
        {STATEMENT: rules, LEDGER: rules},
    )
    run.save(f"{resolve_output_dir(spark, output_dir)}/audit")
    return results.selectExpr(
        "dataset",
        "rule_id",
        "violations",
        "passed",
        "has_error",
        "total_rows",
        "int(count_if(passed) OVER (PARTITION BY dataset)) AS passed_rules",
        "int(count_if(NOT passed) OVER (PARTITION BY dataset)) AS failed_rules",
    )


def validation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rule scores per dataset and overall (``ALL``), with a colour band and the 95% quality gate."""
    tables = read_tables(spark, data_dir, *VALIDATED)
    return scorecard(
        validate_all(tables, _load_rules(spark, data_dir, *VALIDATED)),
        tables,
        overall="ALL",
    )


def top_failing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten failed rules with the most violations across all datasets."""
    results = validate_all(
        read_tables(spark, data_dir, *VALIDATED),
        _load_rules(spark, data_dir, *VALIDATED),
    )
    return rank_failed_rules(results).select(
        "place", "rule_id", "dataset", "rule_name", "violations"
    )


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active stored rules that can't be evaluated, with error details so their owners can fix them.

    A shared rule is listed once for each table on which it has an error.
    """
    rules = _load_rules(spark, data_dir, *VALIDATED, SHARED)
    for dataset in (STATEMENT, LEDGER):
        rules[dataset] += rules[SHARED]
    results = validate_all(read_tables(spark, data_dir, *VALIDATED), rules)
    return results.where("has_error").select(
        "rule_id", "dataset", "rule_name", "total_rows", "error_code", "error"
    )


def draft_rule_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the draft rules on the full statement, reporting invalid rules without affecting the others."""
    results = validate(
        read_table(spark, data_dir, STATEMENT),
        _load_rules(spark, data_dir, DRAFT)[DRAFT],
        STATEMENT,
    )
    return results.select("rule_id", "error_code", "violations", "passed")


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's first 1,000 violating statement rows by arrival time, with its total violation count."""
    statement_df, rules = load_statement_and_rules(spark, data_dir)
    return rules.examples(
        statement_df, ["received_at", "transaction_id", "reference_number", "amount"]
    )


def quarantine_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the statement into accepted rows and quarantined rows tagged with every rule they violated.

    Overwrites the ``accepted``, ``quarantine`` and ``rules_left_out`` tables, and returns the quarantined rows.
    """
    statement_df, rules = load_statement_and_rules(spark, data_dir)
    accepted_df, rejected_df = rules.split(statement_df)
    output_root = resolve_output_dir(spark, output_dir)
    export_results(rules.left_out(spark).coalesce(1), f"{output_root}/rules_left_out")
    export_results(accepted_df, f"{output_root}/accepted")
    return export_results(rejected_df, f"{output_root}/quarantine")


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement rule's violation rate per received date, compared with the preceding week."""
    statement_df, rules = load_statement_and_rules(spark, data_dir)
    return rules.daily_trend(
        statement_df, to_utc_date("received_at")
    ).withColumnRenamed("day", "received_date")


def load_statement_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RowRules]:
    """Load the statement and its stored row-level rules."""
    statement_df = read_table(spark, data_dir, STATEMENT)
    return statement_df, RowRules(
        statement_df, _load_rules(spark, data_dir, STATEMENT)[STATEMENT]
    )


def _load_rules(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, list[Rule]]:
    return load_stored_rules(read_table(spark, data_dir, RULES), *datasets)
