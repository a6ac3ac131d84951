"""Validation jobs that use built-in rules, for initial checks on data that has no stored rules yet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StringType

from tieout.operators.rules import Rule, expand_templates
from tieout.operators.validation import scorecard, validate, validate_all
from tieout.plans.common import BASIC_RULES, resolve_output_dir, read_tables
from tieout.plans.validation.stored_rules import export_reports
from tieout.sources.schemas import LEDGER, STATEMENT, STATEMENT_FILE_SCHEMA
from tieout.sources.tables import read_table

# Condition templates that apply to every column of a given data type.
TEMPLATES = {
    StringType: {
        "not_empty": "column_name <> ''",
        "no_outer_space": "column_name NOT LIKE ' %' AND column_name NOT LIKE '% '",
    },
    DecimalType: {"small_positive": "column_name > 0 AND column_name < 1000"},
}

# Expected formats of the statement's identifier and code columns.
CODE_PATTERNS = {
    "transaction_id": r"\ATXN[0-9]{9}\z",
    "reference_number": r"\AREF[0-9]{5}[A-Z]{2}[0-9]{5}\z",
    "currency": r"\A[A-Z]{3}\z",
}


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every statement column for nulls."""
    return _validate_statement(
        spark,
        data_dir,
        (Rule("not_null", name) for name in STATEMENT_FILE_SCHEMA.names),
    )


def rule_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that statement transaction IDs and reference numbers are unique."""
    return _validate_statement(
        spark,
        data_dir,
        (Rule("unique", name) for name in ("transaction_id", "reference_number")),
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that statement amounts are within range and that the account isn't overdrawn."""
    rules = [
        Rule("range", "amount", min_value=-10_000, max_value=50_000),
        Rule("range", "balance", min_value=0),
    ]
    return _validate_statement(spark, data_dir, rules)


def rule_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the format of the statement's transaction IDs, reference numbers and currency codes."""
    rules = [
        Rule("format", name, pattern=pattern) for name, pattern in CODE_PATTERNS.items()
    ]
    return _validate_statement(spark, data_dir, rules)


def rule_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each statement amount's sign matches its transaction type, using cross-column conditions."""
    rules = [
        Rule(
            "custom",
            name="debit_is_negative",
            condition="transaction_type <> 'DEBIT' OR amount <= 0",
        ),
        Rule(
            "custom",
            name="credit_is_positive",
            condition="transaction_type <> 'CREDIT' OR amount >= 0",
        ),
    ]
    return _validate_statement(spark, data_dir, rules)


def rule_custom_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the statement's code columns are uppercase, using a single condition template."""
    code_columns = ("transaction_type", "channel", "currency")
    rules = [
        Rule("custom", name, condition="column_name = upper(column_name)")
        for name in code_columns
    ]
    return _validate_statement(spark, data_dir, rules)


def rule_template_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each condition template to every statement and ledger column of the matching data type."""
    tables = read_tables(spark, data_dir, STATEMENT, LEDGER)
    results = validate_all(
        tables, {name: expand_templates(df, TEMPLATES) for name, df in tables.items()}
    )
    return results.selectExpr(
        "dataset", "target_column", "rule_name AS template_name", "violations", "passed"
    )


def validation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each basic rule for the statement, ledger, cash statement and cash book."""
    results = validate_all(read_tables(spark, data_dir, *BASIC_RULES), BASIC_RULES)
    return results.select(
        "dataset",
        "rule_name",
        "total_rows",
        "violations",
        "passed",
        "violation_percentage",
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of basic rules passed and the validation score for each dataset."""
    return _basic_scores(spark, data_dir).drop("band", "gate_passed")


def validation_multi_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed basic rules per dataset, with an ``ALL`` row for the totals."""
    return _basic_scores(spark, data_dir, overall="ALL").select(
        "dataset", "rules_passed", "rules_failed"
    )


def validation_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's validation score and colour band for the basic rules."""
    return _basic_scores(spark, data_dir).select("dataset", "validation_score", "band")


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dataset's basic rule score passes the quality gate for reconciliation."""
    return _basic_scores(spark, data_dir).select(
        "dataset", "validation_score", "gate_passed"
    )


def export_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the basic rule results as timestamped CSV reports and return the summary read back from the export."""
    tables = read_tables(spark, data_dir, *BASIC_RULES)
    return export_reports(
        validate_all(tables, BASIC_RULES), tables, resolve_output_dir(spark, output_dir)
    ).drop("timestamp")


def _validate_statement(
    spark: SparkSession, data_dir: str, rules: Iterable[Rule]
) -> DataFrame:
    return validate(read_table(spark, data_dir, STATEMENT), rules).select(
        "rule_name", "violations", "passed"
    )


def _basic_scores(
    spark: SparkSession, data_dir: str, overall: str | None = None
) -> DataFrame:
    tables = read_tables(spark, data_dir, *BASIC_RULES)
    return scorecard(validate_all(tables, BASIC_RULES), tables, overall)
