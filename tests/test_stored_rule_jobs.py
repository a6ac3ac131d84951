"""Tests for the jobs driven by the rule and mapping tables, checked against one DuckDB query per rule or mapping."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal, InvalidOperation
from functools import cache

import duckdb
import pytest

from tests.support import assert_same_rows, connect_duckdb, records, read_table_rows
from tieout.operators.incremental import audit_table
from tieout.plans.live.jobs import stream_validation
from tieout.plans.reconciliation.comparisons import recon_mapped_columns
from tieout.plans.validation import stored_rules as jobs

STATEMENT = "bank_statement"
LEDGER = "general_ledger"
EXAMPLE_ORDER = ["received_at", "transaction_id", "reference_number", "amount"]


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def evaluate_reference_rule(
    data_dir: str, table: str, rule: dict
) -> tuple[str | None, list[bool]]:
    """Evaluate a rule in DuckDB and return its error code, or a violation flag for each row of the table."""
    connection = connect_duckdb(data_dir)
    target_column = rule["target_column"]
    bounds = {"<": rule["min_value"], ">": rule["max_value"]}
    range_checks = [
        f"{target_column} {op} {bound}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    predicates = {
        "not_null": f"{target_column} IS NULL",
        "unique": f"row_number() OVER (PARTITION BY {target_column}) > 1",
        "range": " OR ".join(range_checks) or "false",
        "format": rule["regex_pattern"]
        and f"NOT regexp_matches({target_column}, '{rule['regex_pattern']}')",
        "custom": rule["sql_condition"]
        and rule["sql_condition"].replace("column_name", target_column),
    }
    if rule["rule_type"] not in predicates:
        return "unknown_type", []
    if target_column not in connection.sql(f"FROM {table}").columns:
        return "missing_column", []
    error_code = "bad_pattern" if rule["rule_type"] == "format" else "bad_condition"
    try:
        result = connection.sql(
            f"SELECT {predicates[rule['rule_type']]}, {target_column} IS NULL FROM {table}"
        )
        flags = [row[0] is (rule["rule_type"] != "custom") for row in result.fetchall()]
    except duckdb.Error:
        return error_code, []
    return (None, flags) if str(result.types[0]) == "BOOLEAN" else (error_code, [])


@cache
def results(data_dir: str, dataset: str, table: str | None = None) -> list[dict]:
    rule_results = []
    for rule in sorted(
        read_table_rows(data_dir, "validation_rules"), key=lambda rule: rule["rule_id"]
    ):
        if rule["dataset"] == dataset:
            error, flags = evaluate_reference_rule(data_dir, table or dataset, rule)
            name = rule["rule_name"] or f"{rule['rule_type']}_{rule['target_column']}"
            result = {
                "error_code": error,
                "has_error": bool(error),
                "flags": flags,
                "violations": sum(flags),
            }
            rule_results.append(
                rule
                | result
                | {"rule_name": name, "passed": not error and not any(flags)}
            )
    return rule_results


def all_rule_results(data_dir: str) -> list[dict]:
    return [rule for dataset in jobs.VALIDATED for rule in results(data_dir, dataset)]


def row_rule_results(data_dir: str) -> list[dict]:
    return [
        rule
        for rule in results(data_dir, STATEMENT)
        if not rule["has_error"] and rule["rule_type"] != "unique"
    ]


def tagged_lines(data_dir: str) -> list[tuple[dict, list[int]]]:
    rules = row_rule_results(data_dir)
    lines = enumerate(read_table_rows(data_dir, STATEMENT))
    return [
        (line, [rule["rule_id"] for rule in rules if rule["flags"][index]])
        for index, line in lines
    ]


def select_columns(rows, *columns):
    return [[row[column] for column in columns] for row in rows]


def test_validation_report_run(spark, data, tmp_path):
    columns = (
        "rule_id",
        "dataset",
        "rule_name",
        "rule_type",
        "target_column",
        "violations",
        "passed",
        "has_error",
    )
    report = records(jobs.validation_report_run(spark, data, tmp_path))
    expected = all_rule_results(data)
    assert_same_rows(
        select_columns(report, *columns), select_columns(expected, *columns)
    )
    for rule in report:
        assert (rule["error"] is not None) == rule["has_error"]
        assert (
            rule["violation_percentage"]
            == 100 * rule["violations"] / rule["total_rows"]
        )

    for name, expected_count in (("summary", 3), ("detailed", len(expected))):
        [csv_path] = tmp_path.glob(f"validation_{name}_2*/*.csv")
        assert (
            len(list(csv.DictReader(csv_path.read_text().splitlines())))
            == expected_count
        )
    event_counts = Counter(
        event["event_type"]
        for event in records(audit_table(spark, f"{tmp_path}/audit").read())
    )
    assert event_counts == {
        "SOURCE": 3,
        "RULE_CREATION": len(expected),
        "VALIDATION": 3,
    }


def test_shared_rules_validation(spark, data, tmp_path):
    expected = []
    for table in (STATEMENT, LEDGER):
        rules = results(data, "both", table)
        passed_count = sum(rule["passed"] for rule in rules)
        totals = [
            len(read_table_rows(data, table)),
            passed_count,
            len(rules) - passed_count,
        ]
        expected += [
            [table, *row, *totals]
            for row in select_columns(
                rules, "rule_id", "violations", "passed", "has_error"
            )
        ]
    assert_same_rows(jobs.shared_rules_validation(spark, data, tmp_path), expected)

    events = {
        event["event_id"]: event
        for event in records(audit_table(spark, f"{tmp_path}/audit").read())
    }
    parents = [
        (event["dataset"], events[parent_id])
        for event in events.values()
        for parent_id in event["parent_ids"]
    ]
    assert sorted(
        (dataset, parent["dataset"], parent["event_type"])
        for dataset, parent in parents
    ) == [
        (STATEMENT, STATEMENT, "SOURCE"),
        (LEDGER, LEDGER, "SOURCE"),
    ]


def test_validation_scorecard(spark, data):
    groups = {dataset: [dataset] for dataset in jobs.VALIDATED} | {
        "ALL": jobs.VALIDATED
    }
    expected = []
    for name, datasets in groups.items():
        rules = [rule for dataset in datasets for rule in results(data, dataset)]
        row_count = sum(len(read_table_rows(data, dataset)) for dataset in datasets)
        passed_count = sum(rule["passed"] for rule in rules)
        violations = sum(rule["violations"] for rule in rules)
        expected.append(
            (
                name,
                row_count,
                len(rules),
                passed_count,
                len(rules) - passed_count,
                violations,
                100 * passed_count / len(rules),
            )
        )
    assert_same_rows(
        jobs.validation_scorecard(spark, data).drop("band", "gate_passed"), expected
    )


def test_top_failing_rules(spark, data):
    failed_rules = [rule for rule in all_rule_results(data) if not rule["passed"]]
    failed_rules.sort(key=lambda rule: (-rule["violations"], rule["rule_id"]))
    rows = select_columns(
        failed_rules[:10], "rule_id", "dataset", "rule_name", "violations"
    )
    assert_same_rows(
        jobs.top_failing_rules(spark, data),
        [[rank, *row] for rank, row in enumerate(rows, 1)],
    )


def test_validation_errors(spark, medium_data):
    shared_rules = [
        rule
        for table in (STATEMENT, LEDGER)
        for rule in results(medium_data, "both", table)
    ]
    invalid_rules = [
        rule
        for rule in [*all_rule_results(medium_data), *shared_rules]
        if rule["has_error"]
    ]
    assert any(rule["has_error"] for rule in shared_rules)
    result_df = jobs.validation_errors(spark, medium_data).select(
        "rule_id", "error_code"
    )
    assert_same_rows(result_df, select_columns(invalid_rules, "rule_id", "error_code"))


def test_draft_rule_test(spark, data):
    expected = select_columns(
        results(data, "draft", STATEMENT),
        "rule_id",
        "error_code",
        "violations",
        "passed",
    )
    assert_same_rows(jobs.draft_rule_test(spark, data), expected)


def test_violation_rows(spark, data):
    lines = select_columns(read_table_rows(data, STATEMENT), *EXAMPLE_ORDER)
    expected = []
    for rule in row_rule_results(data):
        violations = [line for line, flag in zip(lines, rule["flags"]) if flag]
        violations.sort(key=lambda line: [(value is None, value) for value in line])
        expected += [
            [rule["rule_id"], n, *line, len(violations)]
            for n, line in enumerate(violations[:1000], 1)
        ]
    assert_same_rows(jobs.violation_rows(spark, data), expected)


def test_quarantine_split_is_idempotent(spark, data, tmp_path):
    jobs.quarantine_split(spark, data, tmp_path)
    quarantine_df = jobs.quarantine_split(spark, data, tmp_path)
    tagged = tagged_lines(data)
    assert_same_rows(
        quarantine_df,
        [
            [*line.values(), failed_rules]
            for line, failed_rules in tagged
            if failed_rules
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/accepted"),
        [line for line, failed_rules in tagged if not failed_rules],
    )
    skipped_rules = [
        rule for rule in results(data, STATEMENT) if rule not in row_rule_results(data)
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rules_left_out").select("rule_id"),
        select_columns(skipped_rules, "rule_id"),
    )


def test_daily_quality_trend(spark, data):
    by_day = defaultdict(list)
    for line, failed_rules in tagged_lines(data):
        by_day[line["received_at"].date()].append(failed_rules)
    expected = []
    for day, lines in by_day.items():
        prior_week = [
            failed_rules
            for lag in range(1, 8)
            for failed_rules in by_day.get(day - timedelta(days=lag), [])
        ]
        for [rule_id] in select_columns(row_rule_results(data), "rule_id"):
            day_violations, week_violations = (
                sum(rule_id in failed_rules for failed_rules in period)
                for period in (lines, prior_week)
            )
            baseline = 100 * week_violations / len(prior_week) if prior_week else None
            expected.append(
                (
                    rule_id,
                    day,
                    len(lines),
                    day_violations,
                    100 * day_violations / len(lines),
                    baseline,
                )
            )
    assert_same_rows(jobs.daily_quality_trend(spark, data), expected)


def test_stream_validation(spark, data):
    by_day = defaultdict(list)
    for line, failed_rules in tagged_lines(data):
        day = line["transaction_date"]
        is_late = day is not None and (line["received_at"].date() - day).days > 3
        by_day[day].append((1, bool(failed_rules), len(failed_rules), is_late))
    assert_same_rows(
        stream_validation(spark, data),
        [(day, *map(sum, zip(*rows))) for day, rows in by_day.items()],
    )


def number(value) -> Decimal | None:
    try:
        return Decimal(value)
    except (InvalidOperation, TypeError):
        return None


def flagged_pairs(pairs: list[tuple[dict, dict]], comparison: str) -> set[int] | None:
    left_col, right_col, *options = [*comparison.split(":"), comparison][
        : max(2, comparison.count(":") + 1)
    ]
    left_col, right_col = left_col.removeprefix("bank_"), right_col.removeprefix("gl_")
    if left_col not in pairs[0][0] or right_col not in pairs[0][1]:
        return None
    tolerance = (number(options[-1]) if options else None) or 0

    def is_mismatch(a, b) -> bool:
        if not isinstance(a, Decimal) and not isinstance(b, Decimal):
            return None not in (a, b) and a != b
        a, b = number(a), number(b)
        if None in (a, b):
            return False
        if {"abs", "absolute"} & set(options):
            return abs(abs(a) - abs(b)) > tolerance
        return (
            abs(a + b if {"opposite", "reverse", "inv"} & set(options) else a - b)
            > tolerance
        )

    return {
        index
        for index, (line, posting) in enumerate(pairs)
        if is_mismatch(line[left_col], posting[right_col])
    }


@pytest.mark.parametrize(
    ("folder", "size"), [("medium_data", "spark"), ("awkward_data", "as_if_large")]
)
def test_recon_mapped_columns(spark, request, tmp_path, caplog, folder, size):
    data_dir = request.getfixturevalue(folder)
    request.getfixturevalue(size)
    ledger_sql = "(SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger)"
    joined = connect_duckdb(data_dir).sql(
        f"SELECT b, g FROM bank_statement b JOIN {ledger_sql} g USING (reference_number)"
    )
    pairs = [(row["b"], row["g"]) for row in joined.to_arrow_table().to_pylist()]
    mappings = [
        (row, flagged_pairs(pairs, row["comparison"]))
        for row in read_table_rows(data_dir, "column_mappings")
    ]
    mismatches_by_set = defaultdict(set)
    for row, mismatches in mappings:
        mismatches_by_set[row["mapping_set"]] |= mismatches or set()
    expected = [
        (
            row["mapping_id"],
            set_name,
            mismatches is None,
            len(mismatches or ()),
            len(set_mismatches),
            len(pairs),
        )
        for set_name, set_mismatches in mismatches_by_set.items()
        for row, mismatches in mappings
        if row["mapping_set"] == set_name
    ]
    assert_same_rows(recon_mapped_columns(spark, data_dir, tmp_path), expected)

    assert "Skipping comparison" in caplog.text and "Unknown mode" in caplog.text
    events_df = (
        audit_table(spark, f"{tmp_path}/audit")
        .read()
        .where("event_type = 'RECONCILIATION'")
    )
    payloads = [json.loads(event["payload"]) for event in records(events_df)]
    logged_counts = {
        payload["mapping_set"]: payload["match_results"]["discrepancies"]
        for payload in payloads
    }
    assert logged_counts == {
        set_name: len(mismatches) for set_name, mismatches in mismatches_by_set.items()
    }
