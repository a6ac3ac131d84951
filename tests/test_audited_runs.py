"""Test audited runs, their lineage events and the CLI."""

from __future__ import annotations

import json
import re
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    records,
    read_table_rows,
)
from tests.workbooks import workbook
from tieout import AuditedRun, Rule, export_results, load_data
from tieout.cli import main
from tieout.operators.incremental import audit_table
from tieout.operators.lineage import (
    check_log_integrity,
    get_latest_event,
    summarize_event_types,
)
from tieout.plans.lineage.recording import lineage_validation
from tieout.plans.runs import jobs
from tieout.plans.validation.built_in_rules import validation_summary
from tieout.sources.schemas import LEDGER_FILE_SCHEMA
from tieout.sources.tables import read_table


def test_end_to_end_run_writes_events_to_audit_table(spark, tmp_path):
    (tmp_path / "bank.csv").write_text(
        "reference,date,amount,text\nR1,2025-01-01,10.5,a\nR2,2025-01-02,-3,b\nR3,,,c\n"
    )
    book = [
        ["date", "amount", "reference"],
        [date(2025, 1, 1), 10.5, "R1"],
        [date(2025, 1, 2), 3, "R2"],
    ]
    (tmp_path / "book.xlsx").write_bytes(workbook(book))

    run = AuditedRun(
        spark, "close-2025-01", clock=lambda: datetime(2025, 2, 1, tzinfo=timezone.utc)
    )
    bank = run.load(tmp_path / "bank.csv")
    book = run.load(tmp_path / "book.xlsx")
    run.validate(
        bank,
        [
            {"type": "not_null", "column": "amount"},
            Rule("range", "amount", max_value=float("inf")),
        ],
    )
    filtered_bank = run.transform(
        bank, "filter_rows", bank.rows.where("amount IS NOT NULL"), keep="priced"
    )
    reconciliation, summary_df = run.reconcile(
        filtered_bank, book, "reference", ["amount", "date"]
    )
    assert_same_rows(summary_df, [(2, 2, 2, 0, 0, 1, 1.0)])
    assert_same_rows(
        reconciliation.discrepancies().select("reference", "failed_comparisons"),
        [("R2", ["amount"])],
    )

    run.save(tmp_path / "audit")
    events_df = run.save(tmp_path / "audit")
    event_ids = run.event_ids
    audit_df = audit_table(spark, tmp_path / "audit").read()
    assert_same_rows(
        audit_df.select("seq", "event_type", "dataset", "parent_ids", "record_count"),
        [
            (1, "SOURCE", "bank", [], 3),
            (2, "SOURCE", "book", [], 2),
            (3, "VALIDATION", "bank", [event_ids[0]], 3),
            (4, "TRANSFORMATION", "bank", [event_ids[0]], 2),
            (5, "RECONCILIATION", "bank", [event_ids[3], event_ids[1]], 2),
        ],
    )
    assert check_log_integrity(events_df).isEmpty()
    assert get_latest_event(events_df).first().seq == 1
    assert (
        summarize_event_types(events_df).where("event_type IS NULL").first().events == 5
    )


def test_cash_audit_run(spark, awkward_data, tmp_path):
    def count_rows(from_clause: str) -> int:
        return (
            connect_duckdb(awkward_data)
            .sql(f"SELECT count(*) FROM {from_clause}")
            .fetchall()[0][0]
        )

    def count_failed_rules(table: str, *predicates: str) -> int:
        return sum(
            count_rows(f"{table} WHERE {predicate}") > 0 for predicate in predicates
        )

    statement_count = count_rows("cash_statement")
    book_count = count_rows("cash_book")
    statement_violations = (
        "transaction_id IS NULL",
        "amount IS NULL",
        "entry_date IS NULL",
        "abs(amount) > 50000",
    )
    book_violations = ("reference IS NULL", "amount IS NULL", "account IS NULL")
    failures = count_failed_rules(
        "cash_statement", *statement_violations
    ), count_failed_rules("cash_book", *book_violations)
    join_clause = "cash_statement s JOIN cash_book b USING (reference)"
    reconciliation_counts = (
        count_rows(join_clause),
        count_rows("cash_book ANTI JOIN cash_statement USING (reference)"),
        count_rows("cash_statement ANTI JOIN cash_book USING (reference)"),
        count_rows(
            f"{join_clause} WHERE s.amount <> b.amount OR s.entry_date <> b.entry_date"
        ),
    )
    nulls = (None,) * 4
    assert_same_rows(
        jobs.cash_audit_run(spark, awkward_data, tmp_path).drop("event_id"),
        [
            (1, "SOURCE", [], statement_count, 5, None, None, *nulls),
            (2, "SOURCE", [], book_count, 5, None, None, *nulls),
            (
                3,
                "VALIDATION",
                [1],
                statement_count,
                None,
                4 - failures[0],
                failures[0],
                *nulls,
            ),
            (
                4,
                "VALIDATION",
                [2],
                book_count,
                None,
                3 - failures[1],
                failures[1],
                *nulls,
            ),
            (5, "RECONCILIATION", [1, 2], *nulls, *reconciliation_counts),
        ],
    )
    assert main(["cash-audit", awkward_data, str(tmp_path), "--load-only"]) == 0
    audit_df = audit_table(spark, tmp_path / "audit").read()
    assert audit_df.count() == 7 and check_log_integrity(audit_df).isEmpty()
    assert audit_df.dtypes == read_table(spark, awkward_data, "lineage_log").dtypes


def test_audited_ledger_preparation(spark, awkward_data, tmp_path):
    ledger_count, entry_count = (
        len(read_table_rows(awkward_data, name))
        for name in ("general_ledger", "manual_entries")
    )
    expected_sql = """
        SELECT * EXCLUDE (received_at, entry_no), min(received_at) AS received_at,
            debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount
        FROM (FROM general_ledger UNION ALL BY NAME FROM manual_entries) GROUP BY ALL"""
    deduplicated_count = len(connect_duckdb(awkward_data).sql(expected_sql))
    assert_same_rows(
        jobs.audited_ledger_preparation(spark, awkward_data, tmp_path).drop("event_id"),
        [
            (1, "SOURCE", None, None, ledger_count),
            (2, "TRANSFORMATION", "append_entries", 1, ledger_count + entry_count),
            (3, "TRANSFORMATION", "drop_repeats", 2, deduplicated_count),
            (4, "TRANSFORMATION", "derive_column", 3, deduplicated_count),
        ],
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/prepared_ledger"), expected_sql, awkward_data
    )


def test_validation_events_match_validation_summary(spark, small_data):
    summary_df = validation_summary(spark, small_data).where("dataset NOT LIKE 'cash%'")
    expected_df = summary_df.select(
        "dataset", "total_rows", "rules_passed", "rules_failed"
    )
    assert_same_rows(lineage_validation(spark, small_data), expected_df)


def test_cli_reconciles_csv_directory_with_workbook_and_supports_reruns(
    spark, small_data, tmp_path
):
    export_results(
        read_table(spark, small_data, "bank_statement").repartition(2),
        tmp_path / "statement",
        "csv",
    )
    postings = [
        [row[name] for name in LEDGER_FILE_SCHEMA.names]
        for row in read_table_rows(small_data, "general_ledger")
    ]
    (tmp_path / "ledger.xlsx").write_bytes(
        workbook([LEDGER_FILE_SCHEMA.names, *postings])
    )
    paths = [f"{tmp_path}/{name}" for name in ("statement", "ledger.xlsx", "out")]
    for _ in range(2):
        assert main(["reconcile", *paths, "--single-file"]) == 0

    def read_json_lines(name: str) -> list[dict]:
        part_files = tmp_path.glob(f"out/{name}/*.json")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    [report] = read_json_lines("report")
    assert [report] == records(jobs.reconciliation_run(spark, small_data))
    event_types = [event["event_type"] for event in read_json_lines("lineage")]
    assert event_types == [
        "SOURCE",
        "SOURCE",
        "VALIDATION",
        "VALIDATION",
        "RECONCILIATION",
    ]
    [matched_file] = tmp_path.glob("out/matched_records/*.csv")
    assert (
        spark.read.csv(
            str(matched_file), header=True, multiLine=True, escape='"'
        ).count()
        == report["matched_records"]
    )


@pytest.mark.parametrize(
    "arguments",
    [["reconcile", "no.csv", "such.csv", "out"], ["run", "no_such_job", "data"]],
)
def test_cli_returns_nonzero_exit_code_on_failure(spark, arguments):
    assert main(arguments) == 1


def test_cli_accepts_settings_file_and_fails_on_missing_join_key(spark, tmp_path):
    rules = {"source1": [{"type": "not_null", "column": "amount"}]}
    (tmp_path / "run.json").write_text(
        json.dumps({"keys": ["reference"], "comparisons": ["amount"], "rules": rules})
    )
    (tmp_path / "cash.csv").write_text("reference,amount\nA,1\nB,2\n")
    (tmp_path / "book.csv").write_text("reference,amount\nA,1\nC,3\n")
    paths = [f"{tmp_path}/{name}" for name in ("cash.csv", "book.csv", "out")]
    assert main(["reconcile", *paths, "--settings", f"{tmp_path}/run.json"]) == 0
    assert main(["reconcile", *paths, "--key", "invoice"]) == 1


def test_cli_runs_jobs_by_name(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0 and "recon_summary" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "quarantine_split",
                small_data,
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "accepted",
        "quarantine",
        "rules_left_out",
        "result",
    }


def test_readme_example_runs(spark, tmp_path):
    (tmp_path / "statement.csv").write_text(
        "reference_number,amount,currency\nR1,-10.5,USD\n"
    )
    ledger = [
        ["reference_number", "debit_amount", "credit_amount", "currency"],
        ["R1", 10.5, 0, "EUR"],
    ]
    (tmp_path / "ledger.xlsx").write_bytes(workbook(ledger))
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(re.sub(r'"(statement\.|ledger\.|out/)', rf'"{tmp_path}/\1', example), {})
    assert (
        load_data(spark, tmp_path / "out" / "discrepancies").first().failed_comparisons
        == '["currency"]'
    )
