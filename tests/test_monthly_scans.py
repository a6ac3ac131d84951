"""Scan count tests for the monthly reconciliation state and its upserts. All data is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import udf

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, count_shuffled_rows
from tieout import Books, StoredTable
from tieout.frames import create_local_frame
from tieout.functions.dates import in_utc_month
from tieout.operators.incremental import ReconciliationState
from tieout.plans.common import read_books
from tieout.plans.reconciliation import summaries
from tieout.sources.schemas import LEDGER, STATEMENT

MONTHS = ("2025-01", "2025-02", "2025-03")
FEBRUARY = datetime(2025, 2, 1, tzinfo=timezone.utc)
JANUARY = FEBRUARY - timedelta(microseconds=1)
MARCH = FEBRUARY + timedelta(days=40)


@pytest.fixture
def odd_books(tmp_path_factory, small_data) -> str:
    """Write tables with duplicates, null and empty references, null amounts, and months present in only one source."""
    lines = (
        [("a", 5, JANUARY)] * 2
        + [(None, 1, JANUARY)] * 2
        + [("a", None, FEBRUARY), ("", 2, FEBRUARY)]
    )
    postings = [("b", None, FEBRUARY), ("a", 10, MARCH), (None, 3, MARCH)]
    tables = {
        name: [
            {
                "reference_number": key,
                amount_col: amount and Decimal(amount),
                "credit_amount": 0,
                "received_at": ts,
            }
            for key, amount, ts in rows
        ]
        for name, amount_col, rows in (
            (STATEMENT, "amount", lines),
            (LEDGER, "debit_amount", postings),
        )
    }
    return write_tables(tmp_path_factory.mktemp("books"), small_data, tables)


def with_scan_counter(df):
    """Return an instrumented DataFrame with the same rows and a function that reports its scan count."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_row() -> bool:
        rows_scanned.add(1)
        return True

    return (
        df.where(udf(count_row, "boolean", useArrow=False).asNondeterministic()()),
        lambda: rows_scanned.value / row_count,
    )


def test_new_months_are_scanned_twice_and_processed_months_skipped(
    spark, odd_books, tmp_path, monkeypatch, as_if_large
):
    books = read_books(spark, odd_books)
    statement, get_scan_count = with_scan_counter(books.statement)
    monkeypatch.setattr(
        summaries, "read_books", lambda *_: Books(statement, books.ledger)
    )
    expected = [
        ("a", 3, 1, 10, 10, "matched", "2025-01", "2025-03"),
        ("", 1, 0, 2, 0, "missing_in_source2", "2025-02", None),
        ("b", 0, 1, 0, 0, "missing_in_source1", "2025-02", None),
    ]
    for run_count in (1, 2):
        assert_same_rows(
            summaries.incremental_reconciliation(spark, odd_books, tmp_path), expected
        )
        assert get_scan_count() == run_count + 2 * len(MONTHS)


def test_reapplying_processed_months_individually_is_idempotent(
    spark, odd_books, tmp_path
):
    summaries.incremental_reconciliation(spark, odd_books, tmp_path)
    books = read_books(spark, odd_books)
    state = ReconciliationState(spark, str(tmp_path))
    for month in MONTHS:
        month_filter = in_utc_month("received_at", month)
        state.apply(
            month,
            Books(
                books.statement.where(month_filter), books.ledger.where(month_filter)
            ),
        )
    assert len(state.references.loads()) == len(MONTHS)
    unreferenced_df = state.unreferenced.read().select(
        "dataset", "amount", "debit_amount"
    )
    assert_same_rows(unreferenced_df, [(STATEMENT, 1, None)] * 2 + [(LEDGER, None, 3)])


def test_large_upsert_scans_changes_once_and_merges_with_latest_rows(
    spark, tmp_path, as_if_large
):
    table = StoredTable(spark, tmp_path / "load=elsewhere" / "table")
    for load, keys in enumerate([(None, "", "old"), (None, "", "new"), (None, "old")]):
        changes, get_scan_count = with_scan_counter(
            create_local_frame(
                spark, [(key, 10**load) for key in keys], "k string, n bigint"
            )
        )
        table.add_up(load, changes, ["k"])
        assert get_scan_count() == 1
    assert_same_rows(table.read_load(2), [(None, 111), ("old", 101)])
    assert_same_rows(
        table.current(["k"]), [(None, 111), ("old", 101), ("", 11), ("new", 10)]
    )


def test_small_upsert_shuffles_only_changed_keys(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, tmp_path)
    written_dfs = []
    table.add_up(0, spark.range(5_000).selectExpr("id AS k", "1L AS n"), ["k"])
    monkeypatch.setattr(table, "_write", lambda folder, df: written_dfs.append(df))
    table.add_up(1, create_local_frame(spark, [(7, 2)], "k bigint, n bigint"), ["k"])
    assert 0 < count_shuffled_rows(written_dfs[0]) <= 3
    assert_same_rows(written_dfs[0], [(7, 3)])
