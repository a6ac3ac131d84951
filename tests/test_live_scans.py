"""Scan count tests for streaming reconciliation of batches with hot reference keys. All feeds are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, plan_of, settings
from tieout import StoredTable
from tieout.plans.catalog import equivalent_sql
from tieout.plans.live.jobs import stream_reconciliation
from tieout.sources.schemas import LEDGER, STATEMENT

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
CARD_LINES = [("CARD", f"t{i}", 0) for i in range(60)]


@pytest.fixture
def replay(spark, small_data, tmp_path, monkeypatch, as_if_large):
    """Yield a function that reconciles (reference, id, day) rows, verifies against SQL and returns the batches."""
    original_write, batches = StoredTable._write, []

    def write_spy(table, folder, df):
        original_write(table, folder, df)
        if table.path.endswith("results"):
            batches.append(df)

    def run(lines, postings):
        sources = (
            (STATEMENT, "transaction_id", lines),
            (LEDGER, "gl_transaction_id", postings),
        )
        tables = {
            name: [
                {
                    "reference_number": key,
                    id_col: id_,
                    "received_at": START + timedelta(day),
                }
                for key, id_, day in rows
            ]
            for name, id_col, rows in sources
        }
        data_dir = write_tables(tmp_path, small_data, tables)
        assert_matches_sql(
            stream_reconciliation(spark, data_dir),
            equivalent_sql(stream_reconciliation),
            data_dir,
        )
        return batches

    monkeypatch.setattr(StoredTable, "_write", write_spy)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run


def test_batch_without_unmatched_replicas_is_scanned_once_and_not_shuffled(replay):
    plans = list(
        map(
            plan_of,
            replay(
                [*CARD_LINES, ("alone", "t", 0), (None, "t", 0)], [("CARD", "g", 1)]
            ),
        )
    )
    assert len(plans) > 1
    assert all(plan.count("FileScan") == 1 and "Exchange" not in plan for plan in plans)


def test_hot_references_are_read_once_per_stream_start(replay, monkeypatch):
    read, paths = StoredTable._read, []
    monkeypatch.setattr(
        StoredTable,
        "_read",
        lambda table, folders: paths.append(table.path) or read(table, folders),
    )
    replay(CARD_LINES, [("CARD", "g", 1)])
    # The stream starts twice: once to process the rows and once to close the feeds.
    assert sum(path.endswith("hot_references") for path in paths) == 2


def test_unmatched_replicas_count_once_per_source_row_with_nulls_and_duplicates(replay):
    lines = [*CARD_LINES, ("CARD", None, 20), ("", "t", 0), *[(None, None, 0)] * 2]
    matched_in_one_bucket = [("CARD", "g", 21)] * 2
    unmatched = [("CARD", None, 40)] * 2 + [("CARD", "g", 40)]
    replay(lines, [*matched_in_one_bucket, *unmatched, ("", "g", 7), (None, "g", 0)])
