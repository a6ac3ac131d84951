"""Tests that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, assert_same_rows, settings
from tieout import Books, StoredTable
from tieout.frames import create_local_frame
from tieout.plans.catalog import equivalent_sql
from tieout.plans.common import read_books
from tieout.plans.live import jobs
from tieout.sources.schemas import FILE_SCHEMAS
from tieout.streaming.reconciliation import StreamingReconciliation


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a function that injects a failure after the next write to a table with the given path suffix.

    The failure occurs after the output is written but before the micro-batch is committed.
    """
    original_write = StoredTable._write
    failure_suffixes = []

    def write_then_fail(table, directory, df):
        original_write(table, directory, df)
        if failure_suffixes and table.path.endswith(failure_suffixes[-1]):
            raise RuntimeError(f"stopped after writing {failure_suffixes.pop()}")

    monkeypatch.setattr(StoredTable, "_write", write_then_fail)
    return failure_suffixes.append


@pytest.mark.parametrize(
    ("job", "source", "table", "outputs"),
    [
        (
            jobs.stream_validation,
            "awkward_data",
            "bank_statement",
            ["accepted", "quarantine"],
        ),
        (jobs.stream_drop_redeliveries, "awkward_data", "bank_statement", []),
        (jobs.stream_ledger_lookup, "awkward_data", "bank_statement", []),
        (jobs.stream_match_rate_alerts, "awkward_data", "bank_statement", []),
        (jobs.stream_run_monitor, "awkward_data", "lineage_log", []),
        (
            jobs.stream_upload_intake,
            "medium_data",
            "uploads",
            [*FILE_SCHEMAS, "rejected", "audit"],
        ),
    ],
)
def test_three_batches_with_restart_match_single_batch(
    spark, request, tmp_path, stop_after_next_write, job, source, table, outputs
):
    source_dir = Path(request.getfixturevalue(source))
    batched_dir = tmp_path / "data"
    (batched_dir / f"{table}.parquet").mkdir(parents=True)
    for table_path in source_dir.glob("*.parquet"):
        if table_path.stem != table:
            (batched_dir / table_path.name).symlink_to(table_path)
    rows = pq.read_table(source_dir / f"{table}.parquet")
    for batch in range(3):
        pq.write_table(
            rows.take(list(range(batch, len(rows), 3))),
            batched_dir / f"{table}.parquet" / f"{batch}.parquet",
        )
        if batch == 1:
            stop_after_next_write("")
            with pytest.raises(StreamingQueryException, match="stopped after writing"):
                job(spark, batched_dir, tmp_path / "cut")
        result_df = job(spark, batched_dir, tmp_path / "cut")

    assert_same_rows(result_df, job(spark, source_dir, tmp_path / "whole"))
    for output in outputs:
        actual_count, expected_count = (
            StoredTable(spark, tmp_path / run / output).read().count()
            for run in ("cut", "whole")
        )
        assert actual_count == expected_count


def test_failed_replay_with_hot_keys_resumes_after_config_change(
    spark, awkward_data, tmp_path, stop_after_next_write
):
    with settings(
        spark, {"spark.tieout.hotKeyRows": "35", "spark.sql.shuffle.partitions": "2"}
    ):
        stop_after_next_write("results")
        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            jobs.stream_reconciliation(spark, awkward_data, tmp_path)
    with settings(
        spark, {"spark.tieout.hotKeyRows": "20", "spark.sql.shuffle.partitions": "3"}
    ):
        result_df = jobs.stream_reconciliation(spark, awkward_data, tmp_path)
    assert len(StoredTable(spark, tmp_path / "replayed").loads()) >= 3
    assert (
        StoredTable(spark, tmp_path / "hot_references")
        .read()
        .where("_slices > 1")
        .count()
        >= 3
    )
    assert_matches_sql(
        result_df, equivalent_sql(jobs.stream_reconciliation), awkward_data
    )

    books = read_books(spark, awkward_data)
    job = StreamingReconciliation(spark, str(tmp_path))
    future_df = books.statement.withColumn(
        "received_at", books.statement.received_at + timedelta(days=1000)
    )
    for extra_df, expected_error in (
        (books.statement, "already replayed"),
        (future_df, "feeds are closed"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            job.replay(Books(books.statement.union(extra_df), books.ledger))


def test_emits_matches_immediately_and_unmatched_rows_after_one_week(spark, tmp_path):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    feeds = [
        StoredTable(
            spark,
            tmp_path / name,
            f"reference_number string, {name} string, received_at timestamp",
        )
        for name in ("transaction_id", "gl_transaction_id")
    ]
    job = StreamingReconciliation(spark, str(tmp_path / "job"))

    def process_available():
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            job.start(Books(*[feed.stream() for feed in feeds])).awaitTermination()
        return job.results.read().select("status", "reference_number")

    lines = [
        ("paired", "t1", start),
        ("alone", "t2", start),
        ("waiting", "t3", start + timedelta(days=3)),
    ]
    feeds[0].append(0, create_local_frame(spark, lines, feeds[0].schema))
    feeds[1].append(
        0,
        create_local_frame(
            spark, [("paired", "g1", start + timedelta(days=2))], feeds[1].schema
        ),
    )
    assert_same_rows(process_available(), [("matched", "paired")])
    job.heartbeat(start + timedelta(days=8))
    assert_same_rows(
        process_available(), [("matched", "paired"), ("missing_in_source2", "alone")]
    )
