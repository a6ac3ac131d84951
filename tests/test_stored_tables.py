"""Tests for stored tables and for job failure recovery, idempotency and incremental loads."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error

from tests.support import assert_matches_sql, assert_same_rows
from tieout import Books, StoredTable
from tieout.frames import create_local_frame
from tieout.functions.dates import in_utc_month
from tieout.operators.incremental import ReconciliationState, audit_table, merge_events
from tieout.operators.preparation import merge_corrections
from tieout.plans.catalog import equivalent_sql
from tieout.plans.common import read_books
from tieout.plans.ledger.jobs import ledger_upsert
from tieout.plans.reconciliation.summaries import incremental_reconciliation
from tieout.sources import stored
from tieout.sources.staging import materialize, get_staging_root
from tieout.sources.tables import read_table


def with_injected_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where(
        raise_error(
            concat(lit("stopped at "), F.hash(*df.columns).cast("string"))
        ).isNull()
    )


def test_uncommitted_loads_are_ignored_and_appends_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "id bigint")
    assert table.read().isEmpty()
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    table.append(1, spark.range(10, 13))
    (tmp_path / "load=0000000001" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(0,), (1,)])
    table.append(1, spark.range(10, 11))
    assert_same_rows(table.read(), [(0,), (1,), (10,)])
    with pytest.raises(ValueError, match="name"):
        table.append("../elsewhere", spark.range(1))


def test_upserts_accumulate_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER_LOADS", 2)
    table = StoredTable(spark, tmp_path)
    for load_id in (1, 2, 3, 3, 4, 5):
        table.add_up(
            load_id,
            create_local_frame(
                spark, [(None, 1), (f"k{load_id % 3}", load_id)], "k string, n bigint"
            ),
            ["k"],
        )
    assert_same_rows(table.current(["k"]), [(None, 5), ("k0", 3), ("k1", 5), ("k2", 7)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "load=0000000005.whole"
    }
    with pytest.raises(ValueError, match="comes before"):
        table.upsert(0, table.read(), ["k"])


def test_merge_corrections_handles_reordering_duplicates_and_failure(
    spark, awkward_data, tmp_path
):
    table = StoredTable(spark, tmp_path / "ledger")
    entries_df = read_table(spark, awkward_data, "manual_entries")
    ledger_df = read_table(spark, awkward_data, "general_ledger").withColumn(
        "entry_no", lit(None).cast("long")
    )
    table.replace(0, ledger_df)
    with pytest.raises(PySparkException):
        merge_corrections(table, with_injected_failure(entries_df))
    assert_same_rows(table.read(), ledger_df)
    for predicate in ("entry_no >= 20", "entry_no % 2 = 0"):
        merge_corrections(table, entries_df.where(predicate))
    assert_matches_sql(
        ledger_upsert(spark, awkward_data, tmp_path),
        equivalent_sql(ledger_upsert),
        awkward_data,
    )


def test_incremental_reconciliation_resumes_after_failure_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    books = read_books(spark, awkward_data)
    state = ReconciliationState(spark, str(tmp_path))
    in_april, in_may = (
        in_utc_month("received_at", month) for month in ("2025-04", "2025-05")
    )
    state.apply(
        "2025-04", Books(books.statement.where(in_april), books.ledger.where(in_april))
    )
    with pytest.raises(PySparkException):
        state.apply(
            "2025-05",
            Books(
                books.statement.where(in_may),
                with_injected_failure(books.ledger.where(in_may)),
            ),
        )
    for _ in range(2):
        result_df = incremental_reconciliation(spark, awkward_data, tmp_path)
        assert_matches_sql(
            result_df, equivalent_sql(incremental_reconciliation), awkward_data
        )
    null_reference_count = sum(
        df.where("reference_number IS NULL").count()
        for df in (books.statement, books.ledger)
    )
    assert state.unreferenced.read().count() == null_reference_count


def test_incremental_reconciliation_resumes_partially_loaded_month(
    spark, small_data, tmp_path
):
    books = read_books(spark, small_data)
    date_filter = "received_at >= '2025-01-01' AND received_at < '2025-01-15'"
    first_half = Books(
        books.statement.where(date_filter), books.ledger.where(date_filter)
    )
    ReconciliationState(spark, str(tmp_path)).apply("2025-01", first_half)
    result_df = incremental_reconciliation(spark, small_data, tmp_path)
    assert_matches_sql(
        result_df, equivalent_sql(incremental_reconciliation), small_data
    )


def test_merge_events_deduplicates_overlapping_batches_without_rewriting_files(
    spark, awkward_data, tmp_path
):
    log_df = read_table(spark, awkward_data, "lineage_log")
    table = audit_table(spark, tmp_path)
    merge_events(table, log_df.where("seq <= 5"))
    original_files = {path: path.read_bytes() for path in tmp_path.glob("*/*.parquet")}
    merge_events(table, log_df.where("seq >= 3"))
    assert_same_rows(table.read(), log_df.distinct())
    assert all(path.read_bytes() == content for path, content in original_files.items())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(SimpleNamespace(sparkContext=context, conf={}))
