"""Test shuffle and write volumes for operators designed to avoid shuffling or rewriting a large table."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, plan_of, settings, count_shuffled_rows
from tieout.frames import create_local_frame
from tieout.operators.key_index import KeyIndex
from tieout.operators.preparation import read_corrected_ledger, merge_corrections
from tieout.operators.reconciliation import Reconciliation
from tieout.operators.sampling import exact_sample
from tieout.operators.sketches import find_missing_keys
from tieout.sources.stored import StoredTable

ROWS = 20_000
PARTITIONS = 4


@pytest.fixture
def ledger(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(0, ROWS, 1, PARTITIONS).selectExpr(
            "id AS gl_transaction_id", "id % 100 AS reference"
        )


def test_sampling_shuffles_full_rows_only_for_duplicates(ledger):
    sample_df = exact_sample(
        ledger.union(ledger.where("gl_transaction_id < 50")), 0.2, seed=1
    )
    assert sample_df.count() == (ROWS + 50) // 5
    assert 0 < count_shuffled_rows(sample_df) < ROWS / 20


def test_find_missing_keys_shuffles_only_partial_counts_without_a_join(ledger):
    missing_df = find_missing_keys(ledger, ledger.where("reference > 0"), "reference")
    plan = plan_of(missing_df)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert 0 < count_shuffled_rows(missing_df) <= 2 * PARTITIONS * 100
    assert_same_rows(missing_df, [(0, ROWS // 100)])


def test_index_lookup_shuffles_only_requested_keys(spark, ledger):
    lookup_keys_df = create_local_frame(
        spark, [(7,), (7,), (12,), (-1,)], "gl_transaction_id bigint"
    )
    matched_df = KeyIndex(ledger, "gl_transaction_id").rows_for(lookup_keys_df)
    assert 0 < count_shuffled_rows(matched_df) <= 10
    assert_same_rows(matched_df, [(7, 7), (12, 12)])


def test_extra_tolerances_on_skewed_key_add_no_shuffles_or_scans(spark, as_if_large):
    df = spark.range(200).selectExpr(
        "'N/A' AS reference", "CAST(id AS decimal(18,2)) AS amount"
    )
    reconciliation = Reconciliation(df, df, "reference")
    single_tolerance_df, multi_tolerance_df = (
        reconciliation.count_flagged(
            {
                f"over_{tol}": reconciliation.bind([f"amount:amount:{tol}"])
                for tol in tolerances
            }
        )
        for tolerances in ([1], range(1, 7))
    )
    for operator in ("Exchange", "FileScan"):
        assert (
            0
            < plan_of(multi_tolerance_df).count(operator)
            <= plan_of(single_tolerance_df).count(operator)
        )
    assert_same_rows(
        multi_tolerance_df,
        [(200 * 200, *[(200 - tol) * (199 - tol) for tol in range(1, 7)])],
    )


def test_merge_corrections_writes_only_new_entries(spark, ledger, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(0, ledger.selectExpr("*", "CAST(NULL AS bigint) AS entry_no"))
    base_files = set(table.read().inputFiles())
    corrections_df = create_local_frame(
        spark, [(7, -1, 1), (7, -2, 2)], table.read().schema
    )
    for _ in range(2):
        merge_corrections(table, corrections_df)
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and spark.read.parquet(*(current_files - base_files)).count() == 2
    )
    assert_same_rows(
        read_corrected_ledger(table).where("gl_transaction_id = 7").select("reference"),
        [(-2,)],
    )
