"""Test how many rows each result set export scans, and that the output is complete in every format."""

from __future__ import annotations

from tests.support import assert_matches_sql, assert_same_rows, records
from tieout.plans.catalog import equivalent_sql
from tieout.plans.common import read_books
from tieout.plans.exports import jobs
from tieout.sources.exports import EXPORT_FORMATS, export_results, read_export


def test_text_export_scans_only_its_own_result_set(
    spark, small_data, tmp_path, monkeypatch
):
    extra_rows_scanned = []

    def export_spy(df, path, file_format="parquet", **options):
        if file_format != "parquet":
            extra_rows_scanned.append(
                spark.read.parquet(*df.inputFiles()).count() - df.count()
            )
        return export_results(df, path, file_format, **options)

    monkeypatch.setattr(jobs, "export_results", export_spy)
    jobs.results_export(spark, small_data, tmp_path)
    assert extra_rows_scanned == [0] * 8


def test_exports_preserve_edge_case_rows_and_are_overwritten_by_empty_input(
    spark, awkward_data, empty_data, tmp_path
):
    sql = equivalent_sql(jobs.results_export)
    reconciliation = read_books(spark, awkward_data).reconcile()
    assert_matches_sql(
        jobs.results_export(spark, awkward_data, tmp_path), sql, awkward_data
    )
    for name, df in reconciliation.result_sets(reconciliation.classified()).items():
        expected = records(df)
        for file_format in EXPORT_FORMATS:
            assert_same_rows(
                read_export(
                    spark, tmp_path / name / file_format, file_format, df.schema
                ),
                expected,
            )
    assert_matches_sql(
        jobs.results_export(spark, empty_data, tmp_path), sql, empty_data
    )
