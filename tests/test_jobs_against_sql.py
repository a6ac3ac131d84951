"""Tests that every job with a SQL equivalent returns exactly the same rows as that query."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql
from tieout.plans.catalog import all_jobs, equivalent_sql

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}

# Jobs that use a different plan for hot keys or are sensitive to tie-breaking and null handling.
EDGE_CASE_JOBS = """
    amount_date_candidates amount_outliers clean_then_reconcile comparison_modes control_totals duplicate_keys
    duplicate_payments export_matched_csv join_key_candidates learned_range_rules ledger_upsert lineage_events
    lineage_export lineage_failure_impact lineage_integrity lineage_match_rate_trend lineage_rule_history
    lineage_source_drift lineage_summary lineage_upstream_sources linked_reference_cases mistyped_references
    multi_pass_matching open_item_aging posting_lag preview_rows profile_sample_values recon_after_corrections
    recon_by_account recon_classify recon_common_columns recon_composite_key recon_daily_summary recon_discrepancies
    recon_float_amounts recon_normalized_keys recon_null_safe recon_one_to_one recon_summary stream_ledger_lookup
    stream_match_rate_alerts stream_run_monitor statement_id_gaps discrepancy_causes
""".split()

# Jobs that must return rows, or at least complete, on empty input.
EMPTY_INPUT_JOBS = """
    audit_log_merge comparison_modes incremental_reconciliation join_key_candidates lineage_export lineage_summary
    lineage_upstream_sources recon_null_safe recon_status_distribution recon_summary reconciliation_run
    schema_analysis stream_reconciliation validation_summary
""".split()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_small_dataset(spark, small_data, name):
    assert_matches_sql(
        JOBS[name](spark, small_data), equivalent_sql(JOBS[name]), small_data
    )
