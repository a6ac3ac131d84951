"""Overall and grouped reconciliation metrics for the statement and ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import in_utc_month
from tieout.operators import breakdowns
from tieout.operators.books import Books
from tieout.operators.incremental import ReconciliationState, get_monthly_progress
from tieout.operators.reconciliation import Reconciliation, with_gate
from tieout.plans.common import (
    CASH_KEY,
    MANUAL_ENTRIES,
    resolve_output_dir,
    read_books,
    read_cash_tables,
)
from tieout.sources.tables import read_table

CLOSING_DATE = date(2025, 6, 30)


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statement-to-ledger reconciliation and check the match rate against the 90% threshold."""
    return with_gate(read_books(spark, data_dir).reconcile().summary())


def recon_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the cash statement and cash book meet the match rate threshold."""
    recon = Reconciliation(*read_cash_tables(spark, data_dir), CASH_KEY)
    return with_gate(recon.summary()).select("match_rate", "gate_passed")


def recon_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of records that are matched or missing from either source."""
    return read_books(spark, data_dir).reconcile(()).status_distribution()


def recon_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation metrics per business day, flagging days below the match rate threshold."""
    return with_gate(breakdowns.daily_summary(read_books(spark, data_dir)))


def recon_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cash tables on reference and date so that recurring references only match on the same day."""
    statement_df, cash_book_df = read_cash_tables(spark, data_dir)
    recon = Reconciliation(
        statement_df, cash_book_df, [CASH_KEY, "entry_date"], ["amount", "description"]
    )
    return recon.summary(by=["entry_date"])


def recon_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unmatched postings and discrepancies by ledger account."""
    return breakdowns.account_summary(read_books(spark, data_dir))


def recon_grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile split postings and batched deposits by comparing totals per reference instead of individual rows."""
    return breakdowns.reconcile_reference_totals(read_books(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile statement and ledger control totals by month and currency, accounting for each side's open items."""
    return breakdowns.control_totals(read_books(spark, data_dir))


def open_item_aging(
    spark: SparkSession, data_dir: str, *, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Return an aging report of unmatched items in both sources as of the closing date."""
    return breakdowns.age_open_items(read_books(spark, data_dir), closing_date)


def posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between a statement transaction and its ledger posting, by channel."""
    return breakdowns.posting_lag_distribution(read_books(spark, data_dir))


def recon_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile before and after applying manual entries, and count the exceptions they resolved or introduced."""
    return breakdowns.count_status_transitions(
        read_books(spark, data_dir), read_table(spark, data_dir, MANUAL_ENTRIES)
    )


def incremental_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the persisted reconciliation state of all references in monthly batches and return it.

    Given the ``output_dir`` of a previous or interrupted run, the job adds only unprocessed rows, including the
    remainder of a partially processed month.
    """
    books = read_books(spark, data_dir)
    state = ReconciliationState(spark, resolve_output_dir(spark, output_dir))
    for month, progress in get_monthly_progress(
        "received_at", books.statement, books.ledger
    ).items():
        month_filter = in_utc_month("received_at", month)
        state.apply(
            month,
            Books(
                books.statement.where(month_filter), books.ledger.where(month_filter)
            ),
            progress,
        )
    return state.read()
