"""Jobs on ``account_statement`` and ``account_ledger``, which hold multiple bank accounts with running balances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import accounts
from tieout.plans.common import resolve_output_dir, read_tables
from tieout.sources.exports import export_results
from tieout.sources.staging import materialize
from tieout.sources.tables import read_table

ACCOUNT_STATEMENT = "account_statement"
ACCOUNT_LEDGER = "account_ledger"

HALF_YEAR_MONTH_ENDS = tuple(
    date(2025, month + 1, 1) - timedelta(days=1) for month in range(1, 7)
)


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement lines whose reported balance is inconsistent with the previous balance and the amounts."""
    return accounts.find_balance_breaks(read_table(spark, data_dir, ACCOUNT_STATEMENT))


def reversal_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair open postings that offset each other within an account, and remove both from the exception list.

    Overwrites the tables ``reversals`` and ``exceptions`` (the remaining open postings).
    """
    statement, ledger = read_tables(
        spark, data_dir, ACCOUNT_STATEMENT, ACCOUNT_LEDGER
    ).values()
    postings = materialize(accounts.open_postings(statement, ledger))
    output_path = resolve_output_dir(spark, output_dir)
    pairs = export_results(
        accounts.pair_reversals(postings), f"{output_path}/reversals"
    )
    export_results(
        accounts.drop_reversals(postings, pairs), f"{output_path}/exceptions"
    )
    return pairs


def month_end_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    month_ends: Sequence[date] = HALF_YEAR_MONTH_ENDS,
) -> DataFrame:
    """Build a bank-to-book balance reconciliation statement for each account and month end.

    Overwrites the tables ``statements`` and ``outstanding_items``.
    """
    statement, ledger = read_tables(
        spark, data_dir, ACCOUNT_STATEMENT, ACCOUNT_LEDGER
    ).values()
    closings = accounts.ClosingStatements(statement, ledger, month_ends)
    output_path = resolve_output_dir(spark, output_dir)
    outstanding = export_results(
        closings.outstanding(), f"{output_path}/outstanding_items"
    )
    return export_results(closings.statements(outstanding), f"{output_path}/statements")
