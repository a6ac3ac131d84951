"""Row-level reconciliation results: matched pairs, missing rows and discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.frames import union_by_name
from tieout.functions.columns import asc_nulls_last
from tieout.functions.money import CENT
from tieout.operators.audit import AuditedRun
from tieout.operators.books import JOIN_KEY
from tieout.operators.causes import explain_discrepancies
from tieout.operators.comparisons import Comparison
from tieout.operators.ordering import top_n
from tieout.operators.reconciliation import (
    MISSING_IN_SOURCE1,
    MISSING_IN_SOURCE2,
    Reconciliation,
)
from tieout.plans.common import (
    CASH_BOOK,
    CASH_KEY,
    CASH_STATEMENT,
    load_tracked,
    resolve_output_dir,
    read_books,
)
from tieout.sources.exports import export_results

PREVIEW_ROWS = 100

# Columns that identify a matched pair, aliased back to their source names.
PAIR_IDS = (
    JOIN_KEY,
    "bank_transaction_id AS transaction_id",
    "gl_gl_transaction_id AS gl_transaction_id",
)
PAIR_AMOUNTS = ("bank_amount AS amount", "gl_net_amount AS net_amount")


def recon_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the statement and ledger and classify each row as matched or missing from one source."""
    return read_books(spark, data_dir).reconcile(()).classified()


def recon_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of statement lines and ledger postings that match on reference."""
    return read_books(spark, data_dir).reconcile(()).matched()


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement with its reconciliation column prefix, for joining to exported results."""
    return read_books(spark, data_dir).reconcile(()).prefixed1


def recon_missing_in_source1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger postings with no matching statement line."""
    return read_books(spark, data_dir).reconcile(()).missing_in_source1()


def recon_missing_in_source2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines with no matching ledger posting."""
    return read_books(spark, data_dir).reconcile(()).missing_in_source2()


def recon_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs with discrepancies, including the failed comparisons and amount and date differences."""
    discrepancies_df = read_books(spark, data_dir).reconcile().discrepancies()
    return discrepancies_df.selectExpr(
        *PAIR_IDS,
        "failed_comparisons",
        "abs(gl_net_amount) - abs(bank_amount) AS amount_gap",
        "datediff(gl_posting_date, bank_transaction_date) AS days_late",
    )


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the likely cause of each failed comparison, such as a shifted decimal point or truncated text."""
    return explain_discrepancies(read_books(spark, data_dir)).selectExpr(
        *PAIR_IDS, "comparison", "cause"
    )


def recon_opposite_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with amount, currency or description discrepancies, assuming opposite sign conventions."""
    amount_comparison = Comparison("amount", "net_amount", "opposite", CENT)
    comparisons = [amount_comparison, Comparison("currency"), Comparison("description")]
    flag_exprs = [
        f"array_contains(failed_comparisons, '{c.left}') AS {c.left}_differs"
        for c in comparisons
    ]
    discrepancies_df = (
        read_books(spark, data_dir).reconcile(comparisons).discrepancies()
    )
    return discrepancies_df.selectExpr(
        *PAIR_IDS, *PAIR_AMOUNTS, "bank_amount + gl_net_amount AS residual", *flag_exprs
    )


def recon_common_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the cash tables on reference, compare all other common columns and return the exceptions.

    Writes ``exceptions`` with all columns and logs the run to ``audit``.
    """
    run = AuditedRun(spark)
    output_root = resolve_output_dir(spark, output_dir)
    statement, cash_book = load_tracked(run, data_dir, CASH_STATEMENT, CASH_BOOK)
    recon = Reconciliation.on_common_columns(statement.rows, cash_book.rows, CASH_KEY)
    classified_df, observation = recon.observed()
    exceptions_df = export_results(
        recon.exceptions(classified_df), f"{output_root}/exceptions"
    )
    comparison_names = [comparison.name for comparison in recon.comparisons]
    run.log_reconciliation(
        statement, cash_book, observation.get, compared=comparison_names
    )
    run.save(f"{output_root}/audit")
    return exceptions_df.selectExpr(
        "status",
        CASH_KEY,
        "bank_transaction_id AS transaction_id",
        "gl_account AS account",
        "failed_comparisons AS differing_columns",
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of each input and each exception type, ordered by ID."""
    preview_columns = [
        "transaction_id",
        "gl_transaction_id",
        JOIN_KEY,
        "amount",
        "net_amount",
    ]
    recon = read_books(spark, data_dir).reconcile()
    datasets = {
        "source1": recon.source1,
        "source2": recon.source2,
        MISSING_IN_SOURCE1: recon.missing_in_source1(),
        MISSING_IN_SOURCE2: recon.missing_in_source2(),
        "discrepancies": recon.discrepancies().selectExpr(*PAIR_IDS, *PAIR_AMOUNTS),
    }

    def build_preview(name: str, df: DataFrame) -> DataFrame:
        columns = [column for column in preview_columns if column in df.columns]
        return top_n(
            df.select(*columns), asc_nulls_last(columns), PREVIEW_ROWS
        ).withColumn("list_name", lit(name))

    return union_by_name(
        build_preview(name, df) for name, df in datasets.items()
    ).select("list_name", "place", *preview_columns)
