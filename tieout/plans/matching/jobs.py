"""One-to-one matching and match suggestions for the remaining open items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from tieout.functions.money import MONEY_TYPE
from tieout.operators import suggestions
from tieout.operators.books import JOIN_KEY
from tieout.operators.matching import match_in_order, match_in_passes
from tieout.operators.splits import find_split_payments
from tieout.plans.common import resolve_output_dir, read_books
from tieout.sources.exports import export_results
from tieout.sources.schemas import STATEMENT
from tieout.sources.tables import read_table


def recon_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows one-to-one, pairing duplicate references in order of date, magnitude and ID."""
    bank_cols = ["transaction_id", "transaction_date", "bank_magnitude"]
    ledger_cols = ["gl_transaction_id", "posting_date", "ledger_magnitude"]
    source_dfs = [
        df.select("id", "day", "magnitude", JOIN_KEY).toDF(*names, JOIN_KEY)
        for df, names in zip(
            read_books(spark, data_dir).items(), (bank_cols, ledger_cols)
        )
    ]
    sort_keys = [
        [day, magnitude, row_id] for row_id, day, magnitude in (bank_cols, ledger_cols)
    ]
    return match_in_order(*source_dfs, [JOIN_KEY], *sort_keys).select(
        "status", JOIN_KEY, *bank_cols, *ledger_cols
    )


def multi_pass_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match rows one-to-one in five passes with progressively looser criteria, each on the rows still unmatched.

    Rows left unmatched after all passes are written to ``open_lines`` and ``open_postings``.
    """
    results = match_in_passes(read_books(spark, data_dir))
    output_path = resolve_output_dir(spark, output_dir)
    export_results(
        results.where(isnull("posting")).select("line.*"), f"{output_path}/open_lines"
    )
    export_results(
        results.where(isnull("line")).select("posting.*"),
        f"{output_path}/open_postings",
    )
    return results.where(isnotnull("pass_no")).select(
        "pass_no",
        "line.transaction_id",
        "posting.gl_transaction_id",
        col("line")[JOIN_KEY].alias("bank_reference"),
        col("posting")[JOIN_KEY].alias("ledger_reference"),
        col("magnitude").cast(MONEY_TYPE),
    )


def recon_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches missed because the references differ in case, padding or punctuation."""
    return suggestions.find_reference_spelling_variants(read_books(spark, data_dir))


def mistyped_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest matches for open items whose references differ by a single typo."""
    return suggestions.mistyped_references(read_books(spark, data_dir))


def amount_date_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best open posting for each open statement line, within a tolerance of one cent and three days."""
    return suggestions.find_nearest_postings(read_books(spark, data_dir))


def linked_reference_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster references linked by misfiled postings into cases that must be corrected together."""
    return suggestions.cluster_linked_references(read_books(spark, data_dir))


def split_payment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of open postings without a usable reference that together settle one open statement line."""
    return find_split_payments(read_books(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statement lines that are likely duplicate payments with different IDs."""
    return suggestions.find_duplicate_payments(read_table(spark, data_dir, STATEMENT))
