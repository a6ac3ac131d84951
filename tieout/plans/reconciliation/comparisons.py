"""Jobs that report discrepancies per comparison, to help choose modes and tolerances."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tieout.frames import create_local_frame
from tieout.functions.money import CENT, MONEY_TYPE, net_amount
from tieout.operators.audit import AuditedRun
from tieout.operators.books import STANDARD_COMPARISONS, Books
from tieout.operators.breakdowns import null_breakdown
from tieout.operators.comparisons import Comparison
from tieout.operators.reconciliation import Reconciliation
from tieout.plans.common import (
    CASH_KEY,
    load_tracked,
    rename_source_columns,
    resolve_output_dir,
    read_books,
    read_cash_tables,
)
from tieout.plans.reconciliation.listings import PAIR_AMOUNTS, PAIR_IDS
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.tables import read_table, collect_settings_rows

SIGN_MODES = ("exact", "abs", "opposite")
CANDIDATE_TOLERANCES = tuple(map(Decimal, ("0", "0.01", "0.10", "1", "5", "10")))

_MAPPING_RESULT_SCHEMA = (
    "mapping_id bigint, mapping_set string, skipped boolean, flagged_pairs bigint, set_discrepancies bigint, "
    "matched_records bigint"
)


def comparison_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discrepancies for each combination of sign mode and candidate tolerance using a single join."""
    books = read_books(spark, data_dir)
    comparisons = [
        Comparison("amount", "net_amount", *params)
        for params in product(SIGN_MODES, CANDIDATE_TOLERANCES)
    ]
    books_with_amounts = Books(
        books.statement.where(isnotnull("amount")),
        books.ledger.where(net_amount().isNotNull()),
    )
    counts_df = books_with_amounts.reconcile(comparisons).count_each()
    return counts_df.select(
        lit([c.mode for c in comparisons])[col("place")].alias("comparison_mode"),
        lit([c.tolerance for c in comparisons])[col("place")]
        .cast(MONEY_TYPE)
        .alias("allowed_gap"),
        col("matched_records").alias("compared_pairs"),
        "discrepancies",
    )


def recon_float_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six amount comparisons on the cash tables, whose amounts are floats as in spreadsheet exports."""
    comparisons = [
        Comparison("amount", mode=mode, tolerance=tolerance, name=mode + suffix)
        for suffix, tolerance in (("", None), ("_tolerance", CENT))
        for mode in SIGN_MODES
    ]
    return (
        Reconciliation(*read_cash_tables(spark, data_dir), CASH_KEY, comparisons)
        .count_each()
        .drop("place")
    )


def recon_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-sided nulls, which the default comparison ignores, for each compared column."""
    return rename_source_columns(
        null_breakdown(read_books(spark, data_dir).reconcile(()), STANDARD_COMPARISONS)
    )


def recon_mapped_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile using all stored column mapping sets in one pass and count discrepancies per mapping and per set.

    Invalid mappings are skipped with a warning. Each set is logged to ``audit`` as a separate reconciliation.
    """
    run = AuditedRun(spark)
    statement, ledger = load_tracked(run, data_dir, STATEMENT, LEDGER)
    recon = Books(statement.rows, ledger.rows).reconcile((), on_unusable="skip")
    mappings = sorted(
        collect_settings_rows(read_table(spark, data_dir, "column_mappings")),
        key=lambda row: row.mapping_id,
    )

    set_aliases = {
        name: f"set_{index}"
        for index, name in enumerate(dict.fromkeys(row.mapping_set for row in mappings))
    }
    checks = {alias: [] for alias in set_aliases.values()}
    for index, mapping in enumerate(mappings):
        checks[f"mapping_{index}"] = recon.bind([mapping.comparison])
        checks[set_aliases[mapping.mapping_set]] += checks[f"mapping_{index}"]
    counts = recon.count_flagged(checks, how="full").first().asDict()

    for name, alias in set_aliases.items():
        run.log_reconciliation(
            statement,
            ledger,
            {**counts, "discrepancies": counts[alias]},
            mapping_set=name,
        )
    run.save(f"{resolve_output_dir(spark, output_dir)}/audit")
    results = [
        (
            mapping.mapping_id,
            mapping.mapping_set,
            not checks[f"mapping_{index}"],
            counts[f"mapping_{index}"],
            counts[set_aliases[mapping.mapping_set]],
            counts["matched_records"],
        )
        for index, mapping in enumerate(mappings)
    ]
    return create_local_frame(spark, results, _MAPPING_RESULT_SCHEMA)


def compare_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose signed amounts differ."""
    return _find_amount_discrepancies(spark, data_dir, "amount:net_amount")


def compare_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose signed amounts differ by more than one cent."""
    return _find_amount_discrepancies(spark, data_dir, "amount:net_amount:0.01")


def compare_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose absolute amounts differ."""
    return _find_amount_discrepancies(spark, data_dir, "amount:net_amount:abs")


def compare_abs_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose absolute amounts differ by more than one cent."""
    return _find_amount_discrepancies(spark, data_dir, "amount:net_amount:abs:0.01")


def compare_opposite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose amounts do not sum to zero."""
    return _find_amount_discrepancies(spark, data_dir, "amount:net_amount:opposite")


def compare_opposite_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs whose amounts do not sum to zero within a one-cent tolerance."""
    return _find_amount_discrepancies(
        spark, data_dir, "amount:net_amount:opposite:0.01"
    )


def _find_amount_discrepancies(
    spark: SparkSession, data_dir: str, comparison: str
) -> DataFrame:
    return (
        read_books(spark, data_dir)
        .reconcile([comparison])
        .discrepancies()
        .selectExpr(*PAIR_IDS, *PAIR_AMOUNTS)
    )
