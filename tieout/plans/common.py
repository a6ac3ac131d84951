"""Shared job helpers for reading input tables and resolving the output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.frames import union_by_name
from tieout.operators.audit import AuditedRun, Tracked
from tieout.operators.books import Books
from tieout.operators.rules import Rule
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.staging import new_staging_path
from tieout.sources.tables import read_table, get_table_path

MANUAL_ENTRIES = "manual_entries"
CASH_STATEMENT = "cash_statement"
CASH_BOOK = "cash_book"
CASH_KEY = "reference"
UPLOADS = "uploads"
LINEAGE_LOG = "lineage_log"
RULES = "validation_rules"

# Validation rules each dataset must pass before reconciliation.
BASIC_RULES = {
    STATEMENT: (
        Rule("not_null", "transaction_id"),
        Rule("not_null", "amount"),
        Rule("range", "amount", min_value=-10_000, max_value=50_000),
    ),
    LEDGER: (
        Rule("not_null", "gl_transaction_id"),
        Rule("not_null", "debit_amount"),
        Rule("not_null", "credit_amount"),
    ),
    CASH_STATEMENT: (
        Rule("not_null", "transaction_id"),
        Rule("not_null", "amount"),
        Rule("not_null", "entry_date"),
        Rule("range", "amount", min_value=-50_000, max_value=50_000),
    ),
    CASH_BOOK: (
        Rule("not_null", "reference"),
        Rule("not_null", "amount"),
        Rule("not_null", "account"),
    ),
}


def read_books(spark: SparkSession, data_dir: str) -> Books:
    return Books(
        read_table(spark, data_dir, STATEMENT), read_table(spark, data_dir, LEDGER)
    )


def read_cash_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CASH_STATEMENT), read_table(
        spark, data_dir, CASH_BOOK
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def load_tracked(run: AuditedRun, data_dir: str, *names: str) -> list[Tracked]:
    """Load the tables, logging a SOURCE event on the run for each."""
    return [run.load(get_table_path(data_dir, name), dataset=name) for name in names]


def union_per_dataset(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, with the table name in a ``dataset`` column."""
    return union_by_name(
        transform(df).select(lit(name).alias("dataset"), "*")
        for name, df in tables.items()
    )


def rename_source_columns(df: DataFrame) -> DataFrame:
    """Replace the generic ``source1_`` and ``source2_`` in column names with ``bank_`` and ``ledger_``."""
    return df.toDF(
        *[
            name.replace("source1_", "bank_").replace("source2_", "ledger_")
            for name in df.columns
        ]
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return (
        new_staging_path(spark, "output")
        if output_dir is None
        else str(output_dir).rstrip("/")
    )
