"""Data profiling jobs: exact statistics, approximate statistics and test data sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tieout.functions.dates import format_month, to_utc_date
from tieout.operators import profiling, sketches
from tieout.operators.books import JOIN_KEY
from tieout.operators.gaps import estimate_gap_quantiles
from tieout.operators.preparation import STATEMENT_ID_PREFIX
from tieout.operators.sampling import Perturbation, exact_sample, perturb
from tieout.plans.common import (
    CASH_BOOK,
    CASH_STATEMENT,
    MANUAL_ENTRIES,
    rename_source_columns,
    union_per_dataset,
    read_books,
    read_tables,
)
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.tables import read_table

SEED = 42
ID_COLUMNS = {STATEMENT: "transaction_id", LEDGER: "gl_transaction_id"}


def schema_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and null rates of the statement, ledger, cash statement and cash book."""
    tables = read_tables(spark, data_dir, STATEMENT, LEDGER, CASH_STATEMENT, CASH_BOOK)
    return union_per_dataset(tables, profiling.column_profile)


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each transaction table without reading column values."""
    tables = read_tables(
        spark, data_dir, STATEMENT, LEDGER, MANUAL_ENTRIES, CASH_STATEMENT, CASH_BOOK
    )
    return union_per_dataset(tables, profiling.table_shape)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the manual entries table."""
    profile_df = profiling.column_profile(read_table(spark, data_dir, MANUAL_ENTRIES))
    return profile_df.select("column_name", "null_count", "null_percentage")


def profile_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three sample values per statement and ledger column, taken from the earliest received rows."""
    tables = read_tables(spark, data_dir, STATEMENT, LEDGER)
    return union_per_dataset(
        tables, lambda df: profiling.sample_values(df, first_by=["received_at"])
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the IDs that violate uniqueness rules and whether their rows are exact duplicates or conflict."""
    tables = read_tables(spark, data_dir, *ID_COLUMNS)
    return union_per_dataset(
        {
            name: profiling.find_duplicate_ids(df, ID_COLUMNS[name])
            for name, df in tables.items()
        }
    )


def statement_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the statement ID sequence, which indicate missing rows or rows with a missing ID."""
    return profiling.find_id_sequence_gaps(
        read_table(spark, data_dir, STATEMENT), "transaction_id", STATEMENT_ID_PREFIX
    )


def key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate references that cause join fan-out and inflate the match rate."""
    books = read_books(spark, data_dir)
    return rename_source_columns(
        profiling.find_fanout_keys(books.statement, books.ledger, [JOIN_KEY])
    )


def join_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each column common to the statement and ledger as a candidate join key."""
    books = read_books(spark, data_dir)
    return rename_source_columns(
        profiling.evaluate_join_keys(books.statement, books.ledger)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality as a cheap check for candidate keys and uniqueness rules."""
    return union_per_dataset(
        read_tables(spark, data_dir, STATEMENT, LEDGER), sketches.estimate_distinct
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (values in about 0.25% of rows or more), such as placeholder IDs and overused references."""
    tables = read_tables(spark, data_dir, *ID_COLUMNS)
    heavy_hitters = {
        name: sketches.estimate_heavy_keys(df, [ID_COLUMNS[name], JOIN_KEY])
        for name, df in tables.items()
    }
    return union_per_dataset(heavy_hitters)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative join key overlap of the statement and ledger by month received, without reconciling."""
    books = read_books(spark, data_dir)
    overlap_df = sketches.estimate_overlap(
        books.statement,
        books.ledger,
        JOIN_KEY,
        trunc(to_utc_date("received_at"), "month"),
    )
    return (
        rename_source_columns(overlap_df)
        .withColumn("period", format_month("period"))
        .withColumnRenamed("period", "through_month")
    )


def approx_missing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement references that are definitely absent from the ledger. A few may go undetected."""
    books = read_books(spark, data_dir)
    return sketches.find_missing_keys(
        books.statement, books.ledger, JOIN_KEY
    ).withColumnRenamed("rows", "bank_rows")


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the amount differences in matched pairs to help choose a tolerance."""
    return estimate_gap_quantiles(
        read_books(spark, data_dir), percent_levels=(25, 50, 75, 90, 99)
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 85% of the statement rows."""
    return exact_sample(read_table(spark, data_dir, STATEMENT), 0.85, SEED)


def perturb_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject reproducible errors into a copy of the statement to test whether rule sets and comparisons detect them."""
    statement_df = read_table(spark, data_dir, STATEMENT)
    min_id = statement_df.agg(F.min("transaction_id")).first()[0]
    perturbations = [
        Perturbation.overwrite("null_id", 0.05, "transaction_id"),
        Perturbation.overwrite("null_amount", 0.03, "amount"),
        Perturbation.overwrite("duplicate_id", 0.02, "transaction_id", min_id),
        Perturbation.shift(
            "shift_amount", 0.10, "amount", Decimal("0.10"), Decimal("10.00")
        ),
        Perturbation.delay("delay_date", 0.05, "transaction_date", 1, 3),
    ]
    columns = ["transaction_id", "transaction_date", "amount"]
    return perturb(statement_df, perturbations, SEED, columns).select(
        *columns,
        "damage",
        "new_transaction_id",
        "new_transaction_date",
        col("new_amount").cast("decimal(19,2)"),
    )
