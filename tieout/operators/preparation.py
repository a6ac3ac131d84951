"""Prepare a ledger for reconciliation: postings, manual entries, corrections and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    substr,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import quoted
from tieout.functions.dates import format_month
from tieout.functions.money import net_amount
from tieout.operators.reconciliation import flag_unmatched
from tieout.sources.stored import StoredTable

STATEMENT_ID_PREFIX = "TXN"
POSTING_ID_PREFIX = "GL"


def with_net_amount(ledger: DataFrame) -> DataFrame:
    """Add ``net_amount``, a signed amount that can be compared with a statement line."""
    return ledger.withColumn("net_amount", net_amount())


def to_postings(statement: DataFrame) -> DataFrame:
    """Convert each statement line to a posting. The transaction type, not the sign, determines debit or credit."""

    def get_posting_amount(transaction_type: str) -> Column:
        amount = when(
            col("transaction_type") == transaction_type, F.abs("amount")
        ).otherwise(0)
        return amount.cast(statement.schema["amount"].dataType)

    id_suffix = substr(col("transaction_id"), lit(len(STATEMENT_ID_PREFIX) + 1))
    return statement.select(
        concat(lit(POSTING_ID_PREFIX), id_suffix).alias("gl_transaction_id"),
        col("transaction_date").alias("posting_date"),
        get_posting_amount("DEBIT").alias("debit_amount"),
        get_posting_amount("CREDIT").alias("credit_amount"),
        "description",
        "reference_number",
        "currency",
        concat(lit("BANK_STMT_"), format_month("transaction_date")).alias(
            "source_document"
        ),
    )


def append_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Append manual entries to the ledger by column name, without replacing or removing any rows."""
    return union_by_name([ledger, entries])


def deduplicate_deliveries(
    df: DataFrame, arrival_col: str = "received_at"
) -> DataFrame:
    """Deduplicate on all columns except the arrival time, keeping the earliest arrival."""
    content_cols = [quoted(name) for name in df.columns if name != arrival_col]
    return (
        df.groupBy(*content_cols)
        .agg(F.min(arrival_col).alias(arrival_col))
        .select(*map(quoted, df.columns))
    )


def build_ledger_versions(
    ledger: DataFrame,
    entries: DataFrame,
    key: str = "gl_transaction_id",
    version_col: str = "entry_no",
) -> DataFrame:
    """Return ledger rows and effective entries, flagged as present ``before`` and ``after`` the corrections.

    For each ID, the entry with the highest ``version_col`` takes effect and replaces all ledger rows with that ID.
    Entries with a new or null ID are inserted.
    """
    # Group null-ID entries by version so that only duplicates of the same entry are collapsed.
    grouped = entries.groupBy(key, when(isnull(key), col(version_col)))
    latest_entries = grouped.agg(
        max_by(struct(*entries.columns), version_col).alias("entry")
    )
    flagged_ledger = flag_unmatched(ledger, entries, [key], "after").withColumn(
        "before", lit(True)
    )
    return union_by_name(
        [
            flagged_ledger,
            latest_entries.selectExpr("entry.*", "false AS before", "true AS after"),
        ]
    )


def apply_corrections(
    ledger: DataFrame,
    entries: DataFrame,
    key: str = "gl_transaction_id",
    version_col: str = "entry_no",
) -> DataFrame:
    """Upsert entries into the ledger, following the rules of ``build_ledger_versions``.

    Corrected rows retain ``version_col``, which is null for other rows, so the result can be corrected again.
    The operation is idempotent and does not depend on how entries are batched or ordered.
    """
    if version_col in ledger.columns:
        entries = entries.unionByName(ledger.where(isnotnull(version_col)))
        ledger = ledger.where(isnull(version_col))
    return (
        build_ledger_versions(ledger, entries, key, version_col)
        .where("after")
        .drop("before", "after")
    )


def merge_corrections(table: StoredTable, entries: DataFrame) -> None:
    """Atomically merge entries into a stored ledger. Read the result with ``read_corrected_ledger``.

    The table holds a base snapshot plus later entries. Only new entries are appended, and after many merges
    they are compacted into a new snapshot so that reads don't keep getting slower.
    """
    stored, load_id = table.read(), len(table.loads())
    existing = stored.where(isnotnull("entry_no")).select("entry_no")
    new_entries = (
        entries.dropDuplicates(["entry_no"])
        .join(existing, "entry_no", "left_anti")
        .select(*stored.columns)
    )
    if table.is_due_for_compaction():
        table.replace(load_id, apply_corrections(stored, new_entries))
    else:
        table.append(load_id, new_entries)


def read_corrected_ledger(table: StoredTable) -> DataFrame:
    """Read a stored ledger with all merged corrections applied."""
    stored = table.read()
    return apply_corrections(stored, stored.limit(0))
