"""Jobs that post statement lines and append or upsert manual entries into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.operators import preparation
from tieout.plans.common import MANUAL_ENTRIES, resolve_output_dir, read_tables
from tieout.sources.exports import export_results
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.stored import StoredTable
from tieout.sources.tables import read_table


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with each posting's signed net amount (debit minus credit)."""
    return preparation.with_net_amount(read_table(spark, data_dir, LEDGER))


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert statement lines to ledger postings with debit and credit columns."""
    return preparation.to_postings(read_table(spark, data_dir, STATEMENT))


def append_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ledger from the postings derived from the statement plus all manual entries."""
    postings = ledger_postings(spark, data_dir)
    return preparation.append_entries(
        postings, read_table(spark, data_dir, MANUAL_ENTRIES).select(*postings.columns)
    )


def append_manual_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the manual entries to the ledger, derive the net amount, and write the result to ``combined_ledger``."""
    combined = preparation.append_entries(
        *read_tables(spark, data_dir, LEDGER, MANUAL_ENTRIES).values()
    )
    return export_results(
        preparation.with_net_amount(combined),
        f"{resolve_output_dir(spark, output_dir)}/combined_ledger",
    )


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert manual corrections and new entries into the stored ``ledger`` table, and return it.

    The first run loads the ledger extract. Later runs with the same ``output_dir`` merge into the existing table.
    """
    ledger, entries = read_tables(spark, data_dir, LEDGER, MANUAL_ENTRIES).values()
    table = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/ledger")
    if not table.loads():
        table.replace(0, ledger.withColumn("entry_no", lit(None).cast("long")))
    preparation.merge_corrections(table, entries)
    return preparation.read_corrected_ledger(table)
