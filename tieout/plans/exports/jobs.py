"""Export jobs. Each returns the data read back from the written files to verify the round trip."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, length, lit

from tieout.frames import union_by_name
from tieout.functions.columns import total
from tieout.functions.money import sum_money
from tieout.plans.common import MANUAL_ENTRIES, resolve_output_dir, read_books
from tieout.sources.exports import EXPORT_FORMATS, export_results
from tieout.sources.files import load_data
from tieout.sources.schemas import LEDGER, STATEMENT, STATEMENT_FILE_SCHEMA
from tieout.sources.staging import materialize
from tieout.sources.tables import read_table, get_table_path


def results_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compression: str | None = "gzip",
) -> DataFrame:
    """Export the four result sets in every format to ``<result set>/<format>``, and return control totals for each.

    Plain-text exports are many times larger than the statement and ledger combined, so they are compressed unless
    ``compression`` is None.
    """
    reconciliation = read_books(spark, data_dir).reconcile()
    output_path = resolve_output_dir(spark, output_dir)
    return union_by_name(
        _control_totals(exported_df, name, file_format)
        for name, df in reconciliation.result_sets(
            materialize(reconciliation.classified())
        ).items()
        for file_format, exported_df in _export_in_every_format(
            df, f"{output_path}/{name}", compression
        ).items()
    )


def export_matched_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export all matched pairs to ``matched_records`` as CSV that round-trips losslessly."""
    pairs = read_books(spark, data_dir).reconcile(()).matched()
    return export_results(
        pairs,
        f"{resolve_output_dir(spark, output_dir)}/matched_records",
        "csv",
        single_file=single_file,
    )


def export_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export unposted statement lines as Parquet, for downstream follow-up jobs."""
    unposted = read_books(spark, data_dir).reconcile(()).missing_in_source2()
    return export_results(
        unposted, f"{resolve_output_dir(spark, output_dir)}/unposted_lines"
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the manual entries as CSV, for sign-off in a spreadsheet."""
    return export_results(
        read_table(spark, data_dir, MANUAL_ENTRIES),
        f"{resolve_output_dir(spark, output_dir)}/{MANUAL_ENTRIES}",
        "csv",
    )


def export_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as JSON Lines, for systems that can't read Parquet."""
    return export_results(
        read_table(spark, data_dir, LEDGER),
        f"{resolve_output_dir(spark, output_dir)}/{LEDGER}",
        "json",
    )


def load_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement with the generic loader, inferring the format from the extension and applying its schema."""
    return load_data(
        spark, get_table_path(data_dir, STATEMENT), "auto", STATEMENT_FILE_SCHEMA
    )


def _export_in_every_format(
    rows: DataFrame, folder: str, compression: str | None
) -> dict[str, DataFrame]:
    """Write Parquet, then convert it to the other formats to avoid recomputation. Return the exports by format."""
    export = partial(export_results, compression=compression)
    parquet_df = export(rows, f"{folder}/parquet")
    return {
        fmt: (
            parquet_df
            if fmt == "parquet"
            else export(parquet_df, f"{folder}/{fmt}", fmt)
        )
        for fmt in EXPORT_FORMATS
    }


def _control_totals(df: DataFrame, result_set: str, file_format: str) -> DataFrame:
    def find_columns(name: str) -> list[str]:
        """Return the columns for ``name``: prefixed in pairs, bare in unmatched rows, none if the source is absent."""
        return [
            candidate
            for candidate in (name, f"bank_{name}", f"gl_{name}")
            if candidate in df.columns
        ]

    amount_total, net_total = (
        sum_money(coalesce(*find_columns(name), lit(0)))
        for name in ("amount", "net_amount")
    )
    description_chars = sum(total(length(name)) for name in find_columns("description"))
    return df.agg(
        lit(result_set).alias("result_set"),
        lit(file_format).alias("file_format"),
        count("*").alias("record_count"),
        amount_total.alias("amount_total"),
        net_total.alias("net_total"),
        description_chars.alias("description_chars"),
    )
