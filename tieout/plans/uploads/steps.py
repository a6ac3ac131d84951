"""Upload processing steps for any DataFrame with the uploads schema, such as the output of ``read_upload_folder``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, count, count_if, when
from pyspark.sql.types import StructType

from tieout.frames import run_concurrently, union_by_name
from tieout.functions.columns import total
from tieout.operators.audit import new_run_id, utc_now
from tieout.operators.books import JOIN_KEY, STANDARD_COMPARISONS
from tieout.operators.incremental import audit_table
from tieout.operators.intake import (
    batch_events,
    set_aside,
    source_events,
    validation_events,
)
from tieout.operators.preparation import with_net_amount
from tieout.operators.reconciliation import (
    SUMMARY_COUNTS,
    Reconciliation,
    with_match_rate,
)
from tieout.operators.skew import lookup_join
from tieout.operators.validation import (
    REQUIRED_PASS_RATE,
    Rules,
    validate_groups,
    with_score,
)
from tieout.sources.exports import export_results
from tieout.sources.filesystem import is_file
from tieout.sources.schemas import FILE_SCHEMAS, LEDGER, STATEMENT
from tieout.sources.staging import materialize
from tieout.sources.uploads import (
    LOADED,
    DecodedUploads,
    decode_uploads,
    read_upload_parts,
    detect_upload_format,
)


def ingest_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Return each file's format, status and shape. Writes ``set_aside`` and logs loaded files to ``audit``."""
    files_df = materialize(decode_uploads(uploads, with_records=False).files())
    export_results(set_aside(files_df), f"{folder}/set_aside")
    _log(folder, source_events, files_df)
    return files_df.select(
        "upload_id", "file_format", "status", "record_count", "column_count"
    )


def load_csv_files(uploads: DataFrame, dataset: str, folder: str) -> DataFrame:
    """Load a dataset's CSV files into the typed ``records`` table and write raw malformed records to ``quarantine``."""
    files_df = uploads.where(
        (col("dataset") == dataset) & (detect_upload_format() == "csv")
    )
    decoded = decode_uploads(files_df).staged()
    schema = FILE_SCHEMAS[dataset]
    raw_columns = ["upload_id", "file_name", "record_no", "header", "cells"]
    export_results(
        decoded.records(schema, raw_columns).where("malformed").select(*raw_columns),
        f"{folder}/quarantine",
    )
    return export_results(decoded.records(schema), f"{folder}/records")


def load_workbooks(uploads: DataFrame, dataset: str, folder: str) -> DataFrame:
    """Load a dataset's workbooks into the typed ``records`` table and list unreadable files in ``set_aside``."""
    decoded = decode_uploads(
        uploads.where((col("dataset") == dataset) & (detect_upload_format() == "excel"))
    ).staged()
    export_results(set_aside(decoded.files()), f"{folder}/set_aside")
    records_df = decoded.records(
        FILE_SCHEMAS[dataset], ["upload_id", "sheet_row"]
    ).drop("malformed")
    return export_results(records_df, f"{folder}/records")


def fall_back_to_text(uploads: DataFrame, folder: str) -> DataFrame:
    """Return cells that fail type conversion and write all records of the affected files to ``text_records``."""
    decoded = decode_uploads(uploads.where(detect_upload_format().isNotNull())).staged()
    fields_by_name = {
        field.name: field for schema in FILE_SCHEMAS.values() for field in schema
    }
    merged_schema = StructType(list(fields_by_name.values()))
    cast_failures_df = export_results(
        decoded.unfit_cells(merged_schema), f"{folder}/unfit_cells"
    )
    fallback_ids_df = cast_failures_df.select("upload_id").distinct()
    records_df = lookup_join(
        decoded.text_records(merged_schema.names),
        fallback_ids_df,
        ["upload_id"],
        "left_semi",
    )
    export_results(records_df, f"{folder}/text_records")
    return cast_failures_df


def reconcile_batches(uploads: DataFrame, folder: str) -> DataFrame:
    """Reconcile all batches in a single join on batch ID and reference, and return one summary per batch.

    Writes ``set_aside``, the ``exceptions`` and ``summaries`` of all batches, and the ``audit`` events.
    """
    decoded = decode_uploads(uploads).staged()
    files_df = decoded.files()
    lineage_columns = ["batch_id", "upload_id", "record_no"]
    statement_df, ledger_df = (
        _get_typed_records(decoded, name, lineage_columns)
        for name in (STATEMENT, LEDGER)
    )
    recon = Reconciliation(
        statement_df,
        with_net_amount(ledger_df),
        ["batch_id", JOIN_KEY],
        STANDARD_COMPARISONS,
    )
    classified_df = materialize(recon.classified())

    def export_summaries() -> DataFrame:
        count_exprs = [
            total(when(col("dataset") == name, col("record_count")))
            for name in (STATEMENT, LEDGER)
        ]
        totals_df = files_df.groupBy("batch_id").agg(
            *[expr.alias(name) for expr, name in zip(count_exprs, SUMMARY_COUNTS)]
        )
        counts_df = totals_df.join(
            classified_df.groupBy("batch_id").agg(*recon.status_counts()),
            "batch_id",
            "left",
        )
        summaries_df = export_results(
            with_match_rate(counts_df.fillna(0)), f"{folder}/summaries"
        )
        _log(folder, batch_events, files_df, summaries_df)
        return summaries_df

    outputs = {
        "set_aside": set_aside(files_df),
        "exceptions": recon.exceptions(classified_df),
    }
    export_tasks = [
        partial(export_results, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    return run_concurrently(uploads.sparkSession, [export_summaries, *export_tasks])[0]


def validate_files(
    uploads: DataFrame,
    rules: Mapping[str, Rules],
    folder: str,
    required_pass_rate: float = REQUIRED_PASS_RATE,
) -> DataFrame:
    """Validate each readable file independently against its dataset's rules and return one result per file.

    Uses the upload time as each record's ``received_at``. Writes ``set_aside``, ``details`` (per file and rule),
    ``verdicts`` and the ``audit`` events.
    """
    decoded = decode_uploads(uploads.where(col("dataset").isin(*rules))).staged()
    files_df = decoded.files()
    loaded_files_df = files_df.where(col("status") == LOADED)

    def validate_dataset(dataset: str) -> DataFrame:
        records_df = _get_typed_records(
            decoded, dataset, ["upload_id", "uploaded_at"]
        ).withColumnRenamed("uploaded_at", "received_at")
        dataset_files_df = loaded_files_df.where(col("dataset") == dataset)
        return validate_groups(
            materialize(records_df.drop("malformed")),
            rules[dataset],
            dataset_files_df,
            "upload_id",
        )

    result_dfs = run_concurrently(
        uploads.sparkSession, [partial(validate_dataset, name) for name in rules]
    )
    details_df = export_results(union_by_name(result_dfs), f"{folder}/details")
    grouped_by_file = loaded_files_df.join(details_df, "upload_id", "left").groupBy(
        "upload_id", "dataset", "record_count"
    )
    counts_df = grouped_by_file.agg(
        count("passed").cast("int").alias("rules_applied"),
        count_if("passed").cast("int").alias("rules_passed"),
        array_sort(collect_list(when(~col("passed"), col("rule_id")))).alias(
            "failed_rule_ids"
        ),
        total("violations").alias("total_violations"),
    )
    file_results_df = (
        with_score(counts_df, required_pass_rate)
        .drop("band")
        .withColumnRenamed("record_count", "total_rows")
    )
    export_results(set_aside(files_df), f"{folder}/set_aside")
    _log(folder, validation_events, files_df, details_df)
    return export_results(file_results_df, f"{folder}/verdicts")


def load_path(spark: SparkSession, path: str, dataset: str, folder: str) -> DataFrame:
    """Load a file, or all files in a directory, into one typed DataFrame with ``path`` and ``file_format`` columns.

    CSV files have no size limit. A single file that fails to load raises an error. For a directory, failed files are
    listed in ``set_aside`` and the rest are loaded. Each loaded file is logged to ``audit``.
    """
    decoded = decode_uploads(read_upload_parts(spark, path, dataset)).staged()
    parts_df = decoded.files()
    files_df = parts_df.groupBy(*parts_df.drop("record_count").columns).agg(
        F.sum("record_count").alias("record_count")
    )
    if is_file(spark, str(path)):
        for rejected_file in set_aside(files_df).take(1):
            raise ValueError(f"Can't load {path}: {rejected_file.reason}")
    export_results(set_aside(files_df), f"{folder}/set_aside")
    _log(folder, source_events, files_df)
    return decoded.records(FILE_SCHEMAS[dataset], ["path", "file_format"])


def _get_typed_records(
    decoded: DecodedUploads, dataset: str, keep: Sequence[str]
) -> DataFrame:
    return decoded.where(col("dataset") == dataset).records(FILE_SCHEMAS[dataset], keep)


def _log(
    folder: str,
    build_events: Callable[..., DataFrame],
    files_df: DataFrame,
    *extra_dfs: DataFrame,
) -> None:
    run_id = new_run_id()
    audit_table(files_df.sparkSession, f"{folder}/audit").append(
        run_id, build_events(files_df, *extra_dfs, run_id, utc_now())
    )
