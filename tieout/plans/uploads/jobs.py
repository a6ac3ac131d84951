"""Jobs that process the uploads table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.rules import load_stored_rules
from tieout.operators.validation import REQUIRED_PASS_RATE
from tieout.plans.common import RULES, UPLOADS, resolve_output_dir
from tieout.plans.uploads import steps
from tieout.sources.schemas import FILE_SCHEMAS, LEDGER, STATEMENT
from tieout.sources.tables import read_table
from tieout.sources.uploads import decode_uploads, detect_upload_format


def upload_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each uploaded file: detect its format, parse it, report its shape and log it as a source."""
    return steps.ingest_uploads(
        read_table(spark, data_dir, UPLOADS), resolve_output_dir(spark, output_dir)
    )


def upload_batch_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile statement files against ledger files within each upload batch."""
    return steps.reconcile_batches(
        read_table(spark, data_dir, UPLOADS), resolve_output_dir(spark, output_dir)
    )


def upload_validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    required_pass_rate: float = REQUIRED_PASS_RATE,
) -> DataFrame:
    """Validate each uploaded file against its dataset's stored rules, reporting failed rules and pass/fail status."""
    rules = load_stored_rules(read_table(spark, data_dir, RULES), *FILE_SCHEMAS)
    uploads_df = read_table(spark, data_dir, UPLOADS)
    return steps.validate_files(
        uploads_df, rules, resolve_output_dir(spark, output_dir), required_pass_rate
    )


def load_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded statement CSV files into one typed table, flagging malformed records."""
    return steps.load_csv_files(
        read_table(spark, data_dir, UPLOADS),
        STATEMENT,
        resolve_output_dir(spark, output_dir),
    )


def load_excel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploaded ledger workbooks into one typed table."""
    return steps.load_workbooks(
        read_table(spark, data_dir, UPLOADS),
        LEDGER,
        resolve_output_dir(spark, output_dir),
    )


def load_as_strings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files as strings when their dates or amounts cannot be cast, and return the cells that failed."""
    return steps.fall_back_to_text(
        read_table(spark, data_dir, UPLOADS), resolve_output_dir(spark, output_dir)
    )


def load_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded CSV file and flag columns that would lose leading zeros."""
    files_df = read_table(spark, data_dir, UPLOADS).where(
        detect_upload_format() == "csv"
    )
    return decode_uploads(
        files_df.select("upload_id", "file_bytes"), "csv"
    ).inferred_types()


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in uploaded files before it breaks validation rules and column mappings."""
    files_df = read_table(spark, data_dir, UPLOADS).where(
        col("dataset").isin(*FILE_SCHEMAS)
    )
    return decode_uploads(files_df, with_records=False).schema_drift(FILE_SCHEMAS)
