"""Load a dataset from a file or a directory of CSV, XLSX, Parquet or JSON files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tieout.frames import as_schema, get_conf_bytes, estimate_size_bytes
from tieout.functions.cells import INTEGER_PATTERN, convert_cell
from tieout.functions.columns import any_of, column, quoted
from tieout.sources import decoding
from tieout.sources.large_csv import csv_parts, has_quoted_line_breaks
from tieout.sources.staging import new_staging_path
from tieout.sources.uploads import (
    LOADED,
    UPLOAD_SUFFIXES,
    DecodedUploads,
    decode_uploads,
    read_upload_folder,
)

logger = logging.getLogger(__name__)

SUFFIXES = {
    **UPLOAD_SUFFIXES,
    ".parquet": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".csv.gz": "csv",
    ".json.gz": "json",
}

MAX_SHEET_COLUMNS = 16_384

# Quoted fields may contain doubled quotes and line breaks. All files in a directory must have the same header.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}

# Reader options that affect record boundaries.
_RECORD_OPTIONS = {
    "multiline",
    "sep",
    "delimiter",
    "quote",
    "escape",
    "comment",
    "linesep",
    "encoding",
    "charset",
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the path's suffix or, for a directory, its files' suffixes. Matching is case-sensitive."""
    for suffix, file_format in SUFFIXES.items():
        if str(path).rstrip("/").endswith(suffix):
            return file_format
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )
    format_expr = coalesce(
        *[when(col("path").endswith(suffix), name) for suffix, name in SUFFIXES.items()]
    )
    formats = [row[0] for row in files_df.select(format_expr).distinct().collect()]
    if len(formats) != 1 or formats[0] is None:
        raise ValueError(
            f"Can't tell the format of {path}; its files must all end in one of {', '.join(SUFFIXES)}"
        )
    return formats[0]


def load_data(
    spark: SparkSession,
    path: str,
    file_format: str = "auto",
    schema: StructType | str | None = None,
    *,
    as_text: bool = False,
    required: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read a file or directory as csv, excel, parquet or json.

    With a ``schema``, columns are matched by name; missing columns and values that can't be cast are null. Otherwise
    types are inferred, which takes an extra pass and drops leading zeros from CSV codes; use ``as_text`` to keep every
    column as a string instead. A missing ``required`` column raises an error. ``options`` are passed to Spark's reader.

    Large CSV files are read in parallel, unless ``options`` affect record boundaries.
    """
    path = str(path)
    file_format = detect_format(spark, path) if file_format == "auto" else file_format
    schema = None if schema is None else as_schema(schema)
    if file_format == "excel":
        return _load_workbooks(spark, path, schema, as_text, required)
    if file_format == "csv":
        infer_schema = str(schema is None and not as_text)
        df = _read_csv(spark, path, {"inferSchema": infer_schema, **options})
    elif file_format == "json" and schema is not None:
        df = spark.read.options(**options).schema(to_string_schema(schema)).json(path)
        if required and not df.isEmpty():
            # JSON has no header, so a column counts as present only if it has at least one non-null value.
            required_in_schema = set(required) & set(schema.names)
            df = df.drop(
                *[
                    name
                    for name in required_in_schema
                    if df.where(column(name).isNotNull()).isEmpty()
                ]
            )
    elif file_format in ("json", "parquet"):
        df = spark.read.options(**options).format(file_format).load(path)
    else:
        raise ValueError(
            f"Unknown format {file_format!r}; choose one of csv, excel, parquet, json"
        )
    _require_columns(required, df.columns, path)
    if schema is None and as_text:
        schema = to_string_schema(df.schema)
    return df if schema is None else conform_to_schema(df, schema)


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema. Missing columns and values that can't be cast are null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            logger.warning(
                "The input has no column %r, only %s; it will be null",
                field.name,
                df.columns,
            )
            return lit(None).cast(field.dataType)
        if isinstance(df.schema[field.name].dataType, StringType):
            return convert_cell(column(field.name), lit(False), field.dataType)
        return column(field.name).try_cast(field.dataType)

    return df.select(*[cast_field(field).alias(field.name) for field in schema])


def _require_columns(
    required: Sequence[str], available: Sequence[str], path: str
) -> None:
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"{path} has no column {missing[0]!r}, only {list(available)}")


def _read_csv(spark: SparkSession, path: str, options: Mapping[str, str]) -> DataFrame:
    """Spark reads a file that may have quoted line breaks in one task. Large ones are shown to have none, or cut up."""
    if _RECORD_OPTIONS.isdisjoint(map(str.lower, options)) and _has_large_file(
        spark, path
    ):
        if has_quoted_line_breaks(spark, path):
            parts_df = csv_parts(spark, path)
            path = new_staging_path(spark, "csv-parts")
            parts_df.selectExpr("string(content)").write.option(
                "maxRecordsPerFile", 1
            ).text(path)
        else:
            options = {**options, "multiLine": "false"}
    return spark.read.options(**{**_CSV_OPTIONS, **options}).csv(path)


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds ``spark.sql.files.maxPartitionBytes``."""
    files_df = spark.read.format("binaryFile").load(path)
    limit = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return (
        estimate_size_bytes(files_df) > limit
        and not files_df.select("length").where(col("length") > limit).isEmpty()
    )


def _load_workbooks(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    as_text: bool,
    required: Sequence[str],
) -> DataFrame:
    decoded = decode_uploads(
        read_upload_folder(spark, path, "workbook"), "excel"
    ).staged()
    failed_file = (
        decoded.files()
        .where(col("status") != LOADED)
        .select("file_name", "problem")
        .first()
    )
    if failed_file:
        raise ValueError(f"Can't read {failed_file.file_name}: {failed_file.problem}")
    has_missing_columns = any_of(~array_contains("header", name) for name in required)
    for header, file_name in (
        decoded.files().where(has_missing_columns).select("header", "file_name").take(1)
    ):
        _require_columns(required, header, file_name)
    if schema is None:
        schema = (
            to_string_schema(_infer_workbook_schema(decoded))
            if as_text
            else _infer_workbook_schema(decoded)
        )
    return (
        decoded.records(schema, keep=())
        .toDF(*schema.names, "_malformed")
        .drop("_malformed")
    )


def _infer_workbook_schema(decoded: DecodedUploads) -> StructType:
    """Infer each column's type from its cells' storage types. Columns with mixed types fall back to string."""
    cell_type = when(isnotnull("cell"), col("kind"))
    all_integers = bool_and(col("cell").rlike(INTEGER_PATTERN))
    data_type = (
        when(
            bool_and(cell_type == decoding.NUMBER),
            when(all_integers, "bigint").otherwise("double"),
        )
        .when(
            bool_and(cell_type == decoding.DATE),
            when(all_integers, "date").otherwise("timestamp"),
        )
        .when(bool_and(cell_type == decoding.BOOLEAN), "boolean")
        .otherwise("string")
    )
    columns_df = (
        decoded.column_cells()
        .groupBy("column_name")
        .agg(F.min("column_position").alias("place"), data_type)
    )
    columns = columns_df.orderBy("place", "column_name").take(MAX_SHEET_COLUMNS + 1)
    if len(columns) > MAX_SHEET_COLUMNS:
        raise ValueError(
            "The workbooks have too many different column names to form one table; pass a schema"
        )
    return as_schema(
        ", ".join(
            f"{quoted(name or f'_c{position - 1}')} {dtype}"
            for name, position, dtype in columns
        )
    )
