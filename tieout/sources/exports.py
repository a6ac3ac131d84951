"""Export DataFrames as Parquet, CSV or JSON Lines with a lossless round trip."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tieout.frames import as_schema, is_small
from tieout.functions.columns import column, quoted
from tieout.sources.filesystem import append_parts, find, is_file, is_mounted, touch
from tieout.sources.staging import materialize, new_staging_path, get_staging_root

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# In CSV, quotes are escaped by doubling, backslashes are literal, null is an empty field and an empty string is "".
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": "false", **_MICROSECOND_TIMESTAMP_OPTIONS},
}

EXPORT_FORMATS = tuple(_FORMAT_OPTIONS)

# Skip the checksum file and _SUCCESS marker when writing a file that will be appended to.
_RAW_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Matches the contents of a Spark output directory: part files, checksums, markers and partition directories.
_EXPORT_FILE = re.compile(r"\.?(part-|_)|[^=]+=")


def export_results(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a directory, overwriting any previous export, and return the data read back from it.

    Use ``single_file`` for consumers that accept only one file. A large CSV or JSON file is written in parallel if both
    it and the staging directory are on a mounted file system. On other storage, for Parquet or with ``partition_by``,
    the rows are still computed in parallel but written by a single task, which is best suited to small results.

    ``compression`` is a Spark codec name, such as ``gzip``. CSV and JSON are uncompressed by default.
    """
    options = _get_format_options(file_format) | (
        {"compression": compression} if compression else {}
    )
    _check_safe_to_overwrite(rows.sparkSession, str(path))
    if (
        file_format == "csv"
        and len(rows.columns) == 1
        and not rows.where(column(*rows.columns).isNull()).isEmpty()
    ):
        raise ValueError(
            "In a CSV file of one column a null is a blank line, which readers skip; use another format"
        )
    output_df = rows.withColumns(
        {
            field.name: to_json(column(field.name))
            for field in _json_encoded_fields(rows.schema, file_format)
        }
    )
    if (
        single_file
        and not partition_by
        and _should_concatenate_parts(output_df, str(path), file_format)
    ):
        _write_concatenated(output_df, str(path), file_format, options)
    else:
        if single_file:
            output_df = (
                output_df if is_small(output_df) else materialize(output_df)
            ).coalesce(1)
        output_df.write.format(file_format).options(**options).mode(
            "overwrite"
        ).partitionBy(*partition_by).save(str(path))
    return read_export(rows.sparkSession, path, file_format, rows.schema)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read an export written by ``export_results``."""
    schema = as_schema(schema)
    json_fields = _json_encoded_fields(schema, file_format)
    file_schema = StructType(
        [
            StructField(field.name, StringType()) if field in json_fields else field
            for field in schema
        ]
    )
    reader = (
        spark.read.format(file_format)
        .schema(file_schema)
        .options(mode="FAILFAST", **_get_format_options(file_format))
    )
    if file_format == "csv":
        # An empty field is read as null regardless of nullValue. With the default nullValue, "" would become null too.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    df = reader.load(str(path)).selectExpr(*map(quoted, schema.names))
    return df.withColumns(
        {
            field.name: from_json(column(field.name), field.dataType)
            for field in json_fields
        }
    )


def _should_concatenate_parts(df: DataFrame, path: str, file_format: str) -> bool:
    """Return whether this is a large text export whose part files can be concatenated in parallel."""
    spark = df.sparkSession
    is_large_text = file_format != "parquet" and not is_small(df)
    return (
        is_large_text
        and is_mounted(spark, path)
        and is_mounted(spark, get_staging_root(spark))
    )


def _write_concatenated(
    rows: DataFrame, path: str, file_format: str, options: dict[str, str]
) -> None:
    """Stage the rows as headerless part files, write a zero-row export, and append the parts to its single file."""
    spark = rows.sparkSession
    staging_path = new_staging_path(spark, "export-parts")
    rows.write.format(file_format).options(**options).option("header", "false").save(
        staging_path
    )
    header_df = spark.range(0, numPartitions=1).select(
        *[lit("").alias(name) for name in rows.columns]
    )
    header_df.write.format(file_format).options(**options, **_RAW_WRITE_OPTIONS).mode(
        "overwrite"
    ).save(path)
    [output_file] = find(spark, path, "part-*")
    append_parts(spark, output_file, find(spark, staging_path, "part-*"))
    touch(spark, f"{path}/_SUCCESS")


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything but a previous export, so a mistyped path can't delete unrelated data."""
    unexpected_paths = [
        entry
        for entry in find(spark, path, "*")
        if not _EXPORT_FILE.match(entry.rpartition("/")[2])
    ]
    if unexpected_paths or is_file(spark, path):
        raise FileExistsError(
            f"Not exporting to {path}: {(unexpected_paths or [path])[0]} isn't part of an earlier export"
        )


def _json_encoded_fields(schema: StructType, file_format: str) -> list[StructField]:
    """Return the array, map and struct fields that the format can only store as JSON strings."""
    nested_types = (ArrayType, MapType, StructType)
    return [
        field
        for field in schema
        if file_format == "csv" and isinstance(field.dataType, nested_types)
    ]


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose one of {', '.join(EXPORT_FORMATS)}"
        )
    return _FORMAT_OPTIONS[file_format]
