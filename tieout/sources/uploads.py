"""Parse uploaded CSV and Excel files, from a binary column or a folder, into typed DataFrames.

Files are decoded in parallel, each within a single task, so decoding scales with the file count and a corrupt file
never affects the others. Large CSV files can be split into smaller parts first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tieout.frames import as_schema, estimate_size_bytes, union_by_name
from tieout.functions.cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    convert_cell,
    text_to_date,
)
from tieout.functions.columns import any_of, holds
from tieout.sources import decoding
from tieout.sources.filesystem import list_input_files, escape_glob
from tieout.sources.large_csv import csv_parts
from tieout.sources.staging import materialize

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(decoding)

# Supported file extensions (case-sensitive) and their formats.
UPLOAD_SUFFIXES = {".csv": "csv", ".xlsx": "excel", ".xls": "excel"}

LOADED = "loaded"
UNSUPPORTED = "unsupported"
UNREADABLE = "unreadable"

LARGE_CSV_BYTES = 4 << 20

_DECODED_SCHEMA = (
    "problem string, header array<string>, record_count bigint, "
    "record_no int, sheet_row int, cells array<string>, kinds string"
)

# Decoding is much slower than scanning, so use partitions well below the usual input split size if cores are idle.
_BYTES_PER_TASK = 512 * 1024


def read_upload_folder(
    spark: SparkSession, path: str, dataset: str, batch_id: int = 0
) -> DataFrame:
    """Read the files under a path into the uploads schema plus ``path``, which is hashed to get ``upload_id``."""
    return _to_uploads(
        _select_whole_files(_read_binary_files(spark, path), lit(True)),
        dataset,
        batch_id,
    )


def read_upload_parts(
    spark: SparkSession, path: str, dataset: str, batch_id: int = 0
) -> DataFrame:
    """Like ``read_upload_folder``, but split each large CSV file into parts that share its id and header."""
    files = _read_binary_files(spark, path)
    is_large_csv = col("path").endswith(".csv") & (col("length") > LARGE_CSV_BYTES)
    # The reader loads a file's content unless a filter on its length or metadata prunes the file.
    is_unsplit = ~col("_metadata.file_name").endswith(".csv") | (
        col("_metadata.file_size") <= LARGE_CSV_BYTES
    )
    parts = [_select_whole_files(files, is_unsplit)]
    if large_paths := [
        escape_glob(row.path)
        for row in files.where(is_large_csv).select("path").collect()
    ]:
        parts.append(
            materialize(
                csv_parts(spark, large_paths).select(_normalize_uri("path"), "content")
            )
        )
    return _to_uploads(union_by_name(parts), dataset, batch_id)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(path))
    )


def _select_whole_files(files: DataFrame, condition: Column) -> DataFrame:
    # The reader skips zero-byte files. They must still be reported, so recover them from its file listing.
    path = _normalize_uri("_metadata.file_path")
    empty_files = (
        list_input_files(files)
        .select(_normalize_uri("uri"))
        .join(files.select(path), "path", "left_anti")
    )
    return union_by_name(
        [
            files.where(condition).select(path, "modificationTime", "content"),
            empty_files,
        ]
    )


def _to_uploads(files: DataFrame, dataset: str, batch_id: int) -> DataFrame:
    return files.select(
        xxhash64("path").alias("upload_id"),
        lit(batch_id).cast("long").alias("batch_id"),
        lit(dataset).alias("dataset"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        coalesce("content", lit(b"")).alias("file_bytes"),
        "path",
    )


def _normalize_uri(uri: str) -> Column:
    """Percent-decode a URI and normalize ``file:///`` to ``file:/``."""
    normalized = regexp_replace(uri, "^([^/]*)///", "$1/")
    return url_decode(replace(normalized, lit("+"), lit("%2B"))).alias("path")


def detect_upload_format() -> Column:
    """Return csv or excel based on the extension of ``file_name``, or null if it is unsupported."""
    return coalesce(
        *[
            when(col("file_name").endswith(suffix), name)
            for suffix, name in UPLOAD_SUFFIXES.items()
        ]
    )


def decode_uploads(
    uploads: DataFrame, file_format: str | None = None, *, with_records: bool = True
) -> DecodedUploads:
    """Parse ``file_bytes`` into cells, using ``file_format`` or else each file's extension. Other columns are kept.

    If ``with_records`` is false, records are only counted, which is sufficient for ``files()``.
    """
    num_cores = uploads.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_size_bytes(uploads) // _BYTES_PER_TASK
    if 1 < num_tasks <= 256 * num_cores:
        uploads = uploads.repartition(
            min(num_tasks, num_cores), "upload_id", length("file_bytes")
        )
    files = uploads.withColumn(
        "file_format",
        detect_upload_format() if file_format is None else lit(file_format),
    )
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in files.schema
        if field.name != "file_bytes"
    ]
    decode = partial(decoding.decode_batches, with_records=with_records)
    return DecodedUploads(
        files.mapInArrow(
            decode, StructType([*passthrough_fields, *as_schema(_DECODED_SCHEMA)])
        )
    )


@dataclass(frozen=True)
class DecodedUploads:
    """Decoded files. ``rows`` has one metadata row per file (``record_no`` 0) and one row per data record."""

    rows: DataFrame

    def staged(self) -> DecodedUploads:
        """Materialize the rows so that jobs with multiple outputs decode only once."""
        return DecodedUploads(materialize(self.rows))

    def where(self, condition: Column) -> DecodedUploads:
        """Filter the files by a condition on file-level columns."""
        return DecodedUploads(self.rows.where(condition))

    def files(self) -> DataFrame:
        """Return one row per file with its ``status`` and either its shape or the load error in ``problem``."""
        status = (
            when(isnull("file_format"), UNSUPPORTED)
            .when(isnull("problem"), LOADED)
            .otherwise(UNREADABLE)
        )
        files = self.rows.where(col("record_no") == 0).drop(
            "record_no", "sheet_row", "cells", "kinds"
        )
        return files.withColumns(
            {"status": status, "column_count": array_size("header")}
        )

    def records(
        self, schema: StructType, keep: Sequence[str] = ("upload_id",)
    ) -> DataFrame:
        """Return the records with the ``keep`` columns followed by the schema's columns, matched by header name.

        Missing columns, empty cells and failed casts become null. ``malformed`` flags records that have a failed
        cast or a different number of CSV fields than the header.
        """
        converted = self._converted(schema, [*keep, "file_format", "header", "cells"])
        is_ragged = (col("file_format") == "csv") & (size("cells") != size("header"))
        is_malformed = is_ragged | any_of(
            _is_cast_failure(index) for index in range(len(schema))
        )
        values = [
            col(f"_value_{index}").alias(field.name)
            for index, field in enumerate(schema)
        ]
        return converted.select(*keep, *values, is_malformed.alias("malformed"))

    def unfit_cells(self, schema: StructType) -> DataFrame:
        """Return one row per cell that cannot be cast to its column's type in the schema."""
        non_string_schema = StructType(
            [field for field in schema if not isinstance(field.dataType, StringType)]
        )
        failure_structs = [
            when(
                _is_cast_failure(index),
                struct(
                    lit(field.name).alias("column_name"),
                    col(f"_text_{index}").alias("cell_text"),
                    lit(_get_type_name(field)).alias("wanted_type"),
                    col(f"_is_number_{index}").alias("is_number"),
                ),
            )
            for index, field in enumerate(non_string_schema)
        ]
        converted = self._converted(non_string_schema, ["upload_id", "record_no"])
        cast_failures = converted.select(
            "upload_id", "record_no", inline(array(*failure_structs))
        )
        return cast_failures.where(~col("is_number")).drop("is_number")

    def text_records(self, names: Sequence[str]) -> DataFrame:
        """Return the named columns as strings. Any other columns remain available in ``header`` and ``cells``."""
        string_schema = StructType([StructField(name, StringType()) for name in names])
        return self.records(
            string_schema, ["upload_id", "dataset", "record_no", "header", "cells"]
        ).drop("malformed")

    def column_cells(self) -> DataFrame:
        """Explode each column into one row per record, with ``cell`` and ``kind``, plus a null-cell row per file."""
        exploded = self.rows.select(
            "*", posexplode("header").alias("_place", "column_name")
        )
        position = col("_place") + 1
        return exploded.select(
            "upload_id",
            position.alias("column_position"),
            "column_name",
            get("cells", col("_place")).alias("cell"),
            substring("kinds", position, 1).alias("kind"),
        )

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type (bigint, double, date or string) that fits all non-null cells, per file and column.

        ``loses_zeros`` flags codes, such as account numbers, that would lose leading zeros if read as numbers.
        """
        cell = col("cell")
        type_checks = {
            "bigint": cell.rlike(INTEGER_PATTERN),
            "double": cell.rlike(DECIMAL_PATTERN),
            "date": when(cell.isNotNull(), text_to_date(cell).isNotNull()),
        }
        inferred_type = coalesce(
            *[when(bool_and(check), name) for name, check in type_checks.items()],
            lit("string"),
        )
        return (
            self.column_cells()
            .groupBy("upload_id", "column_position", "column_name")
            .agg(
                count(cell).alias("filled_cells"),
                inferred_type.alias("inferred_type"),
                holds(
                    (inferred_type == "bigint") & bool_or(cell.rlike(r"\A-?0[0-9]"))
                ).alias("loses_zeros"),
            )
        )

    def schema_drift(self, schemas: Mapping[str, StructType]) -> DataFrame:
        """Return the readable files whose header differs from their dataset's schema, with the differences."""
        expected_cases = [
            when(col("dataset") == dataset, lit(schema.names))
            for dataset, schema in schemas.items()
        ]
        files = self.files().withColumn("expected", coalesce(*expected_cases))
        return files.where(col("header") != col("expected")).select(
            "upload_id",
            "dataset",
            array_except("expected", "header").alias("missing_columns"),
            F.filter("header", lambda name: ~array_contains("expected", name)).alias(
                "extra_columns"
            ),
            (
                array_intersect("header", "expected")
                != array_intersect("expected", "header")
            ).alias("reordered"),
        )

    def _converted(self, schema: StructType, keep: Sequence[str]) -> DataFrame:
        """For each schema field, select the raw text, whether it is stored as a number, and the cast value."""
        raw_columns, value_columns = [], []
        for index, field in enumerate(schema):
            position = array_position("header", field.name).cast("int")
            is_number = substring("kinds", position, 1).isin(
                decoding.NUMBER, decoding.DATE
            )
            raw_columns += [
                get("cells", position - 1).alias(f"_text_{index}"),
                is_number.alias(f"_is_number_{index}"),
            ]
            value = convert_cell(
                col(f"_text_{index}"), col(f"_is_number_{index}"), field.dataType
            )
            value_columns.append(value.alias(f"_value_{index}"))
        return (
            self.rows.where(col("record_no") > 0)
            .select(*dict.fromkeys(keep), *raw_columns)
            .select("*", *value_columns)
        )


def _is_cast_failure(index: int) -> Column:
    return expr(f"_text_{index} IS NOT NULL AND _value_{index} IS NULL")


def _get_type_name(field: StructField) -> str:
    return (
        "money"
        if isinstance(field.dataType, DecimalType)
        else field.dataType.simpleString()
    )
