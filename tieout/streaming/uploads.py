"""Streaming ingestion of uploaded files, deduplicated by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.columns import total
from tieout.operators.audit import new_run_id, utc_now
from tieout.operators.incremental import audit_table
from tieout.operators.intake import set_aside, source_events
from tieout.operators.skew import lookup_join
from tieout.sources.schemas import FILE_SCHEMAS
from tieout.sources.stored import StoredTable
from tieout.sources.uploads import (
    LOADED,
    UNSUPPORTED,
    DecodedUploads,
    decode_uploads,
    detect_upload_format,
)
from tieout.streaming.runner import start_stream

RESENT = "resent"

_REGISTER_SCHEMA = (
    "upload_id bigint, batch_id bigint, dataset string, file_name string, file_format string, content_id string, "
    "status string, problem string, header array<string>, column_count int, record_count bigint"
)


class StreamingIngestion:
    """Appends the records of incoming files to one table per dataset and tracks every file in ``register``.

    A file with the same batch, dataset, format and bytes as a previously loaded file is marked as resent and skipped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.register = StoredTable(spark, f"{folder}/register", _REGISTER_SCHEMA)
        self.records = {
            dataset: StoredTable(spark, f"{folder}/{dataset}")
            for dataset in FILE_SCHEMAS
        }
        self.rejected = StoredTable(spark, f"{folder}/rejected")
        self.audit = audit_table(spark, f"{folder}/audit")

    def start(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        digest = sha2("file_bytes", 256).alias("digest")
        dedup_key = struct(
            "batch_id", "dataset", detect_upload_format().alias("format"), digest
        )
        hashed_uploads = uploads.withColumn("content_id", sha2(to_json(dedup_key), 256))
        return start_stream(hashed_uploads, self.folder, self._write, every=every)

    def totals(self) -> DataFrame:
        """Return the counts of loaded, resent and rejected files and of loaded records per dataset and format."""
        status = col("status")
        file_format = coalesce("file_format", lit(UNSUPPORTED)).alias("file_format")
        return (
            self.register.read()
            .groupBy("dataset", file_format)
            .agg(
                count_if(status == LOADED).alias("files_loaded"),
                count_if(status == RESENT).alias("files_resent"),
                count("problem").alias("files_rejected"),
                total(when(status == LOADED, col("record_count"))).alias(
                    "records_loaded"
                ),
            )
        )

    def _write(self, uploads: DataFrame, batch_id: int) -> None:
        decoded = decode_uploads(uploads).staged()
        # Write the register first: it is the source of truth for the other outputs, even when the batch is retried.
        self.register.append(batch_id, self._classify(decoded.files()))
        files = self.register.read_load(batch_id)
        loaded_ids = files.where(col("status") == LOADED).select("upload_id")
        new_rows = lookup_join(decoded.rows, loaded_ids, ["upload_id"], "left_semi")
        for dataset, table in self.records.items():
            dataset_uploads = DecodedUploads(new_rows).where(col("dataset") == dataset)
            table.append(
                batch_id,
                dataset_uploads.records(
                    FILE_SCHEMAS[dataset], ["upload_id", "batch_id", "record_no"]
                ),
            )
        self.rejected.append(batch_id, set_aside(files))
        self.audit.append(batch_id, source_events(files, new_run_id(), utc_now()))

    def _classify(self, files: DataFrame) -> DataFrame:
        register = self.register.read()
        is_readable = col("status") == LOADED
        first_uploads = (
            files.where(is_readable)
            .groupBy("content_id")
            .agg(F.min("upload_id").alias("upload_id"))
        )
        new_uploads = first_uploads.join(
            register.where(is_readable), "content_id", "left_anti"
        )
        new_flags = new_uploads.select("upload_id", lit(True).alias("is_new"))
        status = when(is_readable & isnull("is_new"), RESENT).otherwise(col("status"))
        return (
            files.join(new_flags, "upload_id", "left")
            .withColumn("status", status)
            .select(*register.columns)
        )
