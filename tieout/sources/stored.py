"""Incrementally loaded Parquet tables with idempotent writes, so jobs can be restarted safely."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_first,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from tieout.frames import is_small, create_local_frame
from tieout.sources.filesystem import find

COMPACT_AFTER_LOADS = 32

_FULL_LOAD_SUFFIX = ".whole"
_LOAD_COLUMN = "_load"


class StoredTable:
    """A table stored as one Parquet subfolder per load.

    A load is committed once Spark writes its ``_SUCCESS`` marker, so readers never see partial loads and rewriting a
    committed load is a no-op. Loads are identified by an integer, such as a micro-batch id, or a string, such as a
    month or run id. Committed loads are immutable. ``replace`` and ``upsert`` do not support concurrent writers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """``schema`` is only required to read a table that may have no loads yet."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema

    def loads(self) -> list[str]:
        """Return the names of the committed loads, in order."""
        return [folder.removesuffix(_FULL_LOAD_SUFFIX) for folder in self._folders()]

    def has(self, load: int | str) -> bool:
        """Return whether the load has been committed."""
        return bool(
            find(
                self.spark,
                self.path,
                f"load={_get_load_name(load)}{{,{_FULL_LOAD_SUFFIX}}}/_SUCCESS",
            )
        )

    def is_due_for_compaction(self) -> bool:
        """Return whether enough loads have accumulated since the last full load to require compaction."""
        return len(self._live_folders()) >= COMPACT_AFTER_LOADS

    def append(self, load: int | str, rows: DataFrame) -> None:
        """Append the rows to the table."""
        if not self.has(load):
            self._write(_get_load_name(load), rows)

    def replace(self, load: int | str, rows: DataFrame) -> None:
        """Replace the table's contents. Readers see the previous contents until the load is committed."""
        if not self.has(load):
            self._require_newest(load)
            self._write(_get_load_name(load) + _FULL_LOAD_SUFFIX, rows)

    def upsert(
        self,
        load: int | str,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert or update rows by key. Use ``current`` to read the latest versions.

        ``changes`` must have one row per key. ``merge``, if given, receives the changes together with the existing
        rows for those keys and must return one row per key. Only changed keys are written, except for a periodic
        compaction that rewrites the full table so that reads don't slow down as loads accumulate.
        """
        if self.has(load):
            return
        self._require_newest(load)
        if merge and self._live_folders():
            changes = merge(self._with_stored_rows(changes, keys))
        if not self.is_due_for_compaction():
            self._write(_get_load_name(load), changes)
        else:
            existing = self.current(keys).withColumn(_LOAD_COLUMN, lit(0))
            self._write(
                _get_load_name(load) + _FULL_LOAD_SUFFIX,
                _get_latest_records(
                    existing.unionByName(changes.withColumn(_LOAD_COLUMN, lit(1))), keys
                ),
            )

    def add_up(self, load: int | str, counts: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``counts``, adding each non-key column to its existing value."""
        sums = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
        self.upsert(load, counts, keys, lambda df: df.groupBy(*keys).agg(*sums))

    def read(self) -> DataFrame:
        """Read a table written with ``append`` and ``replace``."""
        folders = self._live_folders()
        if not folders and self.schema is None:
            raise FileNotFoundError(f"{self.path} holds no finished load")
        if not folders:
            return create_local_frame(self.spark, [], self.schema)
        return self._read(folders)

    def read_load(self, load: int | str) -> DataFrame:
        """Read the rows written by a single ``append``."""
        return self._read([_get_load_name(load)])

    def stream(self) -> DataFrame:
        """Read the appended rows as a stream. Do not start it while a load is being written."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/load=*/*.parquet"
        )

    def current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key of a table written with ``upsert``."""
        return (
            _get_latest_records(self._versions(), keys)
            if self._folders()
            else self.read()
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*[f"{self.path}/load={folder}" for folder in folders])

    def _versions(self) -> DataFrame:
        path_suffix = substring_index("_metadata.file_path", "/load=", -1)
        return self.read().withColumn(
            _LOAD_COLUMN, substring_index(path_suffix, "/", 1)
        )

    def _with_stored_rows(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Union the changes with the latest existing row for each changed key."""
        existing = self._versions()
        changed_keys = changes.select(struct(*keys).alias("_key"))
        if is_small(changed_keys):
            # Reading a small change set twice is cheaper than shuffling the unchanged keys.
            previous_versions = existing.join(
                broadcast(changed_keys), struct(*keys) == col("_key"), "left_semi"
            )
            return _get_latest_records(previous_versions, keys).unionByName(changes)
        # A change has a null load, so it sorts immediately before the latest existing row for its key.
        combined = existing.unionByName(changes.withColumn(_LOAD_COLUMN, lit(None)))
        is_change = isnull(_LOAD_COLUMN)
        follows_change = lag(is_change).over(
            Window.partitionBy(*keys).orderBy(desc_nulls_first(_LOAD_COLUMN))
        )
        merge_input = (
            combined.withColumn("_is_needed", is_change | follows_change)
            .where("_is_needed")
            .drop("_is_needed", _LOAD_COLUMN)
        )
        # Rebalance so merge tasks and files are sized by the changes, not the table, and share no memory with the sort.
        return merge_input.hint("rebalance", *keys)

    def _folders(self) -> list[str]:
        markers = find(self.spark, self.path, "load=*/_SUCCESS")
        return [marker.split("/")[-2].removeprefix("load=") for marker in markers]

    def _live_folders(self) -> list[str]:
        folders = self._folders()
        start = max(
            (
                index
                for index, folder in enumerate(folders)
                if folder.endswith(_FULL_LOAD_SUFFIX)
            ),
            default=0,
        )
        return folders[start:]

    def _require_newest(self, load: int | str) -> None:
        latest_load = max(self.loads(), default="")
        if latest_load > _get_load_name(load):
            raise ValueError(
                f"Load {load} comes before {latest_load}, which {self.path} already holds"
            )

    def _write(self, folder: str, rows: DataFrame) -> None:
        writer = rows.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/load={folder}")
        self.schema = self.schema or rows.schema


def _get_load_name(load: int | str) -> str:
    if isinstance(load, int):
        return f"{load:010d}"
    if not re.fullmatch(r"[\w-]+", load):
        raise ValueError(
            f"A load's name may hold only letters, digits, '_' and '-': {load!r}"
        )
    return load


def _get_latest_records(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    row = struct(*[name for name in versions.columns if name != _LOAD_COLUMN])
    return (
        versions.groupBy(*keys)
        .agg(max_by(row, _LOAD_COLUMN).alias("_row"))
        .select("_row.*")
    )
