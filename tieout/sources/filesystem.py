"""Path and file utilities for any file system that Spark can read."""

from __future__ import annotations

import os
import re
import shutil
import sys
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so tasks can use it without the package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern. Empty if the directory doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or network mount, where tasks can write at different offsets of a file."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def append_parts(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Append ``parts`` in order to a file that has no checksum file. All paths must be on a mounted file system.

    Each part is copied to a fixed offset by its own task, so task retries are idempotent. The file is hidden from
    Spark's readers until it is complete.
    """
    target, *sources = (arrow_location(location)[1] for location in (path, *parts))
    tmp_path = os.path.join(os.path.dirname(target), f"_{os.path.basename(target)}")
    *offsets, total_size = accumulate(map(os.path.getsize, [target, *sources]))
    os.rename(target, tmp_path)
    os.truncate(tmp_path, total_size)
    spark.sparkContext.parallelize(zip(sources, offsets), len(sources) or 1).foreach(
        partial(_copy_part_at_offset, tmp_path)
    )
    os.rename(tmp_path, target)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, reusing Spark's existing file listing."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location to a PyArrow file system and path for use in tasks. Local files are memory-mapped."""
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _copy_part_at_offset(target: str, part: tuple[str, int]) -> None:
    source, offset = part
    with open(source, "rb") as source_file, open(target, "r+b") as target_file:
        target_file.seek(offset)
        shutil.copyfileobj(source_file, target_file)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
