"""Split large CSV files into smaller ones in parallel, even when quoted fields contain line breaks.

A task that starts mid-file can't know whether it is inside quotes, so it computes each segment's first record offset
and final quote state for both cases. Propagating these states through the file gives each segment's actual starting
state. The bytes before its first record are then assigned to the previous part, and every part gets the header.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    first,
    get,
    lag,
    last,
    lit,
    pmod,
    replace,
    struct,
    when,
)

from tieout.functions.columns import unpivot
from tieout.sources.staging import materialize

# Pickle this module by value so tasks can run the scanner without the package being installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRETCH_BYTES = 2 << 20

# Matches a line that starts outside quotes and ends inside. Only a quote at the start of a field opens a quoted field.
_QUOTED = r'"(?:[^"]|"")*'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED}")?(?:[^,"\r][^,\r]*)?[,\r])*{_QUOTED}\z'

_STRETCH = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "number": pa.int64(),
        "content": pa.binary(),
        "header": pa.binary(),
        "ends_inside": pa.list_(pa.int32()),
        "first_record": pa.list_(pa.int32()),
    }
)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line may end inside quotes. If none does, Spark's reader can split the files at any line."""
    stripped_line = replace(col("value"), lit('""'))
    return (
        not spark.read.text(path)
        .where(stripped_line.rlike(r'(\A|,)"[^"]*+\z'))
        .isEmpty()
    )


def csv_parts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Split CSV files into one row per ``path`` and 1-based ``part``. ``content`` has the header and whole records."""
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    schema = spark.createDataFrame(_STRETCH.empty_table()).schema
    segments_df = materialize(lines_df.mapInArrow(_scan_segments, schema))

    window = Window.partitionBy("path").orderBy("split", "number")
    end_if_outside = col("ends_inside")[0]
    end_if_inside = col("ends_inside")[1]
    toggle_count = count_if(end_if_outside > end_if_inside).over(window)
    states_df = segments_df.drop("content").withColumn("swaps", toggle_count)
    base_state = last(
        when(end_if_outside == end_if_inside, end_if_outside - col("swaps")),
        ignorenulls=True,
    ).over(window)
    states_df = states_df.withColumn(
        "state", pmod(coalesce(base_state, lit(0)) + col("swaps"), lit(2)).cast("int")
    )
    states_df = states_df.withColumn(
        "cut", get("first_record", lag("state", 1, 0).over(window))
    )
    boundaries_df = states_df.select(
        "path",
        "split",
        "number",
        "cut",
        count("cut").over(window).alias("part"),
        first("header").over(window),
    ).toDF("path", "split", "number", "cut", "part", "header")

    part_content = expr(
        "concat(if(part > 1 AND cut IS NOT NULL, header, X''), substring(content, nvl(cut, 0) + 1))"
    )
    fragments = [
        {
            "part": col("part") - 1,
            "content": expr("substring(content, 1, nvl(cut, 0))"),
        },
        {"part": col("part"), "content": part_content},
    ]
    joined_df = segments_df.select("path", "split", "number", "content").join(
        boundaries_df, ["path", "split", "number"]
    )
    fragments_df = joined_df.select(
        "path", "split", "number", unpivot(fragments)
    ).where("length(content) > 0")
    sorted_fragments = array_sort(collect_list(struct("split", "number", "content")))[
        "content"
    ]
    merged_content = aggregate(
        sorted_fragments, lit(b""), lambda acc, fragment: concat(acc, fragment)
    )
    return fragments_df.groupBy("path", "part").agg(merged_content.alias("content"))


def _scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment_no = 0
    for batch in batches:
        sizes = pc.binary_length(batch["line"]).to_numpy().astype(np.int64) + 1
        group_keys = [
            batch["path"].dictionary_encode().indices,
            batch["split"],
            np.cumsum(sizes) // STRETCH_BYTES,
        ]
        starts = np.flatnonzero(np.diff(np.array(group_keys), prepend=-1).any(axis=0))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            segment_no += 1
            key = {
                "path": batch["path"][start].as_py(),
                "split": batch["split"][start].as_py(),
                "number": segment_no,
            }
            yield pa.RecordBatch.from_pylist(
                [key | _scan_lines(batch["line"][start:end], sizes[start:end])],
                _STRETCH,
            )


def _scan_lines(lines: pa.Array, sizes: np.ndarray) -> dict:
    """Return a segment's bytes and header, plus its final quote state and first record offset for each start state."""
    end_if_outside, end_if_inside = (
        pc.match_substring_regex(text, _UNCLOSED_QUOTE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for text in (lines, pc.binary_join_element_wise(b'"', lines, b""))
    )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value regardless of the previous state.
    toggle_counts = np.cumsum(end_if_outside > end_if_inside)
    last_reset = np.maximum.accumulate(
        np.where(end_if_outside == end_if_inside, np.arange(len(lines)), -1)
    )
    states = [
        (
            np.where(
                last_reset < 0, start, (end_if_outside - toggle_counts)[last_reset]
            )
            + toggle_counts
        )
        % 2
        for start in (0, 1)
    ]
    record_ends = [np.cumsum(sizes)[in_quotes == 0].tolist() for in_quotes in states]
    content = b"\n".join([*lines.to_pylist(), b""])
    header_start = len(content) - len(content.lstrip(b"\r\n"))
    return {
        "content": content,
        "header": content[
            : next((end for end in record_ends[0] if end > header_start), len(content))
        ],
        "ends_inside": [int(in_quotes[-1]) for in_quotes in states],
        "first_record": [0, next(iter(record_ends[1]), None)],
    }
