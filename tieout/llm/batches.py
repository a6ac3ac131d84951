"""Utilities for processing Arrow batches within a task with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby, pairwise
from typing import Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tieout.frames import get_conf_bytes

SLICE_BYTES = 1 << 20
BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 16

Kernel = Callable[..., pa.Array | Iterable[pa.Array]]


def make_text_udf(
    make_kernel: Callable[[], Kernel], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF over one or more text columns.

    Each task creates one kernel and calls it on batch slices, with nulls replaced by empty strings. The kernel
    returns either an array or an iterable of arrays for each slice.
    """

    def evaluate(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            sizes = sum(
                pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
            )
            for start, end in split_by_size(sizes + _ROW_BYTES, slice_bytes):
                results = kernel(*(texts[start:end] for texts in columns))
                yield from [results] if isinstance(results, pa.Array) else results

    udf = arrow_udf(evaluate, return_type)
    return lambda *texts: udf(*(coalesce(text, lit("")) for text in texts))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[
        [Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]], Iterator[pa.RecordBatch]
    ],
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to each partition's groups, passed as (integer key tuple, sorted batch iterator) pairs."""

    def split_by_key(batches):
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*key_arrays).tolist(), len(batch)]):
                yield tuple(int(column[start]) for column in key_arrays), batch.slice(
                    start, end - start
                )

    def process_partition(batches):
        return func(
            (key, (run for _, run in group))
            for key, group in groupby(split_by_key(batches), lambda x: x[0])
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to roughly ``BATCH_BYTES`` for actions run in this context.

    Each task holds several copies of its batch off-heap, where Spark cannot track or spill them.
    """
    original_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        min(BATCH_BYTES, get_conf_bytes(spark, _ARROW_BATCH_BYTES_KEY)),
    )
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, original_limit)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``slice_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, slice_bytes
        ):
            yield batch.slice(start, end - start)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding each range's last item, is below ``limit``."""
    return pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with its row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array where row i contains the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each value in a list array with the given offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of rows that differ from the previous row. The first row is always true."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    return mask


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    return np.flatnonzero(change_mask(*columns))
