"""Shuffle billions of small records as compressed columnar blocks instead of individual rows.

A record is a few unsigned integers, the first of which is its destination. Each task partitions its records into at
most ``FAN_OUT`` bins, so blocks stay large regardless of the number of destinations. Later shuffles subdivide the bins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tieout.llm.batches import map_groups, run_starts

FAN_OUT = 256
SCHEMA = "bin long, size long, planes array<binary>"
RECORDS_PER_BATCH = 1 << 20

Records = Sequence[np.ndarray]

# Values are stored in three byte planes. Values >= _WIDE leave this sentinel there and are stored in full in a fourth.
_WIDE = (1 << 24) - 1
_BYTE_PLANES = 4


def compress_records(records: Records) -> list[bytes]:
    """Compress each column's byte planes separately, since the high bytes of small or sorted values rarely vary."""
    codec, planes = pa.Codec("zstd", 1), []
    for values in records:
        clamped = np.minimum(values, np.uint32(_WIDE)).astype("<u4")
        raw_planes = [
            *clamped.view(np.uint8).reshape(-1, 4).T[:3].copy(),
            values[clamped == _WIDE].astype("<u8"),
        ]
        planes += [
            codec.compress(plane, asbytes=True) if np.count_nonzero(plane) else b""
            for plane in raw_planes
        ]
    return planes


def decompress_records(size: int, planes: Sequence[bytes]) -> Records:
    """Restore the columns encoded by ``compress_records``, as 32-bit integers unless a column has overflow values."""
    codec, records = pa.Codec("zstd"), []
    for offset in range(0, len(planes), _BYTE_PLANES):
        *byte_planes, overflow_plane = planes[offset : offset + _BYTE_PLANES]
        values = np.zeros(size, "<u4")
        for byte_index, plane in enumerate(byte_planes):
            if plane:
                values.view(np.uint8)[byte_index::4] = np.frombuffer(
                    codec.decompress(plane, size), np.uint8
                )
        if overflow_plane:
            values, overflow_indices = values.astype(np.uint64), np.flatnonzero(
                values == _WIDE
            )
            values[overflow_indices] = np.frombuffer(
                codec.decompress(overflow_plane, 8 * len(overflow_indices)), "<u8"
            )
        records.append(values)
    return records


def to_shuffle_blocks(records: Records, num_destinations: int) -> pa.RecordBatch:
    """Encode a task's records as shuffle blocks for ``map_destinations`` or ``route_shuffle_blocks``."""
    return _split(records, _shuffle_strides(num_destinations)[0])


def route_shuffle_blocks(blocks: DataFrame, num_destinations: int) -> DataFrame:
    """Shuffle and split blocks until each block's ``bin`` is the destination of all its records."""
    for stride, next_stride in pairwise(_shuffle_strides(num_destinations)):
        # A bin covers `stride` destinations, so salt the key to spread it across that many tasks.
        salted_blocks = blocks.withColumn("lane", pmod(xxhash64("planes"), lit(stride)))
        blocks = map_groups(
            salted_blocks,
            ["bin", "lane"],
            partial(_rebin_shuffle_blocks, next_stride),
            SCHEMA,
        )
    return blocks


def map_destinations(
    blocks: DataFrame,
    num_destinations: int,
    func: Callable[[int, Iterator[Records]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` for each non-empty destination, passing its records as an iterator of bounded batches."""

    def process_groups(groups):
        for (destination,), batches in groups:
            yield from func(destination, iter_record_batches(batches))

    return map_groups(
        route_shuffle_blocks(blocks, num_destinations), ["bin"], process_groups, schema
    )


def iter_record_batches(blocks: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Decompress shuffle blocks and yield their records in batches of about ``RECORDS_PER_BATCH``."""
    buffer, count = [], 0
    for batch in blocks:
        for size, planes in zip(batch["size"].to_pylist(), batch["planes"]):
            buffer.append(decompress_records(size, planes.as_py()))
            count += size
            if count >= RECORDS_PER_BATCH:
                records = concat_records(buffer)
                buffer = []
                count = 0
                yield records
    if buffer:
        yield concat_records(buffer)


def concat_records(batches: Iterable[Records]) -> Records:
    """Concatenate batches of records in order."""
    return [np.concatenate(column) for column in zip(*batches)]


def _shuffle_strides(num_destinations: int) -> list[int]:
    """Return the number of destinations per bin for each shuffle stage."""
    strides = [1]
    while strides[0] * FAN_OUT < num_destinations:
        strides.insert(0, strides[0] * FAN_OUT)
    return strides


def _split(records: Records, stride: int) -> pa.RecordBatch:
    bins = records[0].astype(np.int64) // stride
    # The input spans at most FAN_OUT consecutive bins, so a narrow sort key suffices and sorts in one pass.
    order = np.argsort((bins % FAN_OUT).astype(np.uint16), kind="stable")
    bins, records = bins[order], [values[order] for values in records]
    starts = run_starts(bins)
    bounds = np.append(starts, len(bins))
    planes = [
        compress_records([values[start:end] for values in records])
        for start, end in pairwise(bounds.tolist())
    ]
    columns = [bins[starts], np.diff(bounds), pa.array(planes, pa.list_(pa.binary()))]
    return pa.record_batch(columns, names=["bin", "size", "planes"])


def _rebin_shuffle_blocks(stride: int, lanes: Iterator) -> Iterator[pa.RecordBatch]:
    return (
        _split(records, stride)
        for _, batches in lanes
        for records in iter_record_batches(batches)
    )
