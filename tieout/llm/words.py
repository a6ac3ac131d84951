"""Vectorized 64-bit hashing of words and n-grams over batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.batches import to_byte_buffers, sizes_to_offsets, concat_ranges

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def chain(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's prefix and last item into a hash of the whole sequence."""
    return mix64(earlier * _GOLDEN_GAMMA + later)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is ``data[i:i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span in 8-byte blocks."""
    blocks = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        tail_counts = (sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_counts)
        tail_blocks = (
            blocks[starts[span_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            chain(mix64(tail_blocks), byte_offsets.astype(np.uint64)),
            sizes_to_offsets(tail_counts)[:-1],
        )
    return mix64(hashes)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values in ``mask``, split at text boundaries. Return starts, sizes and per-text run offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    last_indices = np.flatnonzero(mask & ~continues_run[1:])
    return starts, last_indices + 1 - starts, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash whitespace-delimited words after ASCII lower-casing. Return the hashes and per-text offsets into them."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    starts, sizes, word_offsets = find_runs(~is_space(data), offsets)
    return hash_spans(data, starts, sizes), word_offsets
