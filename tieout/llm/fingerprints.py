"""Similarity digests based on statistically improbable features, following Roussev (2010).

Each sliding byte window is ranked by the rarity of its entropy class. A window is selected as a feature if it is the
rarest in enough of the neighbourhoods that contain it, so selection is local and unaffected by edits elsewhere.
Features are inserted into a sequence of small Bloom filters, and two digests are compared by their bit overlap in
excess of what is expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tieout.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_starts,
    make_text_udf,
    slice_text_batches,
)
from tieout.llm.documents import text_or_empty
from tieout.llm.words import hash_spans

WINDOW_BYTES = 32
NEIGHBOURHOOD_SIZE = 32
MIN_POPULARITY = 8
ENTROPY_CLASSES = 1000

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Bit overlap only counts if it exceeds the expected random overlap by this many standard deviations.
SIGNIFICANCE = 4

# Typical entropy class for prose. Classes become rarer with distance from this value.
_TYPICAL_ENTROPY_CLASS = 720

# Windows at or below this class are uninformative padding, such as a row of dashes.
_PADDING_CLASS = 100

# Windows are ranked in chunks that fit in the CPU cache.
_STRETCH = 1 << 16
_POSITION_BITS = 20
_FILTER_WORDS = FILTER_BITS // 64
_FILTER_PAIRS_PER_BATCH = 1 << 14
_FIXED_POINT = 1 << 20


def fingerprint(text: Column, entropy_ranks: Sequence[int] | None = None) -> Column:
    """Compute a text's similarity digest: serialized Bloom filters, about 1/16 of its size and at least 256 bytes.

    A text too short or repetitive to yield features is hashed as one feature. Null or empty text gives an empty digest.
    ``entropy_ranks`` can come from ``rank_entropy_classes``. Digests are only comparable if built with the same ranks.
    """
    return make_text_udf(
        lambda: partial(_compute_digests, _build_precedence_table(entropy_ranks)),
        "binary",
    )(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimate the fraction of features shared by two digests, from 0 to 1.

    Identical digests score 1, even if empty. A null digest is treated as empty and scores 0 against non-empty digests.
    """

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return _compute_similarities(left_digests, right_digests)

    return arrow_udf(compare, "double")(
        coalesce(left, lit(b"")), coalesce(right, lit(b""))
    )


def compare_versions(
    text: Column, *versions: Column, entropy_ranks: Sequence[int] | None = None
) -> Column:
    """Compute the ``fingerprint`` and ``likeness`` to ``text`` for the text itself and then each version, in one pass."""
    result_type = "array<struct<fingerprint: binary, likeness: double>>"
    return make_text_udf(
        lambda: partial(_compare_versions, _build_precedence_table(entropy_ranks)),
        result_type,
    )(text, *versions)


def rank_entropy_classes(docs: DataFrame, *, text_column: str = "text") -> list[int]:
    """Return the rank of each entropy class by its window count across the corpus, where 0 is the rarest."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in slice_text_batches(batches):
            for _, classes, is_within_text in _iter_entropy_chunks(
                *to_byte_buffers(batch["text"]), margin=0
            ):
                histogram += np.bincount(
                    classes[is_within_text], minlength=len(histogram)
                )
        yield pa.record_batch(
            {"class": np.arange(len(histogram)), "windows": histogram}
        )

    partial_counts = docs.select(text_or_empty(text_column).alias("text")).mapInArrow(
        count_windows, "class long, windows long"
    )
    window_counts = dict(partial_counts.groupBy("class").sum("windows").collect())
    sorted_classes = np.argsort(
        [window_counts.get(entropy, 0) for entropy in range(ENTROPY_CLASSES + 1)],
        kind="stable",
    )
    return np.argsort(sorted_classes).tolist()


def _build_precedence_table(entropy_ranks: Sequence[int] | None) -> np.ndarray:
    """Build a lookup table from entropy class to rank. Lower ranks are preferred, and the highest is never selected."""
    classes = np.arange(ENTROPY_CLASSES + 1)
    ranks = (
        ENTROPY_CLASSES - np.abs(classes - _TYPICAL_ENTROPY_CLASS)
        if entropy_ranks is None
        else np.array(entropy_ranks)
    )
    return np.where(classes > _PADDING_CLASS, ranks, ENTROPY_CLASSES + 1).astype(
        np.int32
    )


def _entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each window, scaled relative to the maximum possible entropy.

    Entropy is derived from the sum of c log c over a window's byte counts c. The sum is updated incrementally: only
    the terms for the incoming and outgoing bytes change, based on how often those bytes occur in between.
    """
    preceding_counts = np.zeros(len(data), np.uint8)
    following_counts = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        preceding_counts[distance:] += matches
        following_counts[:-distance] += matches
    counts = np.arange(WINDOW_BYTES + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    increments = np.diff(
        np.rint(terms / terms[-1] * ENTROPY_CLASSES * _FIXED_POINT)
    ).astype(np.int32)
    deltas = increments.take(preceding_counts)
    deltas[WINDOW_BYTES:] -= increments.take(following_counts[:-WINDOW_BYTES])
    return (
        ENTROPY_CLASSES
        - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] // _FIXED_POINT
    )


def _iter_entropy_chunks(
    data: np.ndarray, offsets: np.ndarray, margin: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, its windows' entropy classes, and a mask of the windows within a single text.
    Both arrays include up to ``margin`` extra windows on each side."""
    crosses_boundary = np.zeros(len(data) + 1, bool)
    crosses_boundary[
        np.maximum(offsets[offsets > 0, None] - np.arange(1, WINDOW_BYTES), 0)
    ] = True
    for start in range(0, len(data) - WINDOW_BYTES + 1, _STRETCH):
        margin_start = max(start - margin, 0)
        classes = _entropy_classes(
            data[margin_start : start + _STRETCH + margin + WINDOW_BYTES - 1]
        )
        yield start, classes, ~crosses_boundary[
            margin_start : margin_start + len(classes)
        ]


def _select_feature_starts(
    precedence: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows that have the leftmost minimum rank in enough single-text neighbourhoods."""
    feature_starts = [np.zeros(0, np.int64)]
    for start, classes, is_within_text in _iter_entropy_chunks(
        data, offsets, NEIGHBOURHOOD_SIZE
    ):
        # Rank windows that cross a text boundary as -1, which excludes every neighbourhood containing them.
        minima = np.where(
            is_within_text, precedence.take(classes), -1
        ) << _POSITION_BITS | np.arange(len(classes), dtype=np.int32)
        for power in range(NEIGHBOURHOOD_SIZE.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
        run_offsets = run_starts(minima)
        candidates = minima[
            run_offsets[np.diff(run_offsets, append=len(minima)) >= MIN_POPULARITY]
        ]
        rank, position = np.divmod(candidates.astype(np.int64), 1 << _POSITION_BITS)
        position += max(start - NEIGHBOURHOOD_SIZE, 0)
        feature_starts.append(
            position[
                (rank >= 0)
                & (rank <= ENTROPY_CLASSES)
                & (position // _STRETCH == start // _STRETCH)
            ]
        )
    return np.concatenate(feature_starts)


def _compute_digests(precedence: np.ndarray, texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(texts)
    starts = _select_feature_starts(precedence, data, offsets)
    text_sizes = np.diff(offsets)
    insert_positions = np.searchsorted(starts, offsets)
    featureless_rows = np.flatnonzero(
        (np.diff(insert_positions) == 0) & (text_sizes > 0)
    )
    sizes = np.insert(
        np.full(len(starts), WINDOW_BYTES),
        insert_positions[featureless_rows],
        text_sizes[featureless_rows],
    )
    starts = np.insert(
        starts, insert_positions[featureless_rows], offsets[featureless_rows]
    )
    hashes = hash_spans(data, starts, sizes)
    feature_offsets = np.searchsorted(starts, offsets)

    filter_offsets = sizes_to_offsets(
        -(-np.diff(feature_offsets) // FEATURES_PER_FILTER)
    )
    row_indices = offsets_to_row_indices(feature_offsets)
    filter_indices = (
        filter_offsets[row_indices]
        + (np.arange(len(starts)) - feature_offsets[row_indices]) // FEATURES_PER_FILTER
    )
    filters = np.zeros(filter_offsets[-1] * _FILTER_WORDS, np.uint64)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        np.bitwise_or.at(
            filters,
            filter_indices * _FILTER_WORDS + (bit >> 6).view(np.int64),
            np.uint64(1) << (bit & 63),
        )
    return to_binary_array(filters, filter_offsets * _FILTER_WORDS)


def _compute_similarities(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
    def unpack_digests(digests: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = to_byte_buffers(digests)
        filters = data.view(np.uint64).reshape(-1, _FILTER_WORDS)
        popcounts = np.bitwise_count(filters).sum(axis=1, dtype=float)
        return (
            (filters[start:end], popcounts[start:end])
            for start, end in pairwise((offsets * 8 // FILTER_BITS).tolist())
        )

    return pa.array(
        [
            _digest_similarity(*left, *right)
            for left, right in zip(
                unpack_digests(left_digests), unpack_digests(right_digests)
            )
        ],
        pa.float64(),
    )


def _digest_similarity(
    left: np.ndarray,
    left_popcounts: np.ndarray,
    right: np.ndarray,
    right_popcounts: np.ndarray,
) -> float:
    """Compute similarity from each filter's bit overlap with the other digest, capped at its own number of set bits.

    An insertion shifts features into the next filter, so overlap is summed over the best pair of adjacent filters.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    left_total = 0.0
    right_best = np.zeros(len(right))
    last_row = np.zeros((1, len(right)))
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        popcounts = left_popcounts[start : start + batch_size, None]
        overlap = np.bitwise_count(left[start : start + batch_size, None] & right).sum(
            axis=2
        )
        expected = popcounts * right_popcounts / FILTER_BITS
        max_overlap = np.minimum(popcounts, right_popcounts)
        excess = overlap - expected
        is_significant = (excess > SIGNIFICANCE * np.sqrt(expected)) & (
            overlap >= np.minimum(max_overlap, BITS_PER_FEATURE)
        )
        adjusted_overlap = np.divide(
            excess * max_overlap,
            max_overlap - expected,
            out=np.zeros_like(excess),
            where=is_significant,
        )
        adjacent_overlap = adjusted_overlap.copy()
        adjacent_overlap[:, 1:] += adjusted_overlap[:, :-1]
        left_total += np.minimum(adjacent_overlap, popcounts).max(axis=1).sum()
        right_best = np.maximum(
            right_best,
            (adjusted_overlap + np.concatenate([last_row, adjusted_overlap[:-1]])).max(
                axis=0
            ),
        )
        last_row = adjusted_overlap[-1:]
    return round(
        float(
            (left_total + np.minimum(right_best, right_popcounts).sum())
            / (left_popcounts.sum() + right_popcounts.sum())
        ),
        9,
    )


def _compare_versions(precedence: np.ndarray, *columns: pa.Array) -> pa.Array:
    num_rows = len(columns[0])
    encoded_texts = pa.concat_arrays(columns).dictionary_encode()
    digests = _compute_digests(precedence, encoded_texts.dictionary).take(
        encoded_texts.indices
    )
    similarities = [
        _compute_similarities(digests[:num_rows], digests[start : start + num_rows])
        for start in range(num_rows, len(digests), num_rows)
    ]
    versions = pa.StructArray.from_arrays(
        [digests, pa.concat_arrays([pa.repeat(1.0, num_rows), *similarities])],
        ["fingerprint", "likeness"],
    )
    row_major_indices = (
        np.arange(len(digests)).reshape(len(columns), num_rows).T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * len(columns), versions.take(row_major_indices)
    )
