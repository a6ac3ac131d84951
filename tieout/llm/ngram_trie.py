"""Elias-Fano trie for one shard of an n-gram model, based on Pibiri and Venturini (2017).

Level k holds the sorted k-grams. The word ids of each context's children are offset by the last value stored before
them, so each level forms one monotone sequence, as do the pointers from one level to the next. Both are Elias-Fano
encoded, and probabilities are quantised to one byte. Each shard is one file, whose levels are used in place once
memory-mapped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tieout.llm.batches import sizes_to_offsets, run_starts
from tieout.llm.words import sliding_uint64_view
from tieout.sources.filesystem import arrow_location

# Padding key for n-grams that extend past the end of their text.
PAD = 0

# Code 0 means probability 0. The other codes span 1 to 1e-14, with finer log-scale resolution for large probabilities.
_LOG_RANGE = 14
CODE_VALUES = np.append(0.0, 10 ** (-_LOG_RANGE * np.linspace(0, 1, 255) ** 2))


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest one-byte code."""
    return (
        1 + np.rint(254 * np.sqrt(np.clip(-np.log10(probabilities) / _LOG_RANGE, 0, 1)))
    ).astype(np.uint8)


class EliasFano:
    """A sorted sequence stored in about 2 + log2(mean gap) bits per value: low bits packed, high bits as unary gaps.

    Shards are always queried in large batches, so the constructor decodes the high and low parts up front.
    """

    def __init__(self, encoded: np.ndarray):
        self.size, self.low_bits = encoded[:16].view("<i8").tolist()
        high_start = 16 + 8 * self._low_words(self.size, self.low_bits)
        self._highs = np.flatnonzero(
            np.unpackbits(encoded[high_start:]).view(bool)
        ) - np.arange(self.size)
        self._low_mask = (1 << self.low_bits) - 1
        self._lows = np.zeros(self.size, np.min_scalar_type(-self._low_mask - 1))
        # Eight low parts span a whole number of bytes, so every eighth one has a fixed byte stride and the same shift.
        for lane in range(8 if self.low_bits else 0):
            (byte_offset, shift), lows = (
                divmod(lane * self.low_bits, 8),
                self._lows[lane::8],
            )
            windows = sliding_uint64_view(encoded[16:high_start])[
                byte_offset :: self.low_bits
            ]
            lows[:] = windows[: len(lows)] >> shift & self._low_mask

    @classmethod
    def encode(cls, values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-negative, non-decreasing sequence as a byte array."""
        size = len(values)
        indices = np.arange(len(values))
        low_bits = min(max((int(values[-1]) // size).bit_length() - 1, 0), 56)
        highs = np.zeros((values[-1] >> low_bits) + size, bool)
        highs[(values >> low_bits) + indices] = True
        lows = (values & (1 << low_bits) - 1).view(np.uint64)
        word_idx = indices * low_bits >> 6
        shift = indices * low_bits & 63
        packed_lows = np.zeros(cls._low_words(size, low_bits), "<u8")
        starts = run_starts(word_idx)
        shift = shift.view(np.uint64)
        packed_lows[word_idx[starts]] = np.bitwise_or.reduceat(lows << shift, starts)
        overflow_idx = np.flatnonzero(shift > 64 - low_bits)
        packed_lows[word_idx[overflow_idx] + 1] |= (
            lows[overflow_idx] >> 64 - shift[overflow_idx]
        )
        header = np.array([size, low_bits], "<i8")
        return np.concatenate(
            [header.view(np.uint8), packed_lows.view(np.uint8), np.packbits(highs)]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices] << self.low_bits | self._lows[indices]

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``size`` if there is none.

        The high bits narrow the search to one bucket.
        """
        bucket_offsets = sizes_to_offsets(
            np.bincount(self._highs, minlength=self._highs[-1] + 2)
        )
        bucket = np.minimum(targets >> self.low_bits, len(bucket_offsets) - 2)
        positions = bucket_offsets[bucket]
        # Values within a bucket differ only in their low parts, so run a branchless binary search on those.
        target_lows = (targets & self._low_mask).astype(self._lows.dtype)
        target_idx = np.arange(len(targets))
        start = positions
        remaining = bucket_offsets[bucket + 1] - positions
        while len(active := np.flatnonzero(remaining > 0)):
            target_idx = target_idx[active]
            start = start[active]
            remaining = remaining[active]
            target_lows = target_lows[active]
            half = remaining >> 1
            is_below = self._lows[start + half] < target_lows
            start = start + is_below * (half + 1)
            remaining = (remaining - is_below) >> 1
            positions[target_idx] = start
        return positions

    @staticmethod
    def _low_words(size: int, low_bits: int) -> int:
        return size * low_bits // 64 + 2


class Trie:
    """An n-gram trie with absolute discounting, stored as named byte arrays.

    Words are 64-bit keys. Keys below ``numbered`` are used directly as ids; the rest get subsequent ids in key order.
    """

    def __init__(self, parts: Mapping[str, np.ndarray], num_direct_ids: int):
        self.parts, self.numbered = parts, num_direct_ids

    @classmethod
    def build(
        cls,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        num_direct_ids: int,
        global_counts: np.ndarray,
        discount: float,
    ) -> Trie:
        """Build a trie of the counted n-grams and all their prefixes, given one column of keys per position.

        First words with a key below ``len(global_counts)`` also start n-grams in other shards, so their total counts
        are passed in. For every other first word, and for every two-word prefix, this shard must hold all the n-grams.
        """
        hashed_keys = np.unique(
            np.concatenate(
                [keys[keys >= num_direct_ids] for keys in ngrams], dtype=np.uint64
            )
        )
        parts = {"hashed": hashed_keys.view(np.uint8)}
        trie = cls(parts, num_direct_ids)
        radix = num_direct_ids + len(hashed_keys)
        rows = np.arange(len(counts))
        nodes = np.zeros(len(counts), np.int64)
        context_counts = np.ones(1)
        for level, keys in enumerate(ngrams, 1):
            is_word = keys[rows] != PAD
            rows = rows[is_word]
            node_keys, nodes = np.unique(
                nodes[is_word] * radix + trie._ids(keys[rows]), return_inverse=True
            )
            (contexts, word_ids), node_counts = np.divmod(
                node_keys, radix
            ), np.bincount(nodes, counts[rows]).astype(np.int64)
            fan_outs = np.bincount(contexts, minlength=len(context_counts))
            pointers = sizes_to_offsets(fan_outs)
            gaps = np.diff(word_ids, prepend=0)
            first_child_idx = pointers[:-1][fan_outs > 0]
            gaps[first_child_idx] = word_ids[first_child_idx] + 1
            parts[f"pointers{level}"], parts[f"words{level}"] = map(
                EliasFano.encode, (pointers, sizes_to_offsets(gaps))
            )
            if level == 1:
                spans_shards = word_ids < len(global_counts)
                node_counts[spans_shards] = global_counts[word_ids[spans_shards]]
                parts["counts"] = EliasFano.encode(sizes_to_offsets(node_counts))
            else:
                parts[f"probabilities{level}"] = quantise(
                    (node_counts - discount) / context_counts[contexts]
                )
                parts[f"backoffs{level}"] = quantise(
                    discount * np.maximum(fan_outs, 1) / context_counts
                )
            context_counts = node_counts
        return trie

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the count of each n-gram's first word, followed by two quantised codes per subsequent word: the
        backoff weight of its context and its discounted probability given that context. Missing entries are 0.
        """
        size = len(ngrams[0])
        rows, nodes, results = np.arange(size), np.zeros(size, np.int64), []

        def append_result(values: np.ndarray) -> None:
            results.append(np.zeros(size, values.dtype))
            results[-1][rows] = values

        for level, keys in enumerate(ngrams, 1):
            if level > 1:
                append_result(self.parts[f"backoffs{level}"][nodes])
            matched_idx, nodes = self._descend(level, nodes, self._ids(keys[rows]))
            rows = rows[matched_idx]
            if level > 1:
                append_result(self.parts[f"probabilities{level}"][nodes])
            else:
                counts = EliasFano(self.parts["counts"])
                append_result(counts[nodes + 1] - counts[nodes])
        return results

    def fan_outs(self, key_limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word keys below ``key_limit`` and the number of distinct words after each in this shard."""
        words = EliasFano(self.parts["words1"])
        pointers = EliasFano(self.parts["pointers2"])
        nodes = np.arange(words.successor(np.array([key_limit + 1]))[0] - 1)
        return words[nodes + 1] - 1, pointers[nodes + 1] - pointers[nodes]

    def write(self, location: str) -> None:
        """Write the trie to an Arrow file with one column per part."""
        fs, path = arrow_location(location)
        fs.create_dir(path.rpartition("/")[0])
        columns = [
            pa.LargeListArray.from_arrays([0, len(part)], part)
            for part in self.parts.values()
        ]
        batch = pa.record_batch(columns, names=list(self.parts))
        with fs.open_output_stream(path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    @classmethod
    def open(cls, location: str, num_direct_ids: int) -> Trie:
        """Memory-map a stored trie, or read it if the filesystem doesn't support memory mapping."""
        fs, path = arrow_location(location)
        with fs.open_input_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        return cls(
            {name: batch[name].values.to_numpy() for name in batch.schema.names},
            num_direct_ids,
        )

    def _ids(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to word ids. Keys outside this shard's vocabulary get the highest id plus one."""
        hashed_keys = self.parts["hashed"].view(np.uint64)
        word_ids = keys.astype(np.int64)
        idx = np.flatnonzero(keys >= self.numbered)
        ranks = np.searchsorted(hashed_keys, keys[idx])
        word_ids[idx] = self.numbered + np.where(
            np.append(hashed_keys, np.uint64(PAD))[ranks] == keys[idx],
            ranks,
            len(hashed_keys),
        )
        return word_ids

    def _descend(
        self, level: int, contexts: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word among its context's children. Return the indices of the matches and their nodes."""
        words = EliasFano(self.parts[f"words{level}"])
        pointers = EliasFano(self.parts[f"pointers{level}"])
        targets = words[pointers[contexts]] + word_ids + 1
        positions = words.successor(targets)
        matched_idx = np.flatnonzero(positions <= pointers[contexts + 1])
        matched_idx = matched_idx[words[positions[matched_idx]] == targets[matched_idx]]
        return matched_idx, positions[matched_idx] - 1
