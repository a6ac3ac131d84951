"""Byte-pair encoding (BPE) and decoding that reads ``tokenizers`` vocabulary files and matches that library's output.

Each task deduplicates the words in a batch and concatenates them into one linked list of symbols. An index maps each
mergeable pair to its positions. Merges are applied in ascending rank order, vectorised across all positions of the
pair, and newly formed pairs are added to the index.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Tokenizer

from tieout.functions.columns import column
from tieout.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_byte_buffers,
    split_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    make_text_udf,
)
from tieout.llm.words import is_space

# Bytes of text per pair index. Words are deduplicated, so larger batches cost less per byte.
INDEX_BYTES = 24 << 20

# Pre-tokenizer regex for vocabularies with an end-of-word suffix. Byte-level ones use a built-in regex.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SUPPORTED_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLOSING_PUNCTUATION = b".,;:!?"
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_MERGED = -1


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    text_column: str = "text",
    ids_column: str = "ids",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add a column of token IDs matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    No truncation, padding or shuffle is performed. Null or empty text produces an empty array, and special token
    strings in the text are encoded as those tokens. If ``decoded_column`` is set, the IDs are decoded in the same pass.
    """
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )
    if decoded_column is None:
        encode_udf = make_text_udf(
            lambda: BpeCodec(vocabulary.value).encode, "array<int>", INDEX_BYTES
        )
        return docs_df.withColumn(ids_column, encode_udf(column(text_column)))
    return_type = "struct<ids: array<int>, decoded: string>"
    result = make_text_udf(
        lambda: BpeCodec(vocabulary.value).round_trip, return_type, INDEX_BYTES
    )(column(text_column))
    return docs_df.withColumns(
        {ids_column: result["ids"], decoded_column: result["decoded"]}
    )


def decode(
    df: DataFrame,
    tokenizer_file: str,
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add a column of decoded text matching ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    Null and unknown IDs are skipped. A null array decodes to an empty string.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(BpeCodec(vocabulary.value).decode, batches)

    return df.withColumn(
        text_column,
        decode_udf(coalesce(column(ids_column), array()).cast("array<long>")),
    )


def load_vocabulary(tokenizer_file: str) -> dict:
    """Load a tokenizer file into lookup arrays. Raises ``ValueError`` unless it is a supported byte-level BPE."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _check_supported(config)
    model = config["model"]
    alphabet = _bytes_to_unicode()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = {**model["vocab"], **special_tokens}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    merge_rank_by_id = np.full(max(ids.values()) + 1, -1)
    merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
    if (merge_rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise ValueError("Every merge must rank after those that make its parts")
    id_to_token = [""] * len(merge_rank_by_id)
    for token, token_id in ids.items():
        id_to_token[token_id] = token
    normalisers = _get_stage_steps(config["normalizer"])
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"])
    return {
        "merges": merges,
        "names": id_to_token,
        "specials": special_tokens,
        "byte_ids": np.array([ids[char] for char in alphabet], np.int32),
        "last_byte_ids": np.array(
            [ids[char + (model["end_of_word_suffix"] or "")] for char in alphabet],
            np.int32,
        ),
        "lower_case": {"type": "Lowercase"} in normalisers,
        "keeps_spaces": pre_tokenizers[0]["type"] == "ByteLevel",
        "decodes_bytes": config["decoder"] is not None,
        "splitter": json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        ),
    }


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


def _check_supported(config: dict) -> None:
    """Reject unsupported tokenizer settings. The boundaries in ``_split_into_chunks`` are safe only for these ones."""
    model = config["model"]
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"])
    steps = [
        tuple(map(step.get, ("type", "use_regex", "add_prefix_space", "pattern")))
        for step in pre_tokenizers
    ]
    byte_level_steps = [("ByteLevel", True, False, None)]
    word_end_steps = [
        ("Split", None, None, {"Regex": WORD_END_PATTERN}),
        ("ByteLevel", False, False, None),
    ]
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "normalizer": all(
            step in _SUPPORTED_NORMALISERS
            for step in _get_stage_steps(config["normalizer"])
        ),
        "pre_tokenizer": steps in (byte_level_steps, word_end_steps),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added_tokens": all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [
        name for name, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"Unsupported tokenizer settings: {', '.join(unsupported)}")


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100 onwards."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(fallback_chars)
        for byte in range(256)
    ]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at context-independent word boundaries and return the chunks and the chunk count per text."""
    data, offsets = to_byte_buffers(texts)
    is_ascii_space = is_space(data)
    # These UTF-8 lead bytes cover all non-ASCII whitespace characters.
    maybe_space = is_ascii_space | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    # A special token ends the preceding segment, so whitespace splits differently before it than before a word.
    is_last_space = is_ascii_space[:-1] & ~maybe_space[1:] & (data[1:] != ord("<"))
    is_last_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    lower = data[:-1] | 0x20
    next_is_punct = np.logical_or.reduce(
        [data[1:] == mark for mark in _CLOSING_PUNCTUATION]
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_last_space
    is_split[1:-1] |= (is_last_space & (data[:-1] != 0x20)) | (
        (lower >= ord("a")) & (lower <= ord("z")) & next_is_punct
    )
    is_split[offsets] = True
    chunk_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, chunk_offsets), np.diff(
        np.searchsorted(chunk_offsets, offsets)
    )


class BpeCodec:
    """Encodes and decodes Arrow arrays within a task, using a vocabulary from ``load_vocabulary``."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.splitter = Tokenizer.from_str(vocabulary["splitter"])
        self.to_bytes = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        self.special = re.compile(
            f"({'|'.join(map(re.escape, vocabulary['specials'])) or '(?!)'})"
        )
        token_to_bytes = self._bytes_of if vocabulary["decodes_bytes"] else str.encode
        self.spellings = pa.array(
            [token_to_bytes(token) for token in vocabulary["names"]], pa.binary()
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode texts as token IDs, yielding one list array per slice."""
        sizes = np.diff(to_byte_buffers(texts)[1])
        slices = [
            _split_into_chunks(texts[start:end])
            for start, end in split_by_size(sizes, SLICE_BYTES)
        ]
        dict_encoded = (
            pa.chunked_array([chunks for chunks, _ in slices])
            .dictionary_encode()
            .combine_chunks()
        )
        counts = [count for _, count in slices]
        del slices
        ids, id_offsets = self._encode_distinct(
            dict_encoded.dictionary.cast(pa.string())
        )
        id_counts = np.diff(id_offsets)
        indices = dict_encoded.indices.to_numpy()
        for count, (start, end) in zip(
            counts, pairwise(sizes_to_offsets([count.sum() for count in counts]))
        ):
            chunk_idx = indices[start:end]
            offsets = sizes_to_offsets(id_counts[chunk_idx])[sizes_to_offsets(count)]
            yield pa.ListArray.from_arrays(
                offsets, ids[concat_ranges(id_offsets[chunk_idx], id_counts[chunk_idx])]
            )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_idx = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(self.spellings)))
        offsets = np.searchsorted(
            valid_idx, sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(flat_ids[valid_idx])
        )
        joined = pc.binary_join(
            token_bytes, b"" if self.vocabulary["decodes_bytes"] else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> Iterator[pa.Array]:
        return (
            pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])
            for ids in self.encode(texts)
        )

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct chunks and return the flattened token IDs and per-chunk offsets."""
        words = self._words(chunks)
        data, offsets = to_byte_buffers(words.values)
        symbols = self.vocabulary["byte_ids"][data]
        symbols[offsets[1:] - 1] = self.vocabulary["last_byte_ids"][
            data[offsets[1:] - 1]
        ]
        for token, token_id in self.vocabulary["specials"].items():
            starts = offsets[
                pc.indices_nonzero(pc.equal(words.values, token.encode())).to_numpy()
            ]
            symbols[starts[:, None] + np.arange(len(token.encode()))] = _MERGED
            symbols[starts] = token_id
        _PairIndex(self.vocabulary["merges"], symbols, offsets).apply_merges()
        is_token = symbols != _MERGED
        return (
            symbols[is_token],
            sizes_to_offsets(is_token)[offsets[words.offsets.to_numpy()]],
        )

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's normalised words as bytes. Most chunks are one plain word and skip the pre-tokenizer."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        plain_chunks = chunks.filter(is_plain)
        plain_chunks = (
            pc.utf8_lower(plain_chunks)
            if self.vocabulary["lower_case"]
            else plain_chunks
        )
        plain_chunks = (
            plain_chunks
            if self.vocabulary["keeps_spaces"]
            else pc.ascii_ltrim(plain_chunks, " ")
        )
        plain_words = pa.ListArray.from_arrays(
            np.arange(len(plain_chunks) + 1), plain_chunks.cast(pa.binary())
        )
        split_words = [
            list(self._split(chunk))
            for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
        ]
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        original_order = (
            np.where(
                plain_mask,
                np.cumsum(plain_mask),
                len(plain_chunks) + np.cumsum(~plain_mask),
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_words, pa.array(split_words, plain_words.type)]
        ).take(original_order)

    def _split(self, chunk: str) -> Iterator[bytes]:
        normaliser = self.splitter.normalizer
        pre_tokenizer = self.splitter.pre_tokenizer
        for i, part in enumerate(self.special.split(chunk)):
            if i % 2:
                yield part.encode()
            elif part:
                words = pre_tokenizer.pre_tokenize_str(
                    part if normaliser is None else normaliser.normalize_str(part)
                )
                yield from (self._bytes_of(word) for word, _ in words)

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self.to_bytes).encode("latin-1")


class _PairIndex:
    """Indexes the positions of mergeable symbol pairs in concatenated words. Merges modify ``symbols`` in place."""

    def __init__(
        self, merges: np.ndarray, symbols: np.ndarray, word_offsets: np.ndarray
    ):
        self.merges, self.symbols = merges, symbols
        pair_codes = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(pair_codes)
        self.codes = np.append(pair_codes[self.ranks], np.iinfo(np.int64).max)
        self.next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.next[word_offsets[1:] - 1] = self.previous[word_offsets[:-1]] = -1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols), SLICE_BYTES):
            self._add_pairs(
                start + np.flatnonzero(self.next[start : start + SLICE_BYTES] >= 0)
            )

    def apply_merges(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            left_id, right_id, merged_id = self.merges[rank].tolist()
            positions = np.concatenate(self.positions.pop(rank), dtype=np.intp)
            # Skip stale entries, which stay in the index when an adjacent merge consumes one of their symbols.
            positions = positions[
                (self.symbols[positions] == left_id)
                & (self.symbols[self.next[positions]] == right_id)
            ]
            if len(positions):
                self._merge(
                    self._leftmost(positions) if left_id == right_id else positions,
                    merged_id,
                )

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_pos = self.next[positions]
        next_pos = self.next[right_pos]
        self.symbols[positions], self.symbols[right_pos], self.next[positions] = (
            merged_id,
            _MERGED,
            next_pos,
        )
        non_final = positions[next_pos >= 0]
        self.previous[self.next[non_final]] = non_final
        prev_pos = self.previous[positions]
        self._add_pairs(
            np.concatenate(
                [
                    non_final,
                    prev_pos[(prev_pos >= 0) & (self.symbols[prev_pos] != merged_id)],
                ]
            )
        )

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs by keeping every other position in each run of a repeated symbol."""
        positions = np.sort(positions)
        idx = np.arange(len(positions))
        starts = np.maximum.accumulate(
            np.where(
                np.append(False, self.next[positions[:-1]] == positions[1:]), 0, idx
            )
        )
        return positions[(idx - starts) % 2 == 0]

    def _add_pairs(self, positions: np.ndarray) -> None:
        pair_codes = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.next[positions]]
        )
        code_idx = self.codes.searchsorted(pair_codes)
        is_mergeable = self.codes[code_idx] == pair_codes
        entries = self.ranks[code_idx[is_mergeable]] << 32 | positions[is_mergeable]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(positions[start:end])
