"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

A signature stores 16 bits of each MinHash value (Li and König, 2010). Two signatures differ at a given position with
probability at most one minus the Jaccard similarity. When split into m chunks, two signatures that differ in fewer than
2m positions must have a chunk with at most one mismatch (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore
indexed once per position, with that position omitted, which guarantees that every such pair shares an index key.

Signatures that share a key are compared in full. Those connected within the Hamming radius form a candidate component,
within which edges are verified against the full shingle sets. Both steps return spanning forests rather than all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    substring,
    to_json,
    xxhash64,
)

from tieout.frames import with_row_id
from tieout.functions.columns import column
from tieout.llm.batches import (
    change_mask,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    small_batches,
    make_text_udf,
)
from tieout.llm.documents import filter_kept_documents, row_key, dedup_sort_key
from tieout.llm.linking import BlockConfig, find_spanning_edges
from tieout.llm.words import chain, mix64, hash_words
from tieout.operators.graph import connected_components
from tieout.operators.sieve import apply_bloom_filter
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

DEFAULT_SIMILARITY = 0.8
DEFAULT_SHINGLE_WORDS = 5

_SYMBOL_DTYPE = np.dtype("<u2")
_SHINGLE_DTYPE = np.dtype("<u8")
_SHINGLES_PER_BATCH = 1024

# Nearly all index keys are distinct, so a task's aggregation state holds about one entry per input key.
_KEYS_PER_TASK = 400_000

# Similarities are compared as integer millionths so that a pair exactly at the threshold matches.
_MILLION = 1_000_000

# Shingles found in more than this fraction of a tile's sets are stored in a dense matrix instead of posting lists.
_COMMON_SHINGLE_FRACTION = 1 / 8


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout for multi-index hashing: ``chunks`` chunks of ``width`` MinHash values each."""

    chunks: int
    width: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-5, max_length: int = 128
    ) -> MultiIndex:
        """Return the most selective layout whose false negative rate at ``similarity`` is at most ``miss_rate``."""
        layouts = (
            cls(chunks, width)
            for width in range(16, 1, -1)
            for chunks in range(1, max_length // width + 1)
        )
        for layout in layouts:
            if layout.miss_rate(similarity) <= miss_rate:
                return layout
        raise ValueError(
            f"{max_length} minima are too few for a similarity of {similarity}"
        )

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair of signatures is guaranteed to be found."""
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have signatures further apart than the radius."""
        return sum(
            math.comb(self.length, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.length - distance)
            for distance in range(self.radius + 1, self.length + 1)
        )

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return one ``key`` per ``node`` and ``signature`` position, hashing the chunk with that position omitted."""
        itemsize = _SYMBOL_DTYPE.itemsize
        position = col("error")
        prefix_len = position % self.width
        prefix = substring(
            "signature", (position - prefix_len) * itemsize + 1, prefix_len * itemsize
        )
        suffix = substring(
            "signature",
            (position + 1) * itemsize + 1,
            (self.width - 1 - prefix_len) * itemsize,
        )
        exploded = signatures.withColumn(
            "error", explode(sequence(lit(0), lit(self.length - 1)))
        )
        return exploded.select("node", xxhash64(position, prefix, suffix).alias("key"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = DEFAULT_SIMILARITY,
    *,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: MultiIndex | None = None,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, which is a connected component of matching texts.

    Two texts match if the Jaccard similarity of their word shingle sets is at least ``similarity``. Texts are split on
    ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words produces a single shingle. A
    text with no words has no shingles and matches only duplicates of its own row.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster), ``kept`` and
    ``row_key``. Exactly one row per cluster is kept.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    index = index or MultiIndex.for_similarity(similarity)
    texts = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        column(text_column).alias("text"),
    )
    with small_batches(docs.sparkSession):
        return _compute_dedup_decisions(texts, similarity, shingle_words, index, blocks)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = DEFAULT_SIMILARITY,
    *,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged."""
    columns = {"id_column": id_column, "text_column": text_column}
    return filter_kept_documents(
        docs,
        find_near_duplicates(docs, similarity, shingle_words=shingle_words, **columns),
        **columns,
    )


def _compute_dedup_decisions(
    texts: DataFrame,
    similarity: float,
    shingle_words: int,
    index: MultiIndex,
    blocks: BlockConfig,
) -> DataFrame:
    sketches = materialize(_sketch_rows(texts, shingle_words, index))
    # Collapse rows with identical shingle sets into one node, so exact duplicates add no cost to the search.
    nodes = sketches.groupBy("set_digest").agg(
        F.min(dedup_sort_key(col("row_key"), col("row"))).alias("senior"),
        *(first(name).alias(name) for name in ("row_key", "n_shingles", "signature")),
    )
    nodes = materialize(nodes.withColumn("node", col("senior.row")))

    candidate_components = _find_candidate_components(
        nodes.where("n_shingles > 0"), index, blocks
    )
    members = materialize(
        nodes.select("node", "row_key", "n_shingles").join(candidate_components, "node")
    )
    candidate_texts = (
        apply_bloom_filter(texts, members, "row_key")
        .dropDuplicates(["row_key"])
        .join(members, "row_key")
    )
    shingle_udf = make_text_udf(
        lambda: partial(_serialise_shingle_sets, shingle_words), "binary"
    )
    payloads = materialize(
        candidate_texts.select("node", shingle_udf(col("text")).alias("payload"))
    )
    members = members.selectExpr(
        "component AS group", "node", f"n_shingles * {_SHINGLE_DTYPE.itemsize} AS bytes"
    )
    clusters = connected_components(
        find_spanning_edges(
            members, payloads, partial(_make_jaccard_predicate, similarity), blocks
        )
    )

    clustered = materialize(
        nodes.select("node", "set_digest", "senior").join(clusters, "node")
    )
    survivors = lookup_join(
        clustered,
        clustered.groupBy("component").agg(F.min("senior").alias("keeper")),
        ["component"],
    )
    survivors = nodes.join(
        survivors.select("set_digest", "keeper"), "set_digest", "left"
    )
    survivors = materialize(
        survivors.select("set_digest", coalesce("keeper", "senior").alias("keeper"))
    )
    return lookup_join(
        sketches.drop("signature"), survivors, ["set_digest"], "inner"
    ).select(
        col("row_key.id").alias("doc_id"),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("row") == col("keeper.row")).alias("kept"),
        "row_key",
    )


def _sketch_rows(texts: DataFrame, shingle_words: int, index: MultiIndex) -> DataFrame:
    sketch_type = "struct<n_shingles: long, set_digest: binary, signature: binary>"
    sketch_udf = make_text_udf(
        lambda: partial(_compute_minhash_sketches, shingle_words, index.length),
        sketch_type,
    )
    sketches = texts.select("row_key", sketch_udf(col("text")).alias("sketch")).select(
        "row_key", "sketch.*"
    )
    fallback_digest = to_json("row_key").cast("binary")
    return with_row_id(
        sketches.withColumn("set_digest", coalesce("set_digest", fallback_digest)),
        "row",
    )


def _find_candidate_components(
    nodes: DataFrame, index: MultiIndex, blocks: BlockConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a neighbour within the Hamming radius."""
    keys = index.keys(nodes)
    shared_keys = _find_shared_keys(nodes, index)
    # Near duplicates collide on most of their keys, so deduplicate buckets that have the same members.
    buckets = materialize(
        shared_keys.groupBy("size", "first", "all")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    members = lookup_join(
        materialize(apply_bloom_filter(keys, buckets, "key")),
        buckets,
        ["key"],
        "left_semi",
    )
    members = members.selectExpr(
        "key AS group", "node", f"{index.length * _SYMBOL_DTYPE.itemsize} AS bytes"
    )
    signatures = nodes.select("node", col("signature").alias("payload"))
    return connected_components(
        find_spanning_edges(
            members, signatures, partial(_make_hamming_predicate, index.radius), blocks
        )
    )


def _find_shared_keys(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return each ``key`` shared by multiple nodes, with their count (``size``), min (``first``) and hash (``all``)."""
    # Each signature explodes into about a hundred keys, so size partitions by output keys rather than input bytes.
    num_partitions = nodes.count() * index.length // _KEYS_PER_TASK + 1
    keys = index.keys(
        nodes.select("node", "signature").repartition(num_partitions, "node")
    )
    aggs = [
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("all"),
    ]
    return keys.groupBy("key").agg(*aggs).where("size > 1")


def _shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that short texts still produce one shingle and no shingle spans two texts.
    starts = offsets[:-1] + (shingle_words - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes) + (shingle_words - 1) * len(word_counts), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = word_hashes
    shingles = padded
    for shift in range(1, shingle_words):
        shingles = chain(shingles[:-1], padded[shift:])
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    sorted_shingles = [
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return [hashes[change_mask(hashes)] for hashes in sorted_shingles]


def _serialise_shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [shingles.tobytes() for shingles in _shingle_sets(shingle_words, texts)],
        pa.binary(),
    )


def _compute_minhash_sketches(
    shingle_words: int, length: int, texts: pa.Array
) -> pa.Array:
    # The hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(length, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
    )

    def compute_sketch(shingles: np.ndarray) -> tuple[int, bytes | None, bytes | None]:
        if not len(shingles):
            return 0, None, None
        hashes32 = shingles.astype(np.uint32)
        minhashes = np.full(length, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            np.minimum(
                minhashes,
                (multipliers * hashes32[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=minhashes,
            )
        return (
            len(shingles),
            hashlib.sha256(shingles).digest()[:16],
            minhashes.astype(_SYMBOL_DTYPE).tobytes(),
        )

    sketch_type = pa.struct(
        {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
    )
    return pa.array(
        [compute_sketch(shingles) for shingles in _shingle_sets(shingle_words, texts)],
        sketch_type,
    )


def _make_hamming_predicate(
    radius: int, data: np.ndarray, offsets: np.ndarray
) -> Callable[[int], np.ndarray]:
    signatures = np.ascontiguousarray(
        data.view(_SYMBOL_DTYPE).reshape(len(offsets) - 1, -1).T
    )
    return (
        lambda member: (signatures != signatures[:, member, None]).sum(
            axis=0, dtype=np.uint16
        )
        <= radius
    )


def _make_jaccard_predicate(
    similarity: float, data: np.ndarray, offsets: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Build a predicate that tests one set against all sets by exact Jaccard similarity.

    Intersections are counted with a dense matrix for common shingles and posting lists for the rest.
    """
    offsets = offsets // _SHINGLE_DTYPE.itemsize
    sizes = np.diff(offsets)
    set_ids = offsets_to_row_indices(offsets)
    _, shingle_ids, doc_freqs = np.unique(
        data.view(_SHINGLE_DTYPE), return_inverse=True, return_counts=True
    )
    is_common = doc_freqs > max(1, _COMMON_SHINGLE_FRACTION * len(sizes))
    common_mask = is_common[shingle_ids]
    is_rare = (doc_freqs > 1) & ~is_common
    matrix = np.zeros(
        (len(sizes), is_common.sum()),
        np.float32 if sizes.max() < 1 << 24 else np.float64,
    )
    matrix[set_ids[common_mask], np.cumsum(is_common)[shingle_ids[common_mask]] - 1] = 1
    rare_idx = np.flatnonzero(is_rare[shingle_ids])
    postings = set_ids[rare_idx[np.argsort(shingle_ids[rare_idx])]]
    posting_offsets = sizes_to_offsets(doc_freqs * is_rare)

    def is_similar(member: int) -> np.ndarray:
        query_ids = shingle_ids[offsets[member] : offsets[member + 1]]
        query_ids = query_ids[is_rare[query_ids]]
        overlap = np.bincount(
            postings[concat_ranges(posting_offsets[query_ids], doc_freqs[query_ids])],
            minlength=len(sizes),
        )
        overlap += (matrix @ matrix[member]).astype(np.int64)
        return _MILLION * overlap >= round(_MILLION * similarity) * (
            sizes + sizes[member] - overlap
        )

    return is_similar
