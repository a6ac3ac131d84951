"""Pack token ids into sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of chunk lengths alone, whose size is bounded by the sequence length.
It specifies how many chunks of each length go into which sequences. Chunks are then joined to the plan by their rank
among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    when,
)

from tieout.frames import create_local_frame
from tieout.functions.columns import column
from tieout.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tieout.llm.bpe import INDEX_BYTES, BpeCodec, load_vocabulary
from tieout.llm.documents import text_or_empty
from tieout.llm.ranks import join_by_rank
from tieout.sources.staging import materialize

ID_BYTES = 4

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLAN_SCHEMA = "length long, first_rank long, rows long, first_sequence long, per_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of ``max_tokens`` plus any remainder.

    Each chunk has ``doc_id``, its ``start`` offset in the document, its ``length``, the document's ``doc_tokens`` and
    its ``ids`` as little-endian uint32 values. A null or empty text produces one chunk containing only ``end_id``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_file)
    )
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(
        partial(_tokenize_and_chunk_batches, vocabulary, max_tokens, end_id),
        _CHUNK_SCHEMA,
    )


def pack(chunks: DataFrame, max_tokens: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based with no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``max_tokens``; any other length raises
    ``ValueError``. Duplicate chunks are packed separately. All columns are materialized and shuffled once, so drop
    unneeded ones first.
    """
    staged = materialize(
        chunks.select("length", "doc_id", "start", struct("*").alias("piece"))
    )
    lengths = staged.select(
        when(col("length").between(1, max_tokens), col("length")).alias("length")
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {max_tokens}"
        )
    plan = create_local_frame(
        chunks.sparkSession, shortest_pack_first(histogram, max_tokens), _PLAN_SCHEMA
    )
    assigned = col("piece").withField(
        "sequence_id", expr("first_sequence + place DIV per_sequence")
    )
    assigned = assigned.withField(
        "offset", expr("first_offset + place % per_sequence * length")
    )
    return (
        join_by_rank(staged, "length", ["doc_id", "start"], plan)
        .select(assigned.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``max_tokens``, its unpadded ``length``, and the
    ``offsets`` and ``doc_ids`` of its chunks, from which an attention mask can be built.
    """
    # The collected list is bounded: a sequence has at most max_tokens chunks.
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids, ID_BYTES * max_tokens, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
        "length",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> Iterator[tuple]:
    """Yield packing plan steps, assigning the longest chunks first to the sequences with the fewest tokens.

    Sequences with the same chunk lengths are tracked as one pattern: (tokens used, first sequence id, sequence count).
    Each step extends a whole pattern or splits it in two, so the running time doesn't grow with the counts.
    """
    patterns: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            if patterns and patterns[0][0] + length <= max_tokens:
                used_tokens, first_sequence, count = heapq.heappop(patterns)
                per_sequence = 1
                num_extended = min(count, remaining)
                if num_extended < count:
                    heapq.heappush(
                        patterns,
                        (
                            used_tokens,
                            first_sequence + num_extended,
                            count - num_extended,
                        ),
                    )
            else:
                # A new sequence remains the shortest for as long as it has room for another chunk of this length.
                per_sequence = min(max_tokens // length, remaining)
                used_tokens = 0
                first_sequence = num_sequences
                num_extended = remaining // per_sequence
                num_sequences += num_extended
            yield length, total - remaining, num_extended * per_sequence, first_sequence, per_sequence, used_tokens
            remaining -= num_extended * per_sequence
            heapq.heappush(
                patterns,
                (used_tokens + per_sequence * length, first_sequence, num_extended),
            )


def _tokenize_and_chunk_batches(
    vocabulary: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = BpeCodec(vocabulary.value)
    for batch in slice_text_batches(batches, INDEX_BYTES):
        row_offset = 0
        for encoded in codec.encode(batch["text"]):
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy().astype("<u4"), offsets[1:], end_id
            )
            doc_tokens = np.diff(offsets) + 1
            counts = -(-doc_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            starts = max_tokens * concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, max_tokens)
            doc_ids = batch["doc_id"].take(row_offset + doc_idx)
            chunk_bytes = to_binary_array(token_ids, sizes_to_offsets(lengths))
            columns = [doc_ids, starts, lengths, doc_tokens[doc_idx], chunk_bytes]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )
            row_offset += len(encoded)
