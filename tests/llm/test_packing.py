"""Test that packed sequences contain every token exactly once, with little padding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_document_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows, records
from tieout.frames import create_local_frame
from tieout.llm.jobs import BYTE_TOKENIZER, END_ID, SEQUENCE_TOKENS, packed_pieces
from tieout.llm.packing import (
    assemble_sequences,
    pack,
    shortest_pack_first,
    tokenize_and_chunk,
)


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def validated_sequence_lengths(placements, max_tokens) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous and fit in ``max_tokens``."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id] <= max_tokens - length
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_packing_plan_assigns_every_chunk_exactly_once(histogram):
    ranks, placements = [], []
    for (
        length,
        first_rank,
        num_rows,
        first_seq_id,
        per_seq,
        offset,
    ) in shortest_pack_first(histogram, 24):
        ranks += [(length, first_rank + i) for i in range(num_rows)]
        placements += [
            (first_seq_id + i // per_seq, offset + i % per_seq * length, length)
            for i in range(num_rows)
        ]
    assert_same_rows(
        ranks,
        [
            (length, rank)
            for length, count in histogram.items()
            for rank in range(count)
        ],
    )
    assert (
        sum(
            num_tokens <= 12
            for num_tokens in validated_sequence_lengths(placements, 24)
        )
        <= 1
    )


def test_packing_plan_size_does_not_grow_with_chunk_counts():
    assert (
        len(list(shortest_pack_first({1500: 10**12, 500: 10**12, 7: 10**14}, 2048)))
        < 12
    )


def test_packing_and_assembly_handle_edge_case_rows_and_skewed_lengths(
    spark, either_size
):
    rows = [*EDGE_CASE_ROWS, *[(7, "the same row again")] * 400]
    chunks = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file(BYTE_TOKENIZER), 1000, END_ID
    )
    packed = pack(
        chunks.selectExpr("*", "0 AS rows", "0 AS place", "0 AS offset"), 1000
    )
    assert_same_rows(packed.select(*chunks.columns), expected_pieces(rows, 1000))
    lengths = validated_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect(), 1000
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed, 1000, pad_id=258))
    }
    for chunk in records(packed):
        sequence = sequences[chunk["sequence_id"]]
        assert sequence["ids"].startswith(chunk["ids"], 4 * chunk["offset"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(chunk["offset"])]
            == chunk["doc_id"]
        )
    for sequence_id, length in enumerate(lengths):
        assert np.frombuffer(sequences[sequence_id]["ids"], "<u4")[
            length:
        ].tolist() == [258] * (1000 - length)


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, start long, length long"
    assert pack(create_local_frame(spark, [], schema), 8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_local_frame(
                spark, [(1, 0, length) for length in (None, 0, 8, 9)], schema
            ),
            8,
        )


def test_job_preserves_all_tokens_with_under_one_percent_padding(spark, medium_data):
    packed = packed_pieces(spark, medium_data)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(
            load_document_rows(medium_data), SEQUENCE_TOKENS
        )
    ]
    assert_same_rows(
        packed.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"), expected
    )
    lengths = validated_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect(), SEQUENCE_TOKENS
    )
    assert sum(lengths) > 0.99 * SEQUENCE_TOKENS * len(lengths)
