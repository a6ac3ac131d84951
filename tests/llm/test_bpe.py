"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    load_document_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows, plan_of
from tieout.frames import create_local_frame
from tieout.llm.bpe import BpeCodec, decode, encode, load_vocabulary
from tieout.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, token_round_trip

TEXT_FRAGMENTS = [
    *" |  |\n|\t|\r\n|\xa0|\u2003|\u3000|\x85|\x1c|\0".split("|"),
    *"a B aaaaa ==== 's 'LL ' . , ! 1 23 é e\u0301 İ ΑΣ ÿ À 😀 中 < <|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
]


@pytest.fixture(params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return tokenizer_file(request.param)


def reference_round_trip(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (encoding.ids, tokenizer.decode(encoding.ids, skip_special_tokens=False))
        for encoding in encodings
    ]


def test_round_trip_matches_reference_on_whitespace_unicode_and_special_tokens(path):
    rng = random.Random(2)
    chars = [chr(code_point) for code_point in rng.sample(range(0xD800), 2000)]
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, rng.choice(chars)], k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    actual = pa.concat_arrays(
        list(BpeCodec(load_vocabulary(path)).round_trip(pa.array(texts)))
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == reference_round_trip(path, texts)


def test_handles_edge_case_rows_and_empty_input(spark, path):
    actual = decode(
        encode(documents(spark, EDGE_CASE_ROWS), path), path, text_column="decoded"
    )
    expected = reference_round_trip(path, [text for _, text in EDGE_CASE_ROWS])
    assert_same_rows(
        actual.select("doc_id", "ids", "decoded"),
        [(row[0], *result) for row, result in zip(EDGE_CASE_ROWS, expected)],
    )
    assert encode(documents(spark, []), path).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    df = create_local_frame(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([64, 172],)],
        "ids array<int>",
    )
    decoded = decode(df, tokenizer_file(BYTE_TOKENIZER)).select("text")
    assert_same_rows(decoded, [("",), ("",), ("ab",), ("a\ufffd",)])


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="pre_tokenizer"):
        load_vocabulary(tmp_path / "other.json")


def test_job_matches_reference_without_shuffle(spark, small_data):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*load_document_rows(small_data))
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        for doc_id, (ids, decoded) in zip(
            doc_ids, reference_round_trip(tokenizer_file(WORD_TOKENIZER), texts)
        )
    ]
    result = token_round_trip(spark, small_data)
    assert plan_of(result).count("ArrowEvalPython") == 1 and "Exchange" not in plan_of(
        result
    )
    assert_same_rows(result, expected)
