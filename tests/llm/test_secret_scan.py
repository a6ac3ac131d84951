"""Test the secret scanner against a plain regex reference. All credentials and account numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from pyspark.sql.functions import lit

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, load_document_rows
from tests.support import assert_same_rows, plan_of
from tieout.llm.jobs import secret_spans
from tieout.llm.secret_scan import (
    BASE58,
    BASE62,
    GENERIC_KINDS,
    PUBLISHED_KINDS,
    find_secrets,
    redact_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_anchored_matching_agrees_with_full_regex_scan(spark):
    rng = random.Random(1)
    parts = "password ToKeN api_key apikey secret passwd ſecret toKen = : ' \" x İ 😀 AKIA akia".split()
    parts += [" ", "=", "\n", "abc123def456", "ABCDEFGH", "0" * 11]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(25))))
        for doc_id in range(4000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT + " secretoken=token=abcdef " + "f" * 50_000),
    ]
    secrets_df = find_secrets(documents(spark, rows), GENERIC_KINDS).select(
        "doc_id", "secrets"
    )
    assert_same_rows(
        secrets_df, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )
    assert {span[0] for _, text in rows for span in reference_secret_spans(text)} == {
        "assign",
        "access",
        "hex",
    }


def test_ignores_candidates_with_invalid_checksum(spark):
    body = "MadeUp" * 5
    wallet = bytes.fromhex("0488ade4") + bytes(42) + b"\x07" * 32
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    valid_secrets = {
        "registry_token": f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}",
        "wallet_key": encode_base_n(int.from_bytes(wallet), BASE58, 111),
        "card": "Card no. 4111 1111 1111 1111",
        "iban": "IBAN: GB82 WEST 1234 5698 7654 32",
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZS11cA==\n-----END TEST PRIVATE KEY-----",
    }
    cases = [
        (f"é {text} end", [(kind, 2, 2 + len(text))])
        for kind, text in valid_secrets.items()
    ]
    cases += [(f"é {text[:-1]}7 end", []) for text in valid_secrets.values()]
    secrets_df = find_secrets(
        documents(spark, enumerate(text for text, _ in cases)), PUBLISHED_KINDS
    )
    assert_same_rows(secrets_df.select("text", "secrets"), cases)


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    rows_with_secrets = [
        (1, f"😀 token = '{'a1' * 20}' and passwd:made-up"),
        (2, "a1" * 12),
    ]
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *rows_with_secrets]).withColumn(
        "chars", lit(-1)
    )
    redacted_df = redact_secrets(docs_df, length_column="chars", placeholder="<>")
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and plan_of(redacted_df).count("ArrowEvalPython") == 1
    )
    expected = [
        *[(*row, -1) for row in EDGE_CASE_ROWS],
        (1, "😀 <>' and <>", 12),
        (2, "<>", 2),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "chars"), expected)
    assert redact_secrets(documents(spark, []), length_column="absent").isEmpty()


def test_secret_spans_job_matches_reference(spark, medium_data):
    def build_expected_row(doc_id, text):
        spans = reference_secret_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind.name for span in spans) for kind in GENERIC_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_same_rows(
        secret_spans(spark, medium_data),
        [build_expected_row(*row) for row in load_document_rows(medium_data)],
    )
