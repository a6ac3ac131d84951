"""Tests for JSON payload parsing and validation. The malformed payloads are synthetic."""

from __future__ import annotations

from tests.support import assert_same_rows
from tieout.frames import create_local_frame
from tieout.functions.payloads import is_json_object, parse_payload, get_payload_value


def test_parse_payload_allows_duplicate_keys_and_rejects_malformed_json(spark):
    expected = [
        ('{"source_path":"a"}', True, "a"),
        ('{"source_path":"a","metadata":{"k":1,"k":2}}', True, "a"),
        ('{"source_path":"a","source_path":"b"}', True, "b"),
        ('{"source_path":3}', True, None),
        ('{"source_path":"a"} and more', False, None),
        ('{"source_path":"a"},{}', False, None),
        ('{"source_path":"a"', False, None),
        ("", False, None),
        (None, False, None),
    ]
    payloads_df = create_local_frame(
        spark, [row[:1] for row in expected], "payload string"
    )
    parsed_df = payloads_df.withColumn("document", parse_payload(spark))
    source_path = get_payload_value("document", "source_path", "string").alias(
        "source_path"
    )
    assert_same_rows(
        parsed_df.select(
            "payload", is_json_object("document").alias("is_object"), source_path
        ),
        expected,
    )
