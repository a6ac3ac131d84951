"""Test that compression shrinks exports without losing records. The statement and ledger data are synthetic."""

from __future__ import annotations

import gzip
import json

from tests.support import assert_same_rows
from tieout import load_data
from tieout.plans.exports.jobs import results_export
from tieout.sources.exports import EXPORT_FORMATS
from tieout.sources.files import conform_to_schema
from tieout.sources.schemas import (
    LEDGER,
    LEDGER_FILE_SCHEMA,
    STATEMENT,
    STATEMENT_FILE_SCHEMA,
)

MULTILINE_NOTE = 'two\nlines, "é"'


def test_exported_result_sets_are_compressed_and_complete(spark, tmp_path):
    for name, schema, start_id in (
        (STATEMENT, STATEMENT_FILE_SCHEMA, 0),
        (LEDGER, LEDGER_FILE_SCHEMA, 100),
    ):
        df = spark.range(start_id, start_id + 500, 1, 1)
        df = df.selectExpr(
            "id AS reference_number",
            f"'{MULTILINE_NOTE}' AS description",
            "2 AS amount",
        )
        conform_to_schema(df, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    totals_df = results_export(spark, tmp_path, tmp_path / "out").drop("net_total")
    expected = {
        "matched": (400, 800, 800 * len(MULTILINE_NOTE)),
        "discrepancies": (0, 0, 0),
        "missing_in_source1": (100, 0, 100 * len(MULTILINE_NOTE)),
        "missing_in_source2": (100, 200, 100 * len(MULTILINE_NOTE)),
    }
    assert_same_rows(
        totals_df,
        [
            (name, fmt, *totals)
            for name, totals in expected.items()
            for fmt in EXPORT_FORMATS
        ],
    )

    lines_by_format = {}
    for file_format in ("csv", "json"):
        export_dir = tmp_path / "out" / "matched" / file_format
        compressed = b"".join(
            part_file.read_bytes() for part_file in export_dir.glob("part-*")
        )
        decompressed = gzip.decompress(compressed)
        assert len(compressed) < len(decompressed) / 4
        assert_same_rows(
            load_data(spark, export_dir, schema="gl_description string"),
            [(MULTILINE_NOTE,)] * 400,
        )
        lines_by_format[file_format] = decompressed.splitlines()
    assert lines_by_format["csv"][0].startswith(
        b"reference_number,bank_transaction_id,"
    )
    assert [
        json.loads(line)["bank_description"] for line in lines_by_format["json"]
    ] == [MULTILINE_NOTE] * 400
