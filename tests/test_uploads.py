"""Tests for the upload jobs using handcrafted files. All malformed data is synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, assert_same_rows, records, read_table_rows
from tests.workbooks import NumberCell, RawCell, workbook
from tieout.operators.incremental import audit_table
from tieout.operators.lineage import check_log_integrity
from tieout.plans.catalog import equivalent_sql
from tieout.plans.lineage.recording import lineage_reconciliation
from tieout.plans.live.jobs import stream_upload_intake
from tieout.plans.uploads import jobs, steps
from tieout.sources.schemas import (
    LEDGER,
    LEDGER_FILE_SCHEMA,
    STATEMENT,
    STATEMENT_FILE_SCHEMA,
)
from tieout.sources.uploads import decode_uploads, read_upload_folder

LONG_TEXT = "long " * 40_000
STATEMENT_CSV = (
    b"\xef\xbb\xbfamount,reference_number,description,transaction_date,note,amount\r\n"
    b'1.005,R1,"a, ""b""\r\nc\\",2025-01-31,007,9\r\n'
    b"\r\n"
    b'-2.675,R2, \xff ,,"",9\n'
    b'"1,250.00",R3,"",2025-02-30,1,9\n'
    b"3,R4\n"
    b"4,R5,x,2025-01-01,2,9,surplus\n"
    b'9999999999999999.995,R6,x,"2025-01-01\n",3,9\n'
    b'5,R7,"never closed\nat all'
)
RICH_TEXT = RawCell(
    't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
)
LEDGER_SHEET = [
    [
        "reference_number",
        "posting_date",
        "account_code",
        "debit_amount",
        "credit_amount",
        "description",
    ],
    ["R1", date(2025, 1, 31), "0410", NumberCell("1.0099999999999998"), 0, " a & b "],
    [],
    ["R2", "2025-01-02", 5210, NumberCell("2.68E0"), "0", None],
    ["R9", "02/01/2025", None, "pending", NumberCell("1E30"), RICH_TEXT],
]
FILES = [
    (1, STATEMENT, "a.csv", STATEMENT_CSV),
    (1, LEDGER, "b.xlsx", workbook(LEDGER_SHEET)),
    (2, LEDGER, "c.xls", workbook(LEDGER_SHEET[:2], inline=True)),
    (2, LEDGER, "cut.xlsx", workbook(LEDGER_SHEET)[:-40]),
    (3, STATEMENT, "empty.csv", b"\xef\xbb\xbf\n"),
    (3, STATEMENT, "a.CSV", STATEMENT_CSV),
    (4, STATEMENT, "header.csv", ",".join(STATEMENT_FILE_SCHEMA.names).encode()),
    (5, STATEMENT, "long.csv", f"description\n{LONG_TEXT}\n".encode()),
    (2, LEDGER, "again.xlsx", workbook(LEDGER_SHEET[:2], inline=True)),
]


def write_uploads_dir(output_dir, template_dir: str, files) -> str:
    columns = (
        "upload_id",
        "batch_id",
        "dataset",
        "file_name",
        "file_bytes",
        "uploaded_at",
    )
    rows = [
        dict(zip(columns, (n, *file, datetime(2025, 2, 1, tzinfo=timezone.utc))))
        for n, file in enumerate(files, 1)
    ]
    return write_tables(output_dir, template_dir, {"uploads": rows})


@pytest.fixture(scope="module")
def data(tmp_path_factory, small_data):
    return write_uploads_dir(tmp_path_factory.mktemp("uploads"), small_data, FILES)


def test_upload_intake(spark, data, tmp_path):
    assert_same_rows(
        jobs.upload_intake(spark, data, tmp_path),
        [
            (1, "csv", "loaded", 7, 6),
            (2, "excel", "loaded", 3, 6),
            (3, "excel", "loaded", 1, 6),
            (4, "excel", "unreadable", None, None),
            (5, "csv", "unreadable", None, None),
            (6, None, "unsupported", None, None),
            (7, "csv", "loaded", 0, 9),
            (8, "csv", "loaded", 1, 1),
            (9, "excel", "loaded", 1, 6),
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/set_aside").where(
        "reason IS NOT NULL"
    )
    assert_same_rows(rejected_df.select("upload_id"), [(4,), (5,), (6,)])
    events_df = audit_table(spark, f"{tmp_path}/audit").read()
    payloads = {
        payload["source_path"]: payload
        for payload in (json.loads(e["payload"]) for e in records(events_df))
    }
    assert len(payloads) == 6 and check_log_integrity(events_df).isEmpty()
    assert (
        payloads["b.xlsx"]["row_count"],
        payloads["b.xlsx"]["metadata"]["columns"],
    ) == (3, LEDGER_SHEET[0])


def test_load_csv(spark, data, tmp_path):
    loaded_df = jobs.load_csv(spark, data, tmp_path)
    assert_same_rows(
        loaded_df.select(
            "reference_number",
            "amount",
            "description",
            "transaction_date",
            "channel",
            "malformed",
        ),
        [
            ("R1", Decimal("1.01"), 'a, "b"\r\nc\\', date(2025, 1, 31), None, False),
            ("R2", Decimal("-2.68"), " \ufffd ", None, None, False),
            ("R3", None, None, None, None, True),
            ("R4", Decimal(3), None, None, None, True),
            ("R5", Decimal(4), "x", date(2025, 1, 1), None, True),
            ("R6", None, "x", None, None, True),
            ("R7", Decimal(5), "never closed\nat all", None, None, True),
            (None, None, LONG_TEXT, None, None, False),
        ],
    )
    quarantined = {
        row["record_no"]: row["cells"]
        for row in records(spark.read.parquet(f"{tmp_path}/quarantine"))
    }
    assert sorted(quarantined) == [3, 4, 5, 6, 7] and quarantined[3][0] == "1,250.00"


def test_load_excel(spark, data, tmp_path):
    first_row = (
        2,
        "R1",
        date(2025, 1, 31),
        "0410",
        Decimal("1.01"),
        Decimal(0),
        " a & b ",
        None,
    )
    assert_same_rows(
        jobs.load_excel(spark, data, tmp_path).select(
            "upload_id", "sheet_row", *LEDGER_SHEET[0], "currency"
        ),
        [
            *[(upload_id, *first_row) for upload_id in (2, 3, 9)],
            (
                2,
                4,
                "R2",
                date(2025, 1, 2),
                "5210",
                Decimal("2.68"),
                Decimal(0),
                None,
                None,
            ),
            (2, 5, "R9", None, None, None, None, "rich", None),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/set_aside").select("file_name"), [("cut.xlsx",)]
    )


def test_load_as_strings(spark, data, tmp_path):
    assert_same_rows(
        jobs.load_as_strings(spark, data, tmp_path),
        [
            (1, 3, "amount", "1,250.00", "money"),
            (1, 3, "transaction_date", "2025-02-30", "date"),
            (1, 6, "amount", "9999999999999999.995", "money"),
            (1, 6, "transaction_date", "2025-01-01\n", "date"),
            (2, 3, "posting_date", "02/01/2025", "date"),
            (2, 3, "debit_amount", "pending", "money"),
        ],
    )
    text_df = spark.read.parquet(f"{tmp_path}/text_records")
    assert text_df.count() == 10
    assert_same_rows(
        text_df.where("reference_number = 'R3'").select("amount", "description"),
        [("1,250.00", None)],
    )


def test_inferred_types(spark, tmp_path, small_data):
    content = b"code,big,day,mixed,blank,zero\n-007,1234567890123456789,2024-02-29,1,,0\n12,1.5,,2025-01-01\n"
    data_dir = write_uploads_dir(
        tmp_path,
        small_data,
        [(1, "any", "x.csv", content), (1, "any", "y.csv", b"only")],
    )
    assert_same_rows(
        jobs.load_csv_inferred_types(spark, data_dir),
        [
            (1, 1, "code", 2, "bigint", True),
            (1, 2, "big", 2, "double", False),
            (1, 3, "day", 1, "date", False),
            (1, 4, "mixed", 2, "string", False),
            (1, 5, "blank", 0, "string", False),
            (1, 6, "zero", 1, "bigint", False),
            (2, 1, "only", 0, "string", False),
        ],
    )


def test_schema_drift(spark, data):
    def get_missing_columns(schema, header):
        return [name for name in schema.names if name not in header]

    header = ["amount", "reference_number", "description", "transaction_date"]
    assert_same_rows(
        jobs.upload_schema_drift(spark, data),
        [
            (
                1,
                STATEMENT,
                get_missing_columns(STATEMENT_FILE_SCHEMA, header),
                ["note"],
                True,
            ),
            *[
                (
                    upload_id,
                    LEDGER,
                    get_missing_columns(LEDGER_FILE_SCHEMA, LEDGER_SHEET[0]),
                    [],
                    True,
                )
                for upload_id in (2, 3, 9)
            ],
            (
                8,
                STATEMENT,
                get_missing_columns(STATEMENT_FILE_SCHEMA, ["description"]),
                [],
                False,
            ),
        ],
    )


def test_batch_reconciliation(spark, data, tmp_path):
    assert_same_rows(
        jobs.upload_batch_reconciliation(spark, data, tmp_path),
        [
            (1, 7, 3, 2, 1, 5, 1, 0.25),
            (2, 0, 2, 0, 2, 0, 0, 0.0),
            (3, 0, 0, 0, 0, 0, 0, 0.0),
            (4, 0, 0, 0, 0, 0, 0, 0.0),
            (5, 1, 0, 0, 0, 1, 0, 0.0),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/exceptions").count() == 10
    log_df = audit_table(spark, f"{tmp_path}/audit").read()
    events = {event["event_id"]: event for event in records(log_df)}
    event_types = sorted(event["event_type"] for event in events.values())
    assert (
        event_types == ["RECONCILIATION"] * 5 + ["SOURCE"] * 6 + ["TRANSFORMATION"] * 10
    )
    parent_pairs = [
        event["parent_ids"]
        for event in events.values()
        if event["event_type"] == "RECONCILIATION"
    ]
    assert all(
        [events[parent_id]["dataset"] for parent_id in pair] == [STATEMENT, LEDGER]
        for pair in parent_pairs
    )
    source_ids = [
        source_id
        for pair in parent_pairs
        for parent_id in pair
        for source_id in events[parent_id]["parent_ids"]
    ]
    assert sorted(source_ids) == sorted(
        event_id
        for event_id, event in events.items()
        if event["event_type"] == "SOURCE"
    )
    assert check_log_integrity(log_df).isEmpty()


def test_upload_reconciliation_matches_table_reconciliation(
    spark, small_data, tmp_path, either_size
):
    lines, postings = (
        [
            columns,
            *[
                [row[name] for name in columns]
                for row in read_table_rows(small_data, table)
            ],
        ]
        for table, columns in (
            (STATEMENT, STATEMENT_FILE_SCHEMA.names[::-1]),
            (LEDGER, LEDGER_FILE_SCHEMA.names),
        )
    )
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(lines)
    files = [
        (1, STATEMENT, "s.csv", csv_buffer.getvalue().encode()),
        (1, LEDGER, "l.xlsx", workbook(postings)),
    ]
    # Empty cells load as null, so convert empty strings in the source tables to null before comparing.
    tables = {
        table: [
            {name: value for name, value in row.items() if value != ""}
            for row in read_table_rows(small_data, table)
        ]
        for table in (STATEMENT, LEDGER)
    }
    write_tables(tmp_path, small_data, tables)
    data_dir = write_uploads_dir(tmp_path, small_data, files)
    summary_df = jobs.upload_batch_reconciliation(spark, data_dir).drop("batch_id")
    assert_matches_sql(summary_df, equivalent_sql(lineage_reconciliation), data_dir)


def test_stream_upload_intake(spark, data):
    assert_same_rows(
        stream_upload_intake(spark, data),
        [
            (STATEMENT, "csv", 3, 0, 1, 8),
            (STATEMENT, "unsupported", 0, 0, 1, 0),
            (LEDGER, "excel", 2, 1, 1, 4),
        ],
    )


def test_ingests_uploads_from_directory(spark, tmp_path):
    (tmp_path / "inbox" / "older").mkdir(parents=True)
    (tmp_path / "inbox" / "b.xlsx").write_bytes(workbook(LEDGER_SHEET))
    (tmp_path / "inbox" / "older" / "b.xlsx").write_bytes(workbook(LEDGER_SHEET[:2]))
    (tmp_path / "inbox" / "süd desk.txt").write_bytes(b"x")
    (tmp_path / "inbox" / "empty.csv").write_bytes(b"")
    uploads_df = read_upload_folder(spark, tmp_path / "inbox", LEDGER)
    status_df = steps.ingest_uploads(uploads_df, f"{tmp_path}/out").select(
        "status", "record_count"
    )
    assert_same_rows(
        status_df,
        [("loaded", 3), ("loaded", 1), ("unsupported", None), ("unreadable", None)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/set_aside").select("file_name")
    assert_same_rows(rejected_df, [("süd desk.txt",), ("empty.csv",)])
    assert steps.load_workbooks(uploads_df, LEDGER, f"{tmp_path}/out").count() == 4


def test_records_keep_upload_id_across_arrow_batches(spark):
    content_expr = "CAST(concat('n\\n', repeat(concat(id, '\\n'), 3000 + int(id))) AS binary) AS file_bytes"
    decoded = decode_uploads(
        spark.range(0, 9, numPartitions=1).selectExpr("id AS upload_id", content_expr),
        "csv",
    )
    counts_df = (
        decoded.rows.where("record_no > 0")
        .groupBy("upload_id", "cells", "record_count")
        .count()
    )
    assert_same_rows(counts_df, [(n, [str(n)], 3000 + n, 3000 + n) for n in range(9)])
