"""Test dataset loading and export round trips."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tests.workbooks import RawCell, workbook
from tieout import export_results, load_data
from tieout.frames import create_local_frame
from tieout.operators.lineage import export_events
from tieout.sources.exports import EXPORT_FORMATS
from tieout.sources.tables import read_table

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "\\",
    '\\"',
    "a\rb",
    "a\r\nb",
    "\n",
    "\r",
    "#x",
    "null",
    "\\N",
    "\0",
    "\ufeff😀",
]


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text(alphabet='ab ,"\\\r\n\t#\0é😀', max_size=6),
        min_size=60,
        max_size=100,
    )
)
@example(EDGE_CASE_STRINGS)
def test_export_round_trips_arbitrary_strings(
    spark, tmp_path_factory, file_format, texts
):
    df = create_local_frame(
        spark, zip(texts, reversed(texts)), "first string, last string"
    )
    assert_same_rows(
        export_results(df, tmp_path_factory.mktemp("export"), file_format), df
    )


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips_typed_values_and_overwrites_previous_export(
    spark, tmp_path, file_format
):
    timestamp = datetime(2025, 3, 30, 1, 2, 3, 456789, timezone.utc)
    populated_row = (
        Decimal("-0.01"),
        0.1 + 0.2,
        date(1970, 1, 1),
        timestamp,
        ["a", 'b,"'],
    )
    rows = [populated_row, (None, float("nan"), None, None, [])]
    df = create_local_frame(
        spark,
        rows,
        "money decimal(18,2), real double, day date, at timestamp, tags array<string>",
    )
    export_results(df.union(df), tmp_path, file_format)
    assert_same_rows(
        export_results(df.repartition(2), tmp_path, file_format, single_file=True), rows
    )
    assert len(list(tmp_path.glob("part-*"))) == 1


def test_rejects_unknown_formats(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown export format"):
        export_results(spark.range(1), tmp_path, "xml")
    (tmp_path / "lines.CSV").write_text("a\n1\n")
    with pytest.raises(ValueError, match="Can't tell the format"):
        load_data(spark, tmp_path / "lines.CSV")
    with pytest.raises(ValueError, match="Unknown format"):
        load_data(spark, tmp_path, "xml")


def test_rejects_export_that_would_lose_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        export_results(
            create_local_frame(spark, [("a",), (None,)], "only string"), tmp_path, "csv"
        )


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "statement.csv").write_text("kept")
    for path in (tmp_path, tmp_path / "statement.csv"):
        with pytest.raises(FileExistsError):
            export_results(spark.range(1), path)
    assert (tmp_path / "statement.csv").read_text() == "kept"


def test_partitioned_export_preserves_column_order(spark, tmp_path):
    df = create_local_frame(spark, [("007", 1), ("010", 2)], "code string, n int")
    for _ in range(2):
        assert_same_rows(export_results(df, tmp_path, "csv", partition_by=["code"]), df)


def test_exporting_empty_log_writes_no_files(spark, empty_data, tmp_path):
    assert export_events(
        read_table(spark, empty_data, "lineage_log"), f"{tmp_path}/log"
    ).isEmpty()
    assert not (tmp_path / "log").exists()


def test_loads_csv_with_inferred_string_and_explicit_schemas(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        '\ufeffcode,day,note\n007,2025-01-02,"two\nlines, ""q"" \\"\n8,,\n', "utf-8"
    )
    note = 'two\nlines, "q" \\'
    assert_same_rows(
        load_data(spark, tmp_path / "lines.csv"),
        [(7, date(2025, 1, 2), note), (8, None, None)],
    )
    assert_same_rows(
        load_data(spark, tmp_path, as_text=True),
        [("007", "2025-01-02", note), ("8", None, None)],
    )
    conformed_df = load_data(
        spark, tmp_path, schema="note decimal(18,2), absent int, code string"
    )
    assert_same_rows(conformed_df, [(None, None, "007"), (None, None, "8")])


def test_infers_workbook_schema_from_cells_and_reads_mixed_columns_as_strings(
    spark, tmp_path
):
    header = ["code", "count", "amount", "day", "at", "done", "mixed.up", "blank"]
    first_row = [
        "007",
        1,
        1.5,
        date(2025, 1, 2),
        RawCell('s="2"><v>45659.5</v>'),
        True,
        3,
    ]
    (tmp_path / "book.xlsx").write_bytes(
        workbook([header, first_row, ["8", 2, 2, None, None, False, "pending"]])
    )
    loaded_df = load_data(spark, tmp_path / "book.xlsx")
    expected_types = [
        "string",
        "bigint",
        "double",
        "date",
        "timestamp",
        "boolean",
        "string",
        "string",
    ]
    assert loaded_df.dtypes == list(zip(header, expected_types))
    noon = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)
    assert_same_rows(
        loaded_df,
        [
            ("007", 1, 1.5, date(2025, 1, 2), noon, True, "3", None),
            ("8", 2, 2.0, None, None, False, "pending", None),
        ],
    )


def test_loading_corrupt_workbook_raises(spark, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(workbook([["a"], [1]])[:100])
    with pytest.raises(ValueError, match="book.xlsx: not a whole XLSX workbook"):
        load_data(spark, tmp_path / "book.xlsx")


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_infers_export_directory_format_from_file_extensions(
    spark, tmp_path, file_format
):
    row = ("a", Decimal("1234567890123456.78"), date(2025, 1, 2))
    df = create_local_frame(spark, [row], "text string, money decimal(18,2), day date")
    export_results(df, tmp_path, file_format)
    assert_same_rows(load_data(spark, tmp_path, schema=df.schema), df)
