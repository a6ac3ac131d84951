"""Tests that large files are read and written in parallel and match single-task results. All data is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, records, settings
from tests.workbooks import workbook
from tieout import export_results, load_data
from tieout.cli import main
from tieout.operators.incremental import audit_table
from tieout.plans.uploads.steps import load_path
from tieout.sources import large_csv, uploads
from tieout.sources.schemas import LEDGER


@pytest.fixture(autouse=True)
def tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(large_csv, "STRETCH_BYTES", 300)
    monkeypatch.setattr(uploads, "LARGE_CSV_BYTES", 1000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


def write_csv(path, rows) -> None:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(rows)


def parse_csv(content: bytes) -> list[list[str]]:
    return list(
        filter(
            None,
            csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline="")),
        )
    )


@pytest.mark.parametrize(
    "signs", ['ab ,"\\é', 'ab ,"\\é\n\n'], ids=["plain lines", "quoted line breaks"]
)
def test_large_csv_is_read_in_parallel(spark, tmp_path, signs):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(signs, k=rng.choice([1, 3, 20] * 30 + [5000]))))
        for i in range(600)
    ]
    write_csv(tmp_path / "large.csv", [("number", "note"), *rows])
    loaded_df = load_data(spark, tmp_path / "large.csv")
    assert loaded_df.dtypes == [("number", "int"), ("note", "string")]
    assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(loaded_df, rows)


def test_csv_splits_preserve_records_with_stray_and_unclosed_quotes(spark, tmp_path):
    rng = random.Random(2)
    tokens = [b"a", b"a", b",", b'"', b'""', b"\n", b"\n", b"\r\n", b"\r", b"\xff"]
    header = b'\xef\xbb\xbf\n"first\nname",second\n'
    files = {
        f"{i}.csv": header + b"".join(rng.choices(tokens, k=4000)) + b"\n"
        for i in range(6)
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows_by_file = {name: [] for name in files}
    for part in records(large_csv.csv_parts(spark, str(tmp_path)).orderBy("part")):
        columns, *rows = parse_csv(part["content"])
        assert columns == ["first\nname", "second"] and len(part["content"]) < 1000
        rows_by_file[part["path"].rpartition("/")[2]] += rows
    assert rows_by_file == {
        name: parse_csv(content)[1:] for name, content in files.items()
    }


def test_mixed_directory_loads_as_one_table_and_quarantines_invalid_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    descriptions = [f' line\n"{i}" ' for i in range(500)]
    input_dir.mkdir()
    write_csv(
        input_dir / "large [1].csv",
        [("description", "account_code"), *[(text, "007") for text in descriptions]],
    )
    write_csv(input_dir / "small.csv", [("account_code",), ("1",)])
    (input_dir / "book.xlsx").write_bytes(workbook([["description"], ["sheet"]]))
    for name, content in {
        "cut.xlsx": b"PK",
        "empty.csv": b"",
        "notes.txt": b"a\n1",
    }.items():
        (input_dir / name).write_bytes(content)

    df = load_path(spark, input_dir, LEDGER, f"{tmp_path}/out").select(
        "file_format", "description", "account_code"
    )
    assert_same_rows(
        df,
        [
            *[("csv", text, "007") for text in descriptions],
            ("csv", None, "1"),
            ("excel", "sheet", None),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/out/set_aside").count() == 3
    payloads = [
        json.loads(event["payload"])
        for event in records(audit_table(spark, f"{tmp_path}/out/audit").read())
    ]
    expected_shapes = [
        ("large [1].csv", 500, 2),
        ("small.csv", 1, 1),
        ("book.xlsx", 1, 1),
    ]
    assert_same_rows(
        [
            (payload["source_path"], payload["row_count"], payload["column_count"])
            for payload in payloads
        ],
        [(f"file:{input_dir}/{name}", *shape) for name, *shape in expected_shapes],
    )
    exit_codes = [
        main(["load", f"{input_dir}/{name}", LEDGER, f"{tmp_path}/one"])
        for name in ("small.csv", "cut.xlsx")
    ]
    assert exit_codes == [0, 1]


@pytest.mark.parametrize(
    ("file_format", "compression"), [("csv", None), ("json", None), ("csv", "gzip")]
)
def test_large_single_file_export_is_written_in_parallel(
    spark, tmp_path, monkeypatch, file_format, compression
):
    notes = [None, "", " a ", 'two\nlines, "é" \\']
    note_col = lit(notes)[(col("id") % len(notes)).cast("int")]
    df = (
        spark.range(0, 600, 1, 6)
        .where("id >= 100")
        .select(col("id").alias("line.no"), note_col.alias("note"))
    )
    export = partial(
        export_results,
        file_format=file_format,
        single_file=True,
        compression=compression,
    )
    serial_dir = tmp_path / "one"
    parallel_dir = tmp_path / "many 100%"
    export(df, serial_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for method_name in ("coalesce", "repartition"):
            monkeypatch.setattr(
                type(df),
                method_name,
                lambda *_: pytest.fail("The rows must stay in their tasks"),
            )
        assert export(df.where("false"), parallel_dir).isEmpty()
        assert_same_rows(
            export(df, parallel_dir), [(i, notes[i % 4]) for i in range(100, 600)]
        )

    [expected_file], [actual_file] = serial_dir.glob("part-*"), parallel_dir.glob(
        "part-*"
    )
    decompress = gzip.decompress if compression else bytes
    assert decompress(actual_file.read_bytes()) == decompress(
        expected_file.read_bytes()
    )
    assert [marker.name for marker in parallel_dir.glob("_*")] == ["_SUCCESS"]
