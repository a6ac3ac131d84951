"""Decode the bytes of a CSV file or XLSX workbook into rows of string cells.

This is the only Python code that runs on executors. It handles only what Spark has no reader for; column resolution,
type conversion and all validation are Spark expressions.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

# Single-letter codes for a workbook cell's storage type.
TEXT, NUMBER, DATE, BOOLEAN = "t", "n", "d", "b"

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

FILE_FIELDS = [
    ("problem", pa.string()),
    ("header", pa.list_(pa.string())),
    ("record_count", pa.int64()),
]
ROW_FIELDS = [
    ("record_no", pa.int32()),
    ("sheet_row", pa.int32()),
    ("cells", pa.list_(pa.string())),
    ("kinds", pa.string()),
]

_BATCH_ROWS = 10_000

# Errors the zip, XML and CSV readers raise on corrupt input. They read from memory, so these are never system failures.
_DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

SheetRow = tuple[int | None, list[str | None], str]


def decode_batches(
    batches: Iterator[pa.RecordBatch], with_records: bool
) -> Iterator[pa.RecordBatch]:
    """Decode ``file_bytes`` into a metadata row (``record_no`` 0) per file, plus its records if ``with_records``."""
    for batch in batches:
        files = batch.drop_columns("file_bytes")
        offset, file_metadata, file_indices, rows = 0, [], [], []
        for position, (file_format, content) in enumerate(
            zip(batch["file_format"], batch["file_bytes"]), 1
        ):
            error, header, records = decode_file(
                file_format.as_py(), content.as_py() or b""
            )
            record_rows = (
                [(number, *record) for number, record in enumerate(records, 1)]
                if with_records
                else []
            )
            rows += [(0, None, None, None), *record_rows]
            file_indices += [len(file_metadata)] * (1 + len(record_rows))
            file_metadata.append((error, header, None if error else len(records)))
            if len(rows) >= _BATCH_ROWS or position == len(batch):
                file_cols = [
                    *files.slice(offset).columns,
                    *pa.array(file_metadata, pa.struct(FILE_FIELDS)).flatten(),
                ]
                row_cols = pa.array(rows, pa.struct(ROW_FIELDS)).flatten()
                names = [
                    *files.schema.names,
                    *(name for name, _ in FILE_FIELDS + ROW_FIELDS),
                ]
                yield pa.record_batch(
                    [*(values.take(file_indices) for values in file_cols), *row_cols],
                    names=names,
                )
                offset, file_metadata, file_indices, rows = position, [], [], []


def decode_file(
    file_format: str | None, content: bytes
) -> tuple[str | None, list[str] | None, list[SheetRow]]:
    """Decode a file into ``(error, header, records)``, where ``error`` is None on success. Empty cells are None."""
    if file_format is None:
        return "the file name has no supported suffix", None, []
    try:
        rows = list(
            _read_csv_rows(content)
            if file_format == "csv"
            else _read_sheet_rows(content)
        )
    except _DECODE_ERRORS as error:
        return (
            f"not a whole {'CSV file' if file_format == 'csv' else 'XLSX workbook'}: {error}",
            None,
            [],
        )
    if not rows:
        return "the file has no header", None, []
    return None, [name or "" for name in rows[0][1]], rows[1:]


def _read_csv_rows(content: bytes) -> Iterator[SheetRow]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    for fields in csv.reader(
        io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    ):
        if fields:
            yield None, [field or None for field in fields], ""


def _read_sheet_rows(content: bytes) -> Iterator[SheetRow]:
    """Yield the non-empty rows of the first sheet in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_path)
        first_sheet = _read_xml_part(archive, workbook_path).findall(
            "{*}sheets/{*}sheet"
        )[0]
        sheet_path = parts[
            {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
                "id"
            ]
        ]
        strings = (
            [
                _extract_text(item)
                for item in _read_xml_part(archive, parts["sharedStrings"])
            ]
            if "sharedStrings" in parts
            else []
        )
        date_styles = (
            _find_date_styles(_read_xml_part(archive, parts["styles"]))
            if "styles" in parts
            else set()
        )
        row_number = 0
        for _, row in ElementTree.iterparse(archive.open(sheet_path)):
            if row.tag.endswith("}row"):
                row_number = int(row.get("r", row_number + 1))
                cells, cell_types = _parse_row_cells(row, strings, date_styles)
                if cells:
                    yield row_number, cells, cell_types
                row.clear()


def _parse_row_cells(
    row: ElementTree.Element, strings: list[str], date_styles: set[str]
) -> tuple[list[str | None], str]:
    value_tag = row.tag.removesuffix("row") + "v"
    cells_by_position, position = {}, 0
    for cell in row:
        position = _column_number(cell.get("r")) if cell.get("r") else position + 1
        xlsx_type, value, cell_type = cell.get("t", "n"), cell.findtext(value_tag), TEXT
        if xlsx_type == "inlineStr":
            value = "".join(map(_extract_text, cell))
        elif value and xlsx_type == "s":
            value = strings[int(value)]
        elif value and xlsx_type == "b":
            value, cell_type = str(value == "1").lower(), BOOLEAN
        elif xlsx_type == "n":
            cell_type = DATE if cell.get("s") in date_styles else NUMBER
        if value:
            cells_by_position[position] = value, cell_type
    padded_cells = [
        cells_by_position.get(i, (None, TEXT))
        for i in range(1, max(cells_by_position, default=0) + 1)
    ]
    return [value for value, _ in padded_cells], "".join(
        cell_type for _, cell_type in padded_cells
    )


def _column_number(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"no sheet has a cell {cell_ref}")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _extract_text(part) for part in item if part.tag.endswith(("}t", "}r"))
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    format_ids = set(DATE_FORMAT_IDS)
    for num_fmt in styles.findall("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dmyhs]",
            re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", num_fmt.get("formatCode", "")),
            re.IGNORECASE,
        ):
            format_ids.add(int(num_fmt.attrib["numFmtId"]))
    cell_styles = styles.findall("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if int(style.get("numFmtId", 0)) in format_ids
    }


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for relationship in _read_xml_part(
        archive, posixpath.join(directory, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            relationship.attrib["Type"].rpartition("/")[2]
        ] = target
    return targets


def _read_xml_part(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))
