"""Helpers for building small XLSX workbooks in tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


class NumberCell(str):
    """A numeric cell whose value is written to the XML verbatim."""


class RawCell(str):
    """Raw cell XML: everything between the cell reference attribute and the closing tag."""


def workbook(rows: Sequence[Sequence], *, inline: bool = False) -> bytes:
    """Build an XLSX workbook with the given rows in its first tab.

    That tab is stored as sheet2.xml, with a dummy sheet1.xml to catch readers that ignore tab order.
    """
    shared_strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        if isinstance(value, NumberCell) or not isinstance(value, str):
            return f"><v>{value}</v>"
        if inline:
            return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        shared_strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            (col, value)
            for col, value in zip(ascii_uppercase, values)
            if value is not None
        ]
        return (
            f'<row r="{row_no}">'
            + "".join(f'<c r="{col}{row_no}" {render_cell(v)}</c>' for col, v in cells)
            + "</row>"
        )

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        body = "".join(
            render_row(row_no, values) for row_no, values in enumerate(sheet_rows, 1)
        )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = [
            f'<Relationship Id="rId{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        ]
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'

    tabs = '<sheet name="Lines" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    formats = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/></numFmts>'
    )
    styles = (
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs>'
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["decoy"], ["not this one"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{formats}{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()
