"""Helpers for building .xlsx files, including the unusual variants that real sources produce."""

import io
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def build_workbook(
    rows: Sequence[Sequence],
    *,
    shared_strings: bool = True,
    addresses: bool = True,
    second_sheet: Sequence[Sequence] = (),
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a workbook whose first worksheet contains `rows` but is stored as `sheet2.xml`.

    None cells and empty rows are omitted, and datetimes are converted to Excel serial dates.
    """
    string_table = [] if shared_strings else None
    parts = {
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            second_sheet, string_table, addresses
        ),
        "xl/worksheets/sheet2.xml": _build_sheet_xml(rows, string_table, addresses),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
    }
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    if shared_strings:
        relationships["c"] = ("sharedStrings", "sharedStrings.xml")
        strings_xml = "".join(f"<si>{text}</si>" for text in string_table)
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'
        )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    return build_zip_archive(parts, compression)


def build_corrupted_workbooks(rows: Sequence[Sequence]) -> list[bytes]:
    """Build copies of a workbook for every ZIP compression method, each with one corrupted byte."""
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    return [
        payload[:offset] + bytes([payload[offset] ^ 0x55]) + payload[offset + 1 :]
        for payload in (build_workbook(rows, compression=method) for method in methods)
        for offset in range(0, len(payload), 11)
    ]


def build_zip_archive(
    parts: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from a mapping of file names to text content."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_delivery_rows(
    payloads: Sequence, first_id: int = 1, **overrides
) -> list[dict]:
    """Build one file delivery row per payload, with sequential IDs and arrival times."""
    return [
        {
            "file_id": file_id,
            "grid_id": 1,
            "area_id": 1,
            "file_path": f"file-{file_id}",
            "received_at": datetime(2024, 1, 1) + timedelta(minutes=file_id),
            "payload": payload,
            **overrides,
        }
        for file_id, payload in enumerate(payloads, start=first_id)
    ]


def _build_sheet_xml(
    rows: Sequence[Sequence], string_table: list[str] | None, addresses: bool
) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        cell_elements = []
        for col_index, value in enumerate(row):
            if value is not None:
                cell = _encode_cell(value, string_table)
                col_letters = "A" * (col_index // 26) + chr(ord("A") + col_index % 26)
                address = f'r="{col_letters}{row_number}"' if addresses else ""
                cell_elements.append(f'<c {address} t="{cell.kind}">{cell.xml}</c>')
        if cell_elements:
            address = f'r="{row_number}"' if addresses else ""
            row_elements.append(f"<row {address}>{''.join(cell_elements)}</row>")
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _encode_cell(value, string_table: list[str] | None) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, datetime):
        value = round((value - datetime(1899, 12, 30)) / timedelta(days=1), 8)
    if not isinstance(value, str):
        return RawCell("n", f"<v>{value}</v>")
    text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
    if string_table is None:
        return RawCell("inlineStr", f"<is>{text_xml}</is>")
    string_table.append(text_xml)
    return RawCell("s", f"<v>{len(string_table) - 1}</v>")
