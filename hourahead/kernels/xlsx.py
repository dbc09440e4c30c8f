"""Parse the first sheet of an XLSX workbook as strings. Casting and validation happen in Spark."""

import functools
import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa

_CELL = pa.struct({"text": pa.string(), "numeric": pa.bool_()})
_ROW = pa.struct({"sheet_row": pa.int32(), "cells": pa.list_(_CELL)})
SHEET = pa.struct(
    {"error": pa.string(), "header": pa.list_(_CELL), "rows": pa.list_(_ROW)}
)

_ROWS_PER_BATCH = 20_000
# Worksheet size limits defined by the XLSX format.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

Cell = tuple[str, bool] | None


@dataclass(frozen=True)
class SheetReader:
    """`mapInArrow` kernel that parses each row's `payload` into a new `sheet` column.

    `sheet` contains the cells of `header_row` and all non-empty rows after it, or an `error` if
    the payload cannot be parsed. Empty cells are null.
    """

    header_row: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets, n_rows = [], 0
            for end, payload in enumerate(batch["payload"], start=1):
                sheets.append(self._read(payload.as_py() or b""))
                n_rows += len(sheets[-1]["rows"])
                if n_rows >= _ROWS_PER_BATCH or end == batch.num_rows:
                    batch_slice = batch[end - len(sheets) : end]
                    yield batch_slice.append_column("sheet", pa.array(sheets, SHEET))
                    sheets, n_rows = [], 0

    def _read(self, payload: bytes) -> dict:
        try:
            with zipfile.ZipFile(io.BytesIO(payload)) as archive:
                rows = dict(_first_sheet_rows(archive))
        except Exception as error:
            # Parsing is entirely in memory, so any exception indicates a malformed file.
            return {
                "error": f"{type(error).__name__}: {error}",
                "header": [],
                "rows": [],
            }
        data_rows = [row for row in rows.items() if row[0] > self.header_row]
        return {
            "error": None,
            "header": rows.get(self.header_row, []),
            "rows": data_rows,
        }


def _first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, list[Cell]]]:
    """Yield the row number and cells of each non-empty row of the first sheet in tab order."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    paths = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in rels
    }
    shared_strings = [
        _rich_text(item)
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in ElementTree.fromstring(archive.read(paths[rel.get("Id")])).findall(
            "{*}si"
        )
    ]
    tab = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in tab.items() if name.endswith("}id"))

    row_number = 0
    with archive.open(paths[rel_id]) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                if row_number > _MAX_ROWS:
                    raise ValueError(f"row {row_number} lies outside the sheet")
                if cells := _cells(element, shared_strings):
                    yield row_number, cells
                element.clear()


def _cells(row: ElementTree.Element, shared_strings: list[str]) -> list[Cell]:
    """Parse a row's cells from column A through the last non-empty cell."""
    value_tag = row.tag.removesuffix("row") + "v"
    cells_by_col, column = {}, -1
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr":
            text = "".join(map(_rich_text, cell))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "b" and text:
            text = "FALSE" if text == "0" else "TRUE"
        if text:
            cells_by_col[column] = (text, cell_type == "n")
    return [
        cells_by_col.get(column) for column in range(max(cells_by_col, default=-1) + 1)
    ]


def _rich_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_index(letters: str) -> int:
    number = functools.reduce(
        lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0
    )
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"column {letters!r} lies outside the sheet")
    return number - 1
