"""Decode delivered .xlsx workbooks into typed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from hourahead.functions.parsing import parse_number, parse_timestamp, serial_timestamp
from hourahead.kernels.xlsx import SHEET, SheetReader
from hourahead.operators.selection import with_column_evaluated_once
from hourahead.sources import verdicts

# Map column from header to the row's numeric value. Headers without a numeric value are omitted.
NUMBERS = "numbers"


@dataclass(frozen=True)
class SheetLayout:
    """The sheet layout of one kind of workbook. Columns may appear in any order or be missing.

    With `units_in_headers`, headers are truncated at the first space. With `all_numbers`, rows
    also include a `numbers` map covering every header except the time header.
    """

    header_row: int
    time_header: str
    measures: tuple[str, ...]
    texts: tuple[str, ...] = ()
    units_in_headers: bool = False
    all_numbers: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of the decoded rows."""
        return (
            "ts",
            *self.measures,
            *self.texts,
            *([NUMBERS] if self.all_numbers else []),
        )


def decode_workbooks(files: DataFrame, layout: SheetLayout) -> DataFrame:
    """Decode the first sheet of each file's `payload`; see `verdicts` for the output schema.

    Non-numeric measures become null. An unparseable timestamp rejects the whole file, because
    readings assigned to the wrong hour do more harm than missing ones.
    """
    output_schema = StructType(
        [*files.schema, StructField("sheet", from_arrow_type(SHEET))]
    )
    sheets_df = files.mapInArrow(SheetReader(layout.header_row), output_schema)

    headers = F.col("sheet.header.text")
    if layout.units_in_headers:
        headers = F.transform(headers, lambda header: F.substring_index(header, " ", 1))
    expected_headers = (layout.time_header, *layout.measures, *layout.texts)
    column_indices = F.transform(
        F.lit(list(expected_headers)), lambda name: F.array_position(headers, name) - 1
    )
    indexed_df = with_column_evaluated_once(
        sheets_df, "_places", column_indices.cast("array<int>")
    )
    if layout.all_numbers:
        indexed_df = with_column_evaluated_once(
            indexed_df, "_all_places", _column_index_by_header(headers, layout)
        )

    def get_cell(cells: Column, header: str) -> Column:
        return F.get(cells, F.expr(f"_places[{expected_headers.index(header)}]"))

    def has_invalid_timestamp(row: Column) -> Column:
        time_cell = get_cell(row.cells, layout.time_header)
        return time_cell.isNotNull() & _parse_timestamp_cell(time_cell).isNull()

    first_invalid_row = F.get(
        F.filter("sheet.rows", has_invalid_timestamp), 0
    ).sheet_row.cast("string")
    validated_df = verdicts.add_validation_status(
        indexed_df,
        F.size("sheet.rows"),
        unreadable=F.col("sheet.error"),
        missing_header=F.when(
            F.expr("_places[0] < 0"), f"no header '{layout.time_header}'"
        ),
        bad_time=F.concat(
            F.lit("malformed or impossible time in row "), first_invalid_row
        ),
    )
    rows_df = validated_df.select(
        "*", F.inline_outer(verdicts.if_accepted(F.col("sheet.rows")))
    )
    cells = F.col("cells")
    measure_indices = F.slice("_places", 2, len(layout.measures))
    measure_values = F.transform(
        measure_indices, lambda index: _parse_number_cell(cells, index)
    )
    typed_columns = {
        "ts": _parse_timestamp_cell(get_cell(cells, layout.time_header)),
        **{name: F.expr(f"_numbers[{i}]") for i, name in enumerate(layout.measures)},
        **{name: get_cell(cells, name).text for name in layout.texts},
    }
    if layout.all_numbers:
        numbers_by_header = F.transform_values(
            "_all_places", lambda _, index: _parse_number_cell(cells, index)
        )
        typed_columns[NUMBERS] = F.map_filter(
            numbers_by_header, lambda _, number: number.isNotNull()
        )
    decoded_df = rows_df.withColumn("_numbers", measure_values).withColumns(
        typed_columns
    )
    return decoded_df.drop("sheet", "_places", "_all_places", "cells", "_numbers")


def _column_index_by_header(headers: Column, layout: SheetLayout) -> Column:
    """Map each non-empty header, except the time header, to its leftmost column index."""
    names = F.array_except(F.array_compact(headers), F.lit(["", layout.time_header]))
    indices = F.transform(
        names, lambda name: (F.array_position(headers, name) - 1).cast("int")
    )
    return F.map_from_arrays(names, indices)


def _parse_number_cell(cells: Column, index: Column) -> Column:
    return parse_number(F.get(cells, index).text)


def _parse_timestamp_cell(cell: Column) -> Column:
    serial_days = F.when(cell.numeric, cell.text).try_cast("double")
    return F.coalesce(serial_timestamp(serial_days), parse_timestamp(cell.text))
