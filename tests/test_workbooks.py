"""Tests for workbook decoding. All files are synthetic, and some are intentionally corrupted."""

import random
from datetime import datetime

import pytest

from hourahead.columns import READING_MEASURES
from hourahead.operators.selection import nan_to_null
from hourahead.sources.deliveries import READINGS, WEATHER
from tests.support.awkward import generate_edge_case_readings
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, collect_sorted_tuples, collect_column
from tests.support.workbooks import (
    RawCell,
    build_delivery_rows,
    build_workbook,
    build_zip_archive,
)

NOON = datetime(2024, 1, 2, 12)
HEADER = ["datetime", "demand_mw"]


def decode(spark, payloads, source=READINGS):
    return source.decode(create_df(spark, source.table, build_delivery_rows(payloads)))


def decode_accepted_rows(spark, payload, source=READINGS):
    return source.accepted_rows(decode(spark, [payload], source))


@pytest.mark.parametrize("shared_strings", [True, False])
def test_readings_round_trip_regardless_of_column_order(spark, shared_strings):
    readings = [
        {
            **row,
            "ts": row["ts"] and row["ts"].replace(microsecond=0),
            "remarks": f" <{n}>\n⚡ ",
        }
        for n, row in enumerate(generate_edge_case_readings(random.Random(1)))
    ]
    columns = ["remarks", *reversed(READING_MEASURES), "ts"]
    padding = [None] * 20
    sheet = [[*padding, *columns[:-1], "datetime"]]
    sheet += [[*padding, *(row.get(name) for name in columns)] for row in readings]
    decoded_df = decode_accepted_rows(
        spark, build_workbook(sheet, shared_strings=shared_strings)
    )
    expected_df = nan_to_null(create_df(spark, "grid_readings", readings))
    assert_same_rows(decoded_df.select(columns), expected_df.select(columns))


def test_measures_accept_only_numbers_formula_results_and_numeric_text(spark):
    cases = [
        (12, 12.0),
        (" -1.5e2\t", -150.0),
        ("+.5", 0.5),
        (RawCell("n", "<f>1+2</f><v>3</v>"), 3.0),
        (RawCell("str", '<f>"4"</f><v>4</v>'), 4.0),
        (RawCell("n", "<f>1+2</f>"), None),
        (RawCell("e", "<v>#REF!</v>"), None),
        (RawCell("b", "<v>1</v>"), None),
        *(
            (text, None)
            for text in ("n/a", "NaN", "Infinity", "1e999", "1d", "0x10", "1,200", "")
        ),
    ]
    decoded_df = decode_accepted_rows(
        spark, build_workbook([HEADER] + [[NOON, cell] for cell, _ in cases])
    )
    assert collect_column(decoded_df, "demand_mw", "sheet_row") == [
        expected for _, expected in cases
    ]


def test_parses_serial_and_text_timestamps_regardless_of_session_timezone(spark):
    cases = [
        (45293.4999999, NOON),
        ("2024-01-02 12:00", NOON),
        ("2024-01-02T12:00:07", NOON.replace(second=7)),
        ("2024-03-10 02:30", datetime(2024, 3, 10, 2, 30)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30)),
        ("", None),
        (None, None),
    ]
    decoded_df = decode_accepted_rows(
        spark, build_workbook([HEADER] + [[cell, 1] for cell, _ in cases])
    )
    assert collect_column(decoded_df, "ts", "sheet_row") == [
        expected for _, expected in cases
    ]


def test_invalid_timestamp_rejects_entire_file(spark):
    invalid_timestamps = [
        "2023-02-29 00:00",
        "2024-01-02 24:00",
        "2024-01-02 12:00:60",
        "2024-01-02",
        "2024-1-2 12:00",
        "2024-01-02 12:00Z",
        "2024-01-02 12:00\n",
        "45293.5",
        " ",
        1e300,
        RawCell("e", "<v>#N/A</v>"),
    ]
    decoded_df = decode(
        spark,
        [build_workbook([HEADER, [NOON, 1], [cell, 2]]) for cell in invalid_timestamps],
    )
    statuses = collect_sorted_tuples(
        READINGS.verdicts(decoded_df), "status", "reason", "n_rows"
    )
    expected = ("bad_time", "malformed or impossible time in row 3", None)
    assert statuses == [expected] * len(invalid_timestamps)
    assert READINGS.accepted_rows(decoded_df).isEmpty()


def test_assigns_first_matching_status_to_each_file(spark):
    valid_workbook = build_workbook([HEADER, [NOON, 1]])
    cases = [
        (b"", "unreadable", None),
        (b"Export failed", "unreadable", None),
        (valid_workbook[: len(valid_workbook) // 2], "unreadable", None),
        (build_zip_archive({"readme.txt": "no workbook"}), "unreadable", None),
        (build_workbook([HEADER, [RawCell("n", "<v>1")]]), "unreadable", None),
        (build_workbook([HEADER, [RawCell("s", "<v>99</v>")]]), "unreadable", None),
        (build_workbook([]), "missing_header", None),
        (
            build_workbook([["Datetime"], ["never"]], second_sheet=[HEADER]),
            "missing_header",
            None,
        ),
        (build_workbook([[], HEADER, [NOON, 1]]), "missing_header", None),
        (build_workbook([HEADER]), "accepted", 0),
        (valid_workbook, "accepted", 1),
    ]
    status_df = READINGS.verdicts(decode(spark, [case[0] for case in cases]))
    statuses = collect_sorted_tuples(status_df, "file_id", "status", "n_rows")
    assert [row[1:] for row in statuses] == [case[1:] for case in cases]


def test_preserves_row_numbers_and_uses_leftmost_duplicate_header(spark):
    rich_text = RawCell(
        "inlineStr", "<is><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is>"
    )
    sheet = [
        ["gas", "datetime", "gas", "unknown", "remarks"],
        [1, NOON, 2, 3, rich_text],
        [],
        ["", RawCell("n", "")],
        [None, None, None, "only an unknown column"],
    ]
    decoded_df = decode_accepted_rows(
        spark, build_workbook(sheet, second_sheet=[HEADER, [NOON, 9]])
    )
    assert collect_sorted_tuples(
        decoded_df, "sheet_row", "gas", "demand_mw", "remarks"
    ) == [
        (2, 1.0, None, "ab"),
        (5, None, None, None),
    ]


def test_cells_without_addresses_are_read_sequentially(spark):
    decoded_df = decode_accepted_rows(
        spark, build_workbook([HEADER, [NOON, 5]], addresses=False)
    )
    assert collect_sorted_tuples(decoded_df, "sheet_row", "ts", "demand_mw") == [
        (2, NOON, 5.0)
    ]


def test_weather_skips_first_three_rows_even_if_blank_and_strips_header_units(spark):
    headers = [
        "time (local)",
        "temperature_2m (°C)",
        "temperature_2m (°F)",
        " wind_speed_10m",
    ]
    payload = build_workbook([["time", "site"], [], [], headers, [NOON, 20.5, 68.9, 3]])
    decoded_df = decode_accepted_rows(spark, payload, WEATHER)
    assert collect_sorted_tuples(
        decoded_df, "sheet_row", "ts", "temperature_2m", "wind_speed_10m"
    ) == [(5, NOON, 20.5, None)]
