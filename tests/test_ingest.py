"""Tests for idempotent file ingestion, quarantine and auditing, using synthetic files."""

import os
from datetime import UTC, datetime

import pytest
from hourahead.plans import ingest as loading
from hourahead.queries import ingest as queries
from hourahead.sources.deliveries import INDICATORS, READINGS
from tests.support.tables import timestamp_at, create_df, collect_sorted_tuples
from tests.support.workbooks import (
    build_corrupted_workbooks,
    build_delivery_rows,
    build_workbook,
)


def build_single_reading_workbook(demand):
    return build_workbook([["datetime", "demand_mw"], [timestamp_at(0), demand]])


def load(spark, payloads, output_dir):
    return loading.ingest(
        create_df(spark, READINGS.table, build_delivery_rows(payloads)),
        READINGS,
        str(output_dir),
    )


def test_quarantines_rejected_files_and_loads_valid_files(spark, tmp_path):
    loaded = load(
        spark,
        [
            build_single_reading_workbook(1),
            b"not a workbook",
            build_single_reading_workbook(3),
        ],
        tmp_path,
    )
    assert collect_sorted_tuples(loaded.rows(), "file_id", "demand_mw") == [
        (1, 1.0),
        (3, 3.0),
    ]
    (rejected,) = loaded.quarantine().collect()
    assert (rejected.file_id, rejected.status) == (2, "unreadable")
    assert rejected.payload == b"not a workbook" and "zip" in rejected.reason


def test_corrupted_archives_do_not_fail_ingestion(spark, tmp_path):
    payloads = build_corrupted_workbooks(
        [["datetime", "demand_mw"], [timestamp_at(0), 1]]
    )
    loaded = load(spark, payloads, tmp_path)
    status_counts = dict(
        collect_sorted_tuples(loaded.ledger().groupBy("status").count())
    )
    assert status_counts["accepted"] + status_counts["unreadable"] == len(payloads)
    assert (
        collect_sorted_tuples(loaded.rows(), "ts", "demand_mw")
        == [(timestamp_at(0), 1)] * status_counts["accepted"]
    )
    assert any(
        "LZMAError" in reason
        for (reason,) in collect_sorted_tuples(loaded.quarantine(), "reason")
    )


def test_rerun_loads_only_new_files(spark, tmp_path):
    payloads = [build_single_reading_workbook(1), b""]
    load(spark, payloads, tmp_path)
    assert load(spark, payloads, tmp_path).count_loads() == 1
    loaded = load(spark, [*payloads, payloads[0]], tmp_path)
    assert collect_sorted_tuples(loaded.rows(), "file_id") == [(1,), (3,)]
    assert collect_sorted_tuples(loaded.rows(load=1), "file_id") == [(3,)]
    assert (loaded.quarantine().count(), loaded.ledger().count()) == (1, 3)


def test_interrupted_load_is_not_visible_and_is_overwritten_on_retry(
    spark, tmp_path, monkeypatch
):
    payloads = [build_single_reading_workbook(1), build_single_reading_workbook(2)]
    loaded = load(spark, payloads[:1], tmp_path)
    original_write_table = loading.write_table

    def fail_on_ledger_write(rows, path):
        if "/ledger/" in path:
            raise InterruptedError
        original_write_table(rows, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "write_table", fail_on_ledger_write)
        load(spark, payloads, tmp_path)
    assert collect_sorted_tuples(loaded.rows(), "file_id") == [(1,)]
    assert collect_sorted_tuples(load(spark, payloads, tmp_path).rows(), "file_id") == [
        (1,),
        (2,),
    ]


def test_folder_ingest_parses_grid_ids_from_paths_and_rejects_empty_files(
    spark, tmp_path
):
    input_dir = tmp_path / "in box"
    (input_dir / "grid_17").mkdir(parents=True)
    (input_dir / "grid_17" / "día 1.xlsx").write_bytes(build_single_reading_workbook(1))
    (input_dir / "grid_17" / "empty.xlsx").write_bytes(b"")
    (input_dir / "Grid-77.XLSX").write_bytes(build_single_reading_workbook(2))
    (input_dir / "notes.txt").write_text("ignored")

    def load_folder():
        files_df = READINGS.read_folder(spark, str(input_dir))
        return loading.ingest(files_df, READINGS, str(tmp_path / "out"))

    loaded = load_folder()
    assert collect_sorted_tuples(loaded.rows(), "grid_id", "demand_mw") == [(17, 1.0)]
    rejected = collect_sorted_tuples(loaded.quarantine(), "grid_id", "status")
    assert rejected == [(None, "no_owner"), (17, "unreadable")]
    single_series_df = READINGS.read_folder(spark, str(input_dir), single_series=True)
    assert collect_sorted_tuples(single_series_df, "grid_id") == [(0,), (17,), (17,)]

    (input_dir / "grid_17" / "empty.xlsx").write_bytes(build_single_reading_workbook(3))
    assert collect_sorted_tuples(load_folder().rows(), "demand_mw") == [(1.0,), (3.0,)]


def deliver(path, payload, day):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(payload)
    os.utime(path, (datetime(2024, 3, day, 2, 30, tzinfo=UTC).timestamp(),) * 2)


def test_rerun_does_not_read_already_loaded_files(spark, tmp_path):
    for day in (1, 2):
        deliver(
            tmp_path / "in" / f"grid_{day}.xlsx",
            build_single_reading_workbook(day),
            day,
        )
        files_df = READINGS.read_folder(spark, f"{tmp_path}/in")
        loaded = loading.ingest(files_df, READINGS, f"{tmp_path}/out")
        # Write an invalid checksum so that any later read of this file fails.
        (tmp_path / "in" / f".grid_{day}.xlsx.crc").write_bytes(
            b"crc\0\0\0\2\0" + bytes(99)
        )
    assert collect_sorted_tuples(loaded.rows(), "demand_mw") == [(1,), (2,)]
    with pytest.raises(Exception, match="Checksum"):
        files_df.collect()


def test_reads_single_csv_file_by_path(spark, tmp_path):
    csv_path = tmp_path / "area_4.csv"
    csv_path.write_text(
        "Indicator Name,Indicator Code,2020\nÉnergie,E,5\n", encoding="utf-8-sig"
    )
    files_df = INDICATORS.read_folder(spark, str(csv_path))
    loaded_df = loading.ingest(files_df, INDICATORS, f"{tmp_path}/out").rows()
    assert collect_sorted_tuples(loaded_df, "area_id", "indicator_name", "value") == [
        (4, "Énergie", 5)
    ]


def test_audit_links_duplicates_to_original_file_within_each_source(spark):
    valid_workbook = build_single_reading_workbook(1)
    audit_df = loading.audit_deliveries(
        {
            READINGS: create_df(
                spark,
                READINGS.table,
                build_delivery_rows(
                    [valid_workbook, b"", valid_workbook, b"", valid_workbook]
                ),
            ),
            INDICATORS: create_df(
                spark, INDICATORS.table, build_delivery_rows([""], first_id=9)
            ),
        }
    )
    assert collect_sorted_tuples(
        audit_df, "file_id", "status", "n_rows", "same_as"
    ) == [
        (1, "accepted", 1, None),
        (2, "unreadable", None, None),
        (3, "accepted", 1, 1),
        (4, "unreadable", None, 2),
        (5, "accepted", 1, 1),
        (9, "missing_header", None, None),
    ]


@pytest.mark.parametrize("table", ["reading_workbooks", "weather_workbooks"])
def test_audit_row_counts_match_ingested_sample_data(spark, sample_tables, table):
    loaded_df = getattr(queries, f"ingest_{table}")(spark, sample_tables)
    audit_df = queries.delivery_audit(spark, sample_tables).filter(
        f"source_name = '{table}'"
    )
    audit_counts = collect_sorted_tuples(
        audit_df.filter("n_rows > 0"), "file_id", "n_rows"
    )
    assert audit_counts and audit_counts == collect_sorted_tuples(
        loaded_df.groupBy("file_id").count()
    )
