"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import random
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hourahead.plans.ingest import LoadedFiles
from hourahead.plans.upsert import HourlyReadings
from hourahead.queries import inputs, streams_sql
from hourahead.queries.ingest import ingest_reading_workbooks
from hourahead.sources.deliveries import READINGS
from hourahead.sources.tables import stream_table
from hourahead.streaming import accuracy, ingest, pairing
from tests.support.awkward import (
    generate_edge_case_forecast_log,
    generate_edge_case_readings,
    generate_edge_case_weather,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    append_parquet_file,
    timestamp_at,
    collect_sorted_tuples,
)
from tests.support.workbooks import (
    build_corrupted_workbooks,
    build_delivery_rows,
    build_workbook,
)


class StreamHarness:
    """Manage the append-only source tables and output directory of a streaming query under test."""

    def __init__(self, spark, base_dir: Path):
        self.tables = base_dir / "tables"
        self.output = str(base_dir / "output")
        self.stream = partial(stream_table, spark, str(self.tables))

    def deliver(self, start_query, *batches: dict[str, list[dict]]) -> None:
        """Append each batch and run the query, forcing a replay of the second micro-batch."""
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                append_parquet_file(self.tables, table, rows)
            start_query().awaitTermination()
            if batch_index == 1:
                # Simulate a failure after the batch is written but before it is committed.
                for name in ("1", ".1.crc"):
                    (commit_file,) = Path(self.output).glob(
                        f"progress/*/commits/{name}"
                    )
                    commit_file.unlink()
                start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_three_batches(table, rows):
    return [{table: rows[offset::3]} for offset in range(3)]


def generate_out_of_order_batches():
    return split_into_three_batches(
        "grid_readings", generate_edge_case_readings(random.Random(7))
    )


def test_streaming_weather_join_matches_batch_result(spark, feed):
    def start_query():
        input_streams = feed.stream("grid_readings"), feed.stream("weather_obs")
        return pairing.start_weather_pairs(*input_streams, feed.output)

    weather_batches = split_into_three_batches(
        "weather_obs", generate_edge_case_weather(random.Random(8))
    )
    feed.deliver(
        start_query,
        *(a | b for a, b in zip(generate_out_of_order_batches(), weather_batches)),
    )
    expected = run_sql(streams_sql.STREAM_JOIN_WEATHER_SQL, feed.tables)
    assert_same_rows(pairing.read_weather_pairs(spark, feed.output), expected)


def test_streaming_daily_accuracy_matches_batch_result(spark, feed):
    def start_query():
        return accuracy.start_daily_accuracy(feed.stream("forecast_log"), feed.output)

    feed.deliver(
        start_query,
        *split_into_three_batches(
            "forecast_log", generate_edge_case_forecast_log(random.Random(9))
        ),
    )
    expected = run_sql(streams_sql.STREAM_FORECAST_ACCURACY_SQL, feed.tables)
    assert_same_rows(accuracy.read_daily_accuracy(spark, feed.output), expected)


def test_streaming_ingest_loads_workbooks_exactly_once_and_tolerates_corrupted_files(
    spark, feed
):
    def start_query():
        return ingest.start_ingest(feed.stream(READINGS.table), READINGS, feed.output)

    valid_workbook = build_workbook([["datetime", "demand_mw"], [timestamp_at(0), 1]])
    feed.deliver(
        start_query,
        *split_into_three_batches(
            READINGS.table,
            build_delivery_rows(
                [valid_workbook, valid_workbook, b"", valid_workbook, b""]
            ),
        ),
    )
    loaded = LoadedFiles(spark, READINGS, feed.output)
    assert collect_sorted_tuples(loaded.rows(), "file_id") == [(1,), (2,), (4,)]
    assert collect_sorted_tuples(loaded.quarantine(), "file_id") == [(3,), (5,)]

    corrupted_workbooks = build_corrupted_workbooks([["datetime"], [timestamp_at(0)]])
    feed.deliver(
        start_query,
        {READINGS.table: build_delivery_rows(corrupted_workbooks, first_id=6)},
    )
    assert loaded.ledger().count() == 5 + len(corrupted_workbooks)
