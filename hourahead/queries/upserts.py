"""Queries that upsert new, late-arriving and corrected data into stored tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators.selection import filter_before, filter_since
from hourahead.plans import upsert
from hourahead.plans.refresh import LagTable
from hourahead.queries import inputs
from hourahead.sources.tables import read_table
from hourahead.storage.scratch import new_run_folder

# The initial load includes only readings received before this time.
INITIAL_LOAD_CUTOFF = datetime(2024, 1, 1)


def upsert_hourly_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the hourly table, then upsert two batches: the next week's arrivals and the rest."""
    readings = inputs.readings(spark, sf_dir)
    new_readings = filter_since(readings, INITIAL_LOAD_CUTOFF, "received_at")
    first_week_end = INITIAL_LOAD_CUTOFF + timedelta(weeks=1)
    table = upsert.HourlyReadings(spark, new_run_folder(spark, "hourly_readings"))
    table.merge("initial", filter_before(readings, INITIAL_LOAD_CUTOFF, "received_at"))
    table.merge(
        "first-week", filter_before(new_readings, first_week_end, "received_at")
    )
    table.merge("rest", filter_since(new_readings, first_week_end, "received_at"))
    return table.read_changes(since=INITIAL_LOAD_CUTOFF)


def refresh_lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the lag feature table, upsert readings received later and return the affected rows."""
    readings = inputs.readings(spark, sf_dir)
    table = LagTable(spark, new_run_folder(spark, "lag_features"))
    table.merge("initial", filter_before(readings, INITIAL_LOAD_CUTOFF, "received_at"))
    table.merge("later", filter_since(readings, INITIAL_LOAD_CUTOFF, "received_at"))
    return table.read("later")


def merge_workbook_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and corrected workbooks, keeping the latest delivery per grid and hour."""
    workbooks = read_table(spark, sf_dir, "reading_workbooks")
    output_dir = new_run_folder(spark, "delivered_hours")
    return upsert.merge_workbook_deliveries(
        inputs.readings(spark, sf_dir), workbooks, output_dir
    )


def upsert_indicator_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert indicator releases into a long-format table; nulls never overwrite existing values."""
    releases = read_table(spark, sf_dir, "indicator_files")
    output_dir = new_run_folder(spark, "indicator_values")
    return upsert.upsert_indicator_releases(
        inputs.indicators(spark, sf_dir), releases, output_dir
    )
