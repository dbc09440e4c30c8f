"""Batch and streaming readers for the raw tables.

Missing numeric values may be stored as null or NaN. All readers here normalise NaN to null, which
is what the operators expect.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators.selection import nan_to_null
from hourahead.settings import Measures

_WORKBOOK_SCHEMA = "file_id bigint, grid_id bigint, file_path string, received_at timestamp_ntz, payload binary"


def get_table_schemas(measures: Measures = Measures()) -> dict[str, str]:
    """Return DDL schemas by table. `econ_indicators` gains a column yearly, so it is inferred."""
    readings_ddl, weather_ddl = (
        ", ".join(f"{name} double" for name in names)
        for names in (measures.readings, measures.weather)
    )
    return {
        "grids": "grid_id bigint, area_id bigint, grid_name string",
        "grid_readings": (
            f"grid_id bigint, ts timestamp_ntz, {readings_ddl}, remarks string, "
            "received_at timestamp_ntz"
        ),
        "weather_obs": (
            f"obs_id bigint, grid_id bigint, ts timestamp_ntz, {weather_ddl}, month_period string"
        ),
        "forecast_log": (
            "grid_id bigint, ts timestamp_ntz, actual_mw double, forest_mw double, deep_mw double, "
            "compact_mw double, logged_at timestamp_ntz"
        ),
        "reading_workbooks": _WORKBOOK_SCHEMA,
        "weather_workbooks": _WORKBOOK_SCHEMA,
        "indicator_files": (
            "file_id bigint, area_id bigint, file_path string, received_at timestamp_ntz, "
            "payload string"
        ),
    }


def read_table(
    spark: SparkSession, folder: str, name: str, measures: Measures = Measures()
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single Parquet file or a folder of them."""
    schema = get_table_schemas(measures).get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return nan_to_null(reader.parquet(f"{folder}/{name}.parquet"))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    measures: Measures = Measures(),
    max_bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream that picks up newly added files.

    Any backlog is processed in micro-batches of roughly `max_bytes_per_batch`.
    """
    reader = spark.readStream.schema(get_table_schemas(measures)[name])
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # By default, Spark ignores added files that were modified over a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return nan_to_null(reader.parquet(f"{folder}/{{{name}.parquet}}"))


@dataclass(frozen=True)
class RawTables:
    """The input tables for a forecast.

    `indicators` is either wide, with one column per year, or long, with `year` and `value`.
    `grids` maps each grid to the area whose indicators apply to it.
    """

    readings: DataFrame
    weather: DataFrame
    indicators: DataFrame
    grids: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, measures: Measures = Measures()
    ) -> "RawTables":
        """Read the input tables from `folder`."""
        table_names = ("grid_readings", "weather_obs", "econ_indicators", "grids")
        return cls(*(read_table(spark, folder, name, measures) for name in table_names))

    @property
    def spark(self) -> SparkSession:
        """The Spark session the tables belong to."""
        return self.readings.sparkSession
