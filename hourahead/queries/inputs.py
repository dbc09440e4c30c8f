"""Input DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators import resample
from hourahead.sources.tables import read_table


def readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw meter readings."""
    return read_table(spark, input_dir, "grid_readings")


def weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw weather observations."""
    return read_table(spark, input_dir, "weather_obs")


def indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the wide table of published indicators."""
    return read_table(spark, input_dir, "econ_indicators")


def forecast_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the logged forecasts and their actuals."""
    return read_table(spark, input_dir, "forecast_log")


def read_deliveries(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    """Read the meter workbook, weather workbook, indicator file and grid tables, in that order."""
    table_names = ("reading_workbooks", "weather_workbooks", "indicator_files", "grids")
    return [read_table(spark, input_dir, name) for name in table_names]


def load_hourly_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return mean demand per grid and hour, including outliers."""
    return resample.compute_hourly_demand(readings(spark, input_dir))
