"""Queries that join weather and indicators to demand."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.columns import DEMAND, SELECTED_WEATHER, MAIN_WEATHER, SERIES
from hourahead.operators import asof, joins
from hourahead.operators.cleaning import clean_weather
from hourahead.operators.indicators import annual_indicators, pack_indicators
from hourahead.plans.prepare import write_merged
from hourahead.queries import inputs
from hourahead.sources.tables import RawTables, read_table
from hourahead.storage.scratch import new_run_folder


def join_asof_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each raw reading to the nearest weather observation within one hour."""
    demand = inputs.readings(spark, sf_dir).select(*SERIES, "ts", DEMAND)
    return asof.join_asof_nearest(demand, inputs.weather(spark, sf_dir), MAIN_WEATHER)


def join_covariates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join hourly demand to weather on grid and hour, keeping unmatched hours."""
    weather = clean_weather(inputs.weather(spark, sf_dir))
    joined = joins.join_covariates(inputs.load_hourly_demand(spark, sf_dir), weather)
    return joined.select(*SERIES, "ts", "obs_id", DEMAND, *SELECTED_WEATHER)


def join_annual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join hourly demand to the annual indicators on the grid's area and the calendar year."""
    annual_dim = annual_indicators(inputs.indicators(spark, sf_dir))
    grids = read_table(spark, sf_dir, "grids")
    return joins.join_annual(
        inputs.load_hourly_demand(spark, sf_dir), grids, annual_dim
    )


def merge_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join cleaned hourly readings to weather and indicators, fill gaps and write the result."""
    tables = write_merged(
        RawTables.read(spark, sf_dir), new_run_folder(spark, "merge_sources")
    )
    return pack_indicators(tables["merged"], after=SELECTED_WEATHER[-1])


def merge_fill_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the merged table and return each column's null count before and after filling."""
    tables = write_merged(
        RawTables.read(spark, sf_dir), new_run_folder(spark, "merge_sources")
    )
    return tables["fill_report"]
