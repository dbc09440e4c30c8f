"""Queries that reshape the annual economic indicators."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators import indicators
from hourahead.plans.prepare import write_annual_indicators
from hourahead.queries import inputs
from hourahead.storage.scratch import new_run_folder


def unpivot_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wide indicator table to one row per indicator and year."""
    return indicators.unpivot_years(inputs.indicators(spark, sf_dir))


def pivot_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the relevant indicators to one row per area and year, without filling gaps."""
    values = indicators.select_relevant_values(inputs.indicators(spark, sf_dir))
    return indicators.pivot_indicators(values).rows


def alias_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the alias and coverage of each indicator that matches a keyword."""
    values = indicators.select_relevant_values(inputs.indicators(spark, sf_dir))
    return indicators.alias_indicators(values)


def annual_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the gap-filled annual dimension table and return it in long format."""
    output_dir = new_run_folder(spark, "annual_indicators")
    annual_dim = write_annual_indicators(inputs.indicators(spark, sf_dir), output_dir)
    return indicators.unpivot_dimension(annual_dim)
