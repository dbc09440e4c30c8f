"""Profile raw readings and weather to expose data quality issues before cleaning."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import READING_MEASURES, WEATHER_MEASURES
from hourahead.operators import profiling
from hourahead.operators.correlation import covariate_correlation
from hourahead.operators.histogram import compute_histogram
from hourahead.operators.quantiles import compute_boxplot_stats
from hourahead.operators.resample import resample_daily
from hourahead.settings import Settings
from hourahead.storage.output import OutputFolder

READING_COLUMNS = ("ts", *READING_MEASURES, "remarks")
WEATHER_COLUMNS = ("ts", *WEATHER_MEASURES)


def summarise_sources(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarise the size, missing values and time range of each grid's readings and weather."""
    readings_summary, weather_summary = (
        profiling.summarise_table(df, columns).select(
            F.lit(name).alias("source_name"), "*"
        )
        for name, df, columns in (
            ("grid_readings", readings, READING_COLUMNS),
            ("weather_obs", weather, WEATHER_COLUMNS),
        )
    )
    return readings_summary.union(weather_summary)


def write_profile(
    readings: DataFrame,
    weather: DataFrame,
    output: str,
    settings: Settings = Settings(),
    *,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Write the summary and all exploratory reports, and return them keyed by name.

    Most reports read only two or three columns, so each scans the source instead of a shared cache.
    """
    return OutputFolder(readings.sparkSession, output, resume).tables(
        covariate_correlation=partial(covariate_correlation, readings, weather),
        box_summary=partial(
            compute_boxplot_stats, readings, settings.cleaning.iqr_multiplier
        ),
        demand_histogram=partial(compute_histogram, readings),
        summary=partial(summarise_sources, readings, weather),
        missing_profile=partial(
            profiling.profile_missing_values, readings, READING_COLUMNS
        ),
        resample_daily=partial(resample_daily, readings),
        seasonal_profile=partial(profiling.compute_seasonal_profile, readings),
        yearly_growth=partial(profiling.compute_yearly_growth, readings),
    )
