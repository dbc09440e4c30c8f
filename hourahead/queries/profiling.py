"""Queries that profile raw readings and weather."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.operators import correlation, profiling, quantiles, resample
from hourahead.operators.histogram import compute_histogram
from hourahead.operators.outliers import add_fences
from hourahead.plans.profile import READING_COLUMNS, write_profile
from hourahead.queries import inputs
from hourahead.storage.scratch import new_run_folder


def profile_raw_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all profiling reports and return the summary of each grid's raw data."""
    readings = inputs.readings(spark, sf_dir)
    weather = inputs.weather(spark, sf_dir)
    return write_profile(readings, weather, new_run_folder(spark, "profile"))["summary"]


def missing_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per grid and reading column, omitting columns with none."""
    return profiling.profile_missing_values(
        inputs.readings(spark, sf_dir), READING_COLUMNS
    )


def demand_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of each grid's raw demand with 80 equal-width bins to reveal spikes."""
    return compute_histogram(inputs.readings(spark, sf_dir))


def box_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact quartiles, box plot whiskers and outlier counts for each grid's raw demand."""
    return quantiles.compute_boxplot_stats(inputs.readings(spark, sf_dir))


def approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR fences of each grid's raw demand in a single pass."""
    return add_fences(quantiles.approx_quartiles(inputs.readings(spark, sf_dir)))


def resample_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each grid's raw demand to daily means, including days with no readings."""
    return resample.resample_daily(inputs.readings(spark, sf_dir))


def seasonal_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each grid's mean raw demand by hour of day, by day of week and by month."""
    return profiling.compute_seasonal_profile(inputs.readings(spark, sf_dir))


def yearly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each grid's mean raw demand per year, along with its first- and last-year means."""
    return profiling.compute_yearly_growth(inputs.readings(spark, sf_dir))


def timestamp_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the half-hour, misaligned, null and duplicate timestamps in each grid's readings."""
    return profiling.audit_timestamps(inputs.readings(spark, sf_dir))


def infer_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the frequency of each grid's hourly series from its first rows and from all rows."""
    return profiling.infer_frequency(
        resample.get_metered_hours(inputs.readings(spark, sf_dir))
    )


def hourly_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the gaps in each grid's hourly series."""
    return profiling.find_hourly_gaps(
        resample.get_metered_hours(inputs.readings(spark, sf_dir))
    )


def covariate_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each grid's raw demand with temperature and humidity."""
    readings = inputs.readings(spark, sf_dir)
    weather = inputs.weather(spark, sf_dir)
    return correlation.covariate_correlation(readings, weather)


def demand_by_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each grid's raw demand into one-degree temperature bins."""
    readings = inputs.readings(spark, sf_dir)
    weather = inputs.weather(spark, sf_dir)
    return correlation.demand_by_temperature(readings, weather)


def weather_redundancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between weather measures to identify redundant features."""
    return correlation.pairwise_correlation(inputs.weather(spark, sf_dir))


def demand_autocorrelation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the autocorrelation of hourly demand per grid and lag."""
    return correlation.autocorrelation(inputs.load_hourly_demand(spark, sf_dir))
