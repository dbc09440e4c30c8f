"""Cleaning of raw readings and weather data ahead of feature engineering."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SELECTED_MEASURES, REDUNDANT_WEATHER, SERIES
from hourahead.functions.clock import timestamp_ntz_literal
from hourahead.functions.nulls import null_column_names
from hourahead.operators.fill import build_fill_report
from hourahead.operators.impute import KnnImputer
from hourahead.operators.outliers import mask_outliers
from hourahead.operators.resample import (
    SeriesSizes,
    compute_daily_means,
    fill_calendar,
    resample_hourly,
)
from hourahead.operators.selection import drop_columns, filter_since
from hourahead.settings import Cleaning

# Audit columns that record how `clean_readings` changed each hourly row.
NOTES = ("is_outlier", "filled")
# Maximum cells of one series to impute in a single task: about 15 years of one measure.
_MAX_CELLS_PER_SEARCH = 131_072


def clean_readings(
    readings: DataFrame,
    cleaning: Cleaning = Cleaning(),
    measures: Sequence[str] = SELECTED_MEASURES,
    keys: Sequence[str] = SERIES,
    *,
    wanted: Sequence[str] | None = None,
    newest: int | None = None,
) -> DataFrame:
    """Resample to hourly rows, set demand outliers to null and impute missing values.

    `is_outlier` flags the hours whose demand was masked, and `filled` lists each hour's measures
    that were null before imputation. All measures are used in the nearest-neighbour search, but
    only those in `wanted` (default: all) are imputed and returned. If set, `newest` limits
    imputation to that many of each series' latest hours.
    """
    wanted = measures if wanted is None else wanted
    fit_cutoff = cleaning.learn_before
    fit_filter = (
        None if fit_cutoff is None else F.col("ts") < timestamp_ntz_literal(fit_cutoff)
    )
    sizes = SeriesSizes.of(readings, keys)
    radius_hours = cleaning.donor_radius_hours
    n_cores = readings.sparkSession.sparkContext.defaultParallelism
    whole_series = radius_hours is None and _can_search_whole(
        sizes, len(wanted), n_cores
    )
    hourly_df = resample_hourly(
        readings, measures, keys, sizes=sizes, by_series=whole_series
    )
    masked_df = mask_outliers(hourly_df, cleaning, DEMAND, keys, learn_from=fit_filter)
    imputer = KnnImputer(
        cleaning.neighbours, measures, keys, radius_hours, whole_series=whole_series
    )
    flagged_df = masked_df.withColumn("filled", null_column_names(wanted))
    imputed_df = imputer.fill(flagged_df, wanted, learn_from=fit_filter, newest=newest)
    return imputed_df.select(*keys, "ts", *wanted, "is_outlier", "filled")


def clean_demand(
    readings: DataFrame, cleaning: Cleaning = Cleaning(), keys: Sequence[str] = SERIES
) -> DataFrame:
    """Run `clean_readings` for demand only, avoiding the cost of imputing the other measures."""
    cleaned = clean_readings(readings, cleaning, keys=keys, wanted=[DEMAND])
    return cleaned.drop(*NOTES)


def cleaning_report(
    cleaned: DataFrame,
    measures: Sequence[str] = SELECTED_MEASURES,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Count masked outliers, and nulls before and after imputation, per series and measure.

    `cleaned` is the output of `clean_readings`.
    """
    report_df = build_fill_report(
        cleaned, measures, keys, n_outliers=F.count_if("is_outlier")
    )
    is_demand = F.col("column_name") == DEMAND
    return report_df.withColumn(
        "n_outliers", F.when(is_demand, F.col("n_outliers")).otherwise(0)
    )


def daily_before_after(
    readings: DataFrame, cleaned: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute mean demand before and after cleaning for every day that the cleaned series spans."""
    mean_col = f"mean_{DEMAND}"
    raw_daily_df = compute_daily_means(readings, keys=keys).selectExpr(
        *keys, "day", f"{mean_col} as raw_mean_mw"
    )
    joined_df = compute_daily_means(cleaned, keys=keys).join(
        raw_daily_df, [*keys, "day"], "left"
    )
    daily_df = joined_df.selectExpr(
        *keys, "day", "n_rows as n_hours", "raw_mean_mw", f"{mean_col} as clean_mean_mw"
    )
    return fill_calendar(daily_df, ["n_hours"], keys)


def clean_weather(
    weather: DataFrame,
    start: datetime = Cleaning.weather_start,
    redundant_cols: Sequence[str] = REDUNDANT_WEATHER,
) -> DataFrame:
    """Keep weather from `start` onwards and drop redundant columns. Hours are not deduplicated."""
    return drop_columns(filter_since(weather, start), redundant_cols)


def _can_search_whole(sizes: SeriesSizes, n_targets: int, n_cores: int) -> bool:
    """Check if the longest series fits in one tile, or in both the cell limit and one core's share."""
    max_hours = 24 * sizes.most_days
    if max_hours <= KnnImputer.tile_receivers:
        return True
    within_cell_limit = max_hours * n_targets <= _MAX_CELLS_PER_SEARCH
    return within_cell_limit and sizes.most_days * n_cores <= sizes.n_days
