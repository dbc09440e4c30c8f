"""Calendar, lag and rolling features for hourly data.

Lags and windows are row-based, not time-based, so after an outage they look further back than
their names suggest; `add_time_based_lag_features` is the alternative. No feature uses the current
row's demand. All share one window spec, so any combination costs one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES, lag_column, rolling_mean_column
from hourahead.functions.calendar import (
    calendar_parts,
    cyclical_encoding,
    peak_flags,
    weekend_flag,
)
from hourahead.functions.clock import HOUR, time_bucket_index
from hourahead.settings import Features


def time_ordered_window(keys: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending timestamp."""
    return Window.partitionBy(*keys).orderBy("ts")


def add_calendar_features(df: DataFrame, settings: Features = Features()) -> DataFrame:
    """Add calendar parts, weekend and peak flags, and cyclical encodings of hour and month."""
    hour = F.col("hour")
    return df.withColumns(calendar_parts(F.col("ts"))).withColumns(
        {
            **weekend_flag(F.col("dayofweek"), settings.weekend_days),
            **peak_flags(hour, settings.day_peak, settings.evening_peak),
            **cyclical_encoding("hour", hour, 24),
            **cyclical_encoding("month", F.col("month"), 12),
        }
    )


def add_lag_features(
    hourly: DataFrame,
    lags: Sequence[int] = Features.lags,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add a lagged demand column for each row offset in `lags`."""
    window = time_ordered_window(keys)
    return hourly.withColumns(
        {lag_column(n): F.lag(value, n).over(window) for n in lags}
    )


def add_rolling_means(
    hourly: DataFrame,
    widths: Sequence[int] = Features.mean_windows,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add a rolling mean of the preceding rows for each window width (minimum one row)."""
    window = time_ordered_window(keys)
    mean = F.avg(value)
    return hourly.withColumns(
        {rolling_mean_column(n): mean.over(window.rowsBetween(-n, -1)) for n in widths}
    )


def add_rolling_std(
    hourly: DataFrame,
    width: int = Features.std_window,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add the sample standard deviation of up to `width` preceding rows (minimum two rows)."""
    trailing_window = time_ordered_window(keys).rowsBetween(-width, -1)
    return hourly.withColumn(
        f"demand_rstd_{width}h", F.stddev_samp(value).over(trailing_window)
    )


def add_lagged_diff(
    hourly: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add the difference between the two preceding rows."""
    window = time_ordered_window(keys)
    diff = F.lag(value, 1).over(window) - F.lag(value, 2).over(window)
    return hourly.withColumn("demand_diff_1h", diff)


def add_rolling_features(
    hourly: DataFrame,
    settings: Features = Features(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add the rolling means, rolling standard deviation and lagged difference."""
    return (
        hourly.transform(add_rolling_means, settings.mean_windows, value, keys)
        .transform(add_rolling_std, settings.std_window, value, keys)
        .transform(add_lagged_diff, value, keys)
    )


def add_history_features(
    hourly: DataFrame,
    settings: Features = Features(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add the lag features followed by the rolling features."""
    return add_rolling_features(
        add_lag_features(hourly, settings.lags, value, keys), settings, value, keys
    )


def add_all_features(
    hourly: DataFrame,
    settings: Features = Features(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add all calendar, lag and rolling features."""
    return add_history_features(
        add_calendar_features(hourly, settings), settings, value, keys
    )


def add_time_based_lag_features(
    hourly: DataFrame,
    lags: Sequence[int] = Features.lags,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add lags and `target` by time offset, with null where the offset hour is missing.

    `unbroken` is true if no hour is missing from the longest lag through the target, in which case
    row-based lags give the same values.
    """
    hour = F.col("_hour")
    window = Window.partitionBy(*keys).orderBy(hour)
    offsets = {**{lag_column(n): -n for n in lags}, "target": 1}
    shifted_cols = {
        name: F.max(value).over(window.rangeBetween(n, n))
        for name, n in offsets.items()
    }
    span_hours = F.lead(hour).over(window) - F.lag(hour, max(lags)).over(window)
    indexed_df = hourly.withColumn("_hour", time_bucket_index(F.col("ts"), HOUR))
    is_contiguous = span_hours.eqNullSafe(max(lags) + 1)
    return indexed_df.withColumns({**shifted_cols, "unbroken": is_contiguous}).drop(
        "_hour"
    )


def get_earliest_rows(
    hourly: DataFrame, n_rows: int, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the earliest `n_rows` rows of each series, numbered from 1 in `row_no`."""
    ranked_df = hourly.withColumn(
        "row_no", F.row_number().over(time_ordered_window(keys))
    )
    return ranked_df.filter(F.col("row_no") <= n_rows)


def get_latest_rows(
    hourly: DataFrame, n_rows: int, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the latest `n_rows` rows of each series."""
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("ts")))
    return (
        hourly.withColumn("_age", recency_rank)
        .filter(F.col("_age") <= n_rows)
        .drop("_age")
    )


def preview_features(
    hourly: DataFrame, days: int = 14, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the first `days` x 24 rows per series with the main features, for manual review."""
    return (
        get_earliest_rows(hourly, days * 24, keys)
        .select(*keys, "ts", "row_no", value)
        .transform(add_lag_features, (24, 168), value, keys)
        .transform(add_rolling_means, (6, 24), value, keys)
        .transform(add_lagged_diff, value, keys)
    )
