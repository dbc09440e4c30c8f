"""Data profiling: completeness, timestamp and seasonality reports on data before cleaning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES
from hourahead.functions.calendar import seasonal_components
from hourahead.functions.clock import HOUR, steps_between
from hourahead.functions.nulls import null_count
from hourahead.operators.features import time_ordered_window
from hourahead.operators.selection import drop_undated


def summarise_table(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the row count, total null count across `columns` and time range for each series."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.lit(len(columns)).alias("n_columns"),
        sum(map(null_count, columns)).alias("n_missing"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def profile_missing_values(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return the null count and percentage of each column with nulls, ranked by ascending count."""
    null_counts = ", ".join(
        f"named_struct('n_missing', count_if(`{name}` is null), 'column_name', '{name}')"
        for name in columns
    )
    ranking = F.expr(f"sort_array(filter(array({null_counts}), c -> c.n_missing > 0))")
    totals = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), ranking.alias("ranking")
    )
    return totals.select(
        "*", F.posexplode("ranking").alias("position", "entry")
    ).selectExpr(
        *keys,
        "entry.column_name",
        "entry.n_missing",
        "bround(100 * entry.n_missing / n_rows, 2) as pct_missing",
        "position + 1 as rank_no",
    )


def audit_timestamps(
    readings: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Count readings by offset within the hour, and count duplicate and conflicting timestamps."""
    ts_counts = readings.groupBy(*keys, "ts").agg(
        F.count("*").alias("n"), (F.min(value) < F.max(value)).alias("conflicts")
    )
    n = F.col("n")
    has_timestamp = F.col("ts").isNotNull()
    seconds_past_hour = F.expr("minute(ts) * 60 + extract(second from ts)")

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    return ts_counts.groupBy(*keys).agg(
        F.sum(n).alias("n_rows"),
        count_readings_if(~has_timestamp).alias("n_undated"),
        count_readings_if(seconds_past_hour == 0).alias("n_on_hour"),
        count_readings_if(seconds_past_hour == 1800).alias("n_half_hour"),
        count_readings_if(~seconds_past_hour.isin(0, 1800)).alias("n_other"),
        F.count("ts").alias("n_times"),
        F.count_if(has_timestamp & (n > 1)).alias("n_repeated_times"),
        F.count_if(has_timestamp & F.col("conflicts")).alias("n_conflicting_times"),
    )


def infer_frequency(
    hourly: DataFrame, head: int = 100, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Infer each series' time step in seconds, from the first `head` rows and from all rows.

    The step is null if the intervals are irregular or the series has fewer than three rows.
    """
    window = time_ordered_window(keys)
    steps = hourly.select(
        *keys,
        F.row_number().over(window).alias("row_no"),
        steps_between(
            F.lag("ts").over(window), F.col("ts"), timedelta(seconds=1)
        ).alias("step"),
    )

    def get_constant_step(step: Column) -> Column:
        return F.when((F.count(step) >= 2) & (F.min(step) == F.max(step)), F.min(step))

    return steps.groupBy(*keys).agg(
        F.count("*").alias("n_hours"),
        get_constant_step(F.when(F.col("row_no") <= head, F.col("step"))).alias(
            "step_seconds"
        ),
        get_constant_step(F.col("step")).alias("whole_step_seconds"),
    )


def find_hourly_gaps(hourly: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Return the first missing hour, last missing hour and length of each gap within a series."""
    gap_start = F.col("ts") + HOUR
    next_ts = F.col("resumed")
    with_next_ts = hourly.withColumn(
        "resumed", F.lead("ts").over(time_ordered_window(keys))
    )
    return with_next_ts.filter(next_ts > gap_start).select(
        *keys,
        gap_start.alias("gap_start"),
        (next_ts - HOUR).alias("gap_end"),
        steps_between(gap_start, next_ts, HOUR).alias("missing_hours"),
    )


def group_by_calendar_buckets(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group timestamped rows by `keys`, `dimension` (hour, weekday or month) and `bucket`."""
    buckets = seasonal_components(F.col("ts"))
    with_buckets = drop_undated(rows).withColumns(buckets)
    id_cols = [name for name in rows.columns if name not in buckets]
    unpivoted = with_buckets.unpivot(id_cols, list(buckets), "dimension", "bucket")
    return unpivoted.groupBy(*keys, "dimension", "bucket")


def compute_seasonal_profile(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the mean by hour of day, by weekday and by month in a single scan."""
    return group_by_calendar_buckets(rows.select(*keys, "ts", value), keys).agg(
        *_mean_and_count(value)
    )


def compute_yearly_growth(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the mean per calendar year, along with each series' first- and last-year means."""
    by_year = drop_undated(rows).groupBy(*keys, F.year("ts").alias("year"))
    series_window = Window.partitionBy(*keys)
    mean_col = f"mean_{value}"
    return by_year.agg(*_mean_and_count(value)).withColumns(
        {
            "first_year_mw": F.min_by(mean_col, "year").over(series_window),
            "last_year_mw": F.max_by(mean_col, "year").over(series_window),
        }
    )


def _mean_and_count(value: str) -> tuple[Column, Column]:
    return F.avg(value).alias(f"mean_{value}"), F.count(value).alias("n_values")
