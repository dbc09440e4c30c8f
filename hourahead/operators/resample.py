"""Resampling irregular readings to hourly or daily frequency."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SELECTED_MEASURES, SERIES
from hourahead.operators import skew
from hourahead.operators.selection import drop_empty_rows, drop_undated
from hourahead.session import choose_partition_count

# Maximum readings aggregated per task when there is roughly one reading per hour.
_READINGS_PER_TASK = 400_000
# Up to this many readings per day, map-side aggregation saves too little to be worthwhile.
_SPARSE_READINGS_PER_DAY = 96


@dataclass(frozen=True)
class SeriesSizes:
    """Distribution of readings across series and days, used to choose a partitioning strategy.

    Attributes:
        n_rows: The number of readings with a non-null timestamp.
        n_days: The number of days with readings, summed over all series.
        fullest_day: The maximum number of readings for one series on one day.
        most_days: The maximum number of days with readings in one series.
        hot: Key hashes of the series that each exceed a quarter of the per-task reading limit, or
            None if there are too many to list.
    """

    n_rows: int
    n_days: int
    fullest_day: int
    most_days: int
    hot: Sequence[int] | None

    @classmethod
    def of(cls, readings: DataFrame, keys: Sequence[str] = SERIES) -> "SeriesSizes":
        """Compute the statistics in a single scan of the key and timestamp columns."""
        daily_counts = (
            drop_undated(readings).groupBy(*keys, F.col("ts").cast("date")).count()
        )
        series_stats = daily_counts.groupBy(*keys).agg(
            F.sum("count").alias("_rows"),
            F.count("*").alias("_days"),
            F.max("count").alias("_fullest"),
        )
        is_hot = F.col("_rows") > _READINGS_PER_TASK // 4
        hot_hashes_expr = F.collect_list(F.when(is_hot, _series_hash(keys)))
        *counts, hot_hashes = series_stats.agg(
            F.sum("_rows"),
            F.sum("_days"),
            F.max("_fullest"),
            F.max("_days"),
            F.when(F.size(hot_hashes_expr) <= skew.MAX_HOT_KEYS, hot_hashes_expr),
        ).first()
        return cls(*(count or 0 for count in counts), hot_hashes)

    @property
    def is_sparse(self) -> bool:
        """Whether the input is large, has few readings per hour and has no skewed day."""
        is_large_and_sparse = (
            _READINGS_PER_TASK < self.n_rows <= self.n_days * _SPARSE_READINGS_PER_DAY
        )
        return is_large_and_sparse and self.fullest_day <= skew.ROWS_PER_TASK

    @property
    def can_deal_series(self) -> bool:
        """Whether repartitioning by series is worthwhile and each series fits in one task."""
        return (
            self.is_sparse
            and self.hot is not None
            and 24 * self.most_days <= _READINGS_PER_TASK
        )


def truncate_to_hour(df: DataFrame, output_col: str = "ts") -> DataFrame:
    """Set `output_col` to `ts` truncated to the hour. Rows with a null timestamp are dropped."""
    return df.withColumn(output_col, F.window("ts", "1 hour").start)


def resample_hourly(
    readings: DataFrame,
    measures: Sequence[str] = SELECTED_MEASURES,
    keys: Sequence[str] = SERIES,
    *,
    sizes: SeriesSizes | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Compute `n_readings` and each measure's mean per hour. Hours without values are omitted.

    Pass `sizes` to reuse precomputed counts. With `by_series`, large sparse inputs are partitioned
    by series, so that downstream window functions need no further shuffle.
    """
    means = [F.expr(f"avg(`{name}`) as `{name}`") for name in measures]
    if sizes is None and not readings.isStreaming:
        sizes = SeriesSizes.of(readings, keys)
    if by_series and sizes and sizes.can_deal_series:
        partitioned = _repartition_by_series(readings, measures, keys, sizes)
        n_readings = F.sum("n_readings")
    else:
        partitioned = _repartition_by_hour(readings, keys, sizes)
        n_readings = F.count("*")
    hourly = partitioned.groupBy(*keys, "ts").agg(
        n_readings.alias("n_readings"), *means
    )
    return drop_empty_rows(hourly, measures)


def compute_hourly_demand(
    readings: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the hourly mean of a single measure, omitting hours with no non-null value."""
    by_hour = truncate_to_hour(drop_empty_rows(readings, [value])).groupBy(*keys, "ts")
    return by_hour.agg(F.avg(value).alias(value))


def get_metered_hours(
    readings: DataFrame,
    measures: Sequence[str] = SELECTED_MEASURES,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return the keys and hours that `resample_hourly` would produce, without computing means."""
    return (
        truncate_to_hour(drop_empty_rows(readings, measures))
        .select(*keys, "ts")
        .distinct()
    )


def compute_daily_means(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute `mean_<value>`, `n_values` and `n_rows` for each `day` that has rows."""
    by_day = drop_undated(rows).groupBy(*keys, F.col("ts").cast("date").alias("day"))
    return by_day.agg(
        F.avg(value).alias(f"mean_{value}"),
        F.count(value).alias("n_values"),
        F.count("*").alias("n_rows"),
    )


def fill_calendar(
    days: DataFrame, count_cols: Sequence[str], keys: Sequence[str] = SERIES
) -> DataFrame:
    """Insert the missing days within each series, with 0 in `count_cols` and null elsewhere."""
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    date_ranges = days.withColumn("_until", F.coalesce(F.date_sub(next_day, 1), "day"))
    calendar = date_ranges.withColumn("_day", F.explode(F.sequence("day", "_until")))
    is_original = F.col("_day") == F.col("day")
    value_cols = [
        F.when(is_original, F.col(name))
        .otherwise(0 if name in count_cols else None)
        .alias(name)
        for name in days.columns
        if name not in (*keys, "day")
    ]
    return calendar.select(*keys, F.col("_day").alias("day"), *value_cols)


def resample_daily(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Resample raw or hourly rows to daily means, including missing days so outages are visible."""
    return fill_calendar(
        compute_daily_means(rows, value, keys).drop("n_rows"), ["n_values"], keys
    )


def _repartition_by_hour(
    readings: DataFrame, keys: Sequence[str], sizes: SeriesSizes | None
) -> DataFrame:
    """Apply `truncate_to_hour`, and repartition large sparse inputs by hour to bound task size.

    By default, Spark partially aggregates each file split before the shuffle, holding all of its
    hours in memory. That default is kept where it helps: for dense telemetry, and for skew from a
    stuck clock that would overload one task.
    """
    truncated = truncate_to_hour(readings)
    if not (sizes and sizes.is_sparse):
        return truncated
    n_partitions = choose_partition_count(
        readings.sparkSession, sizes.n_rows, 1, _READINGS_PER_TASK
    )
    return truncated.repartition(n_partitions, *keys, "ts")


def _repartition_by_series(
    readings: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str],
    sizes: SeriesSizes,
) -> DataFrame:
    """Apply `truncate_to_hour`, add `n_readings` and repartition by series with bounded task size.

    Hot series are pre-aggregated, which reduces each to at most one row per hour.
    """
    truncated = truncate_to_hour(readings).select(
        *keys, "ts", F.lit(1).alias("n_readings"), *measures
    )
    if sizes.hot:
        is_hot = _series_hash(keys).isin(*sizes.hot)
        aggregated = (
            truncated.filter(is_hot)
            .groupBy(*keys, "ts")
            .agg(F.count("*"), *map(F.avg, measures))
        )
        truncated = truncated.filter(~is_hot).union(aggregated)
    n_partitions = choose_partition_count(
        readings.sparkSession, sizes.n_rows, 1, _READINGS_PER_TASK
    )
    return truncated.repartition(n_partitions, *keys)


def _series_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
