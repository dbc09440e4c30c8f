"""As-of join of raw readings to the weather observation nearest in time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.functions.clock import HOUR, TICK, time_bucket_index

# Time bucket widths, as multiples of the tolerance. Observations near a boundary are replicated to
# both buckets. Wider buckets replicate less, but the join compares each reading to its whole bucket.
_SORT_BUCKET_WIDTH = 96
_JOIN_BUCKET_WIDTH = 8


def join_asof_nearest(
    readings: DataFrame,
    weather: DataFrame,
    measures: Sequence[str],
    tolerance: timedelta = HOUR,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Left join each raw reading to the observation nearest in time, within `tolerance`.

    Adds `obs_id`, `weather_ts` and the measures. Ties in distance go to the earlier timestamp. Among
    observations with the same timestamp, the last loaded is used if that timestamp is at or before
    the reading's, and the first loaded otherwise.

    Each observation timestamp's match interval extends at most halfway to its neighbours, so a range
    join on series and time bucket finds at most one match per reading and needs no deduplication.
    """
    payload_cols = ["obs_id", *measures]
    tolerance_ticks = tolerance // TICK
    bucket_width = _JOIN_BUCKET_WIDTH * max(tolerance_ticks, 1)
    join_keys = [*keys, "_block"]
    intervals_df = (
        _build_match_intervals(weather, payload_cols, tolerance_ticks, keys)
        .withColumn("_block", _explode_buckets("_from", "_to", bucket_width))
        .withColumnsRenamed({name: f"_weather_{name}" for name in join_keys})
    )
    with_ticks_df = readings.withColumn("_read", _timestamp_as_long())
    bucketed_df = with_ticks_df.selectExpr("*", f"_read div {bucket_width} as _block")
    join_conditions = [F.col(name) == F.col(f"_weather_{name}") for name in join_keys]
    join_conditions.append(F.expr("_read >= _from and _read <= _to"))
    obs_id, *measure_cols = (
        F.expr(f"if(_observed <= _read, _last_{i}, _first_{i}) as `{name}`")
        for i, name in enumerate(payload_cols)
    )
    joined_df = bucketed_df.join(intervals_df.hint("merge"), join_conditions, "left")
    return joined_df.select(*readings.columns, obs_id, "weather_ts", *measure_cols)


def _build_match_intervals(
    weather: DataFrame,
    payload_cols: Sequence[str],
    tolerance_ticks: int,
    keys: Sequence[str],
) -> DataFrame:
    """Return each timestamp's first and last payload and its match interval [`_from`, `_to`]."""
    observations_df = weather.groupBy(*keys, "ts").agg(
        _timestamp_as_long().alias("_observed"),
        *(
            F.expr(f"min_by(`{name}`, obs_id) as _first_{i}")
            for i, name in enumerate(payload_cols)
        ),
        *(
            F.expr(f"max_by(`{name}`, obs_id) as _last_{i}")
            for i, name in enumerate(payload_cols)
        ),
    )
    # A row shortens the intervals of neighbours within twice the tolerance, so copy it to their buckets.
    bucket_width = _SORT_BUCKET_WIDTH * max(tolerance_ticks, 1)
    buckets = _explode_buckets(
        f"(_observed - {2 * tolerance_ticks})",
        f"(_observed + {2 * tolerance_ticks})",
        bucket_width,
    )
    bucket_window = Window.partitionBy(*keys, "_visited").orderBy("_observed")
    return (
        observations_df.withColumnRenamed("ts", "weather_ts")
        .withColumn("_visited", buckets)
        .withColumn("_previous", F.lag("_observed").over(bucket_window))
        .withColumn("_next", F.lead("_observed").over(bucket_window))
        .filter(f"_visited = _observed div {bucket_width}")
        .selectExpr(
            "*",
            f"greatest(_observed - {tolerance_ticks}, (_previous + _observed) div 2 + 1) as _from",
            f"least(_observed + {tolerance_ticks}, (_observed + _next) div 2) as _to",
        )
    )


def _timestamp_as_long() -> Column:
    """Convert `ts` to integer ticks so that midpoints can be computed exactly."""
    return time_bucket_index(F.col("ts"), TICK)


def _explode_buckets(start: str, end: str, bucket_width: int) -> Column:
    return F.expr(
        f"explode(sequence({start} div {bucket_width}, {end} div {bucket_width}))"
    )
