"""Prediction intervals based on the residuals available at forecast time."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.functions.clock import TICK, time_bucket_index
from hourahead.operators.evaluation import ACTUAL
from hourahead.operators.selection import drop_incomplete_rows
from hourahead.operators.skew import allow_skew_split


def add_forecast_intervals(
    log_df: DataFrame,
    forecast_col: str,
    coverage: float = 0.9,
    lookback: timedelta = timedelta(weeks=1),
    min_history: int = 24,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return the rows that have a forecast, with prediction bounds `lower_mw` and `upper_mw`.

    A row's history is its series' residuals from the `lookback` period before its `ts`, limited to
    those logged by then; `n_history` counts them, including duplicates. The bounds are the forecast
    plus the exact, interpolated residual quantiles that enclose the central `coverage` fraction.
    They are null with fewer than `min_history` residuals. `covered` indicates whether the actual
    value is within the bounds, inclusive.

    Each series is partitioned into blocks of length `lookback`, so a task holds at most two blocks
    of its distinct residuals. Each block is sorted once, and each distinct timestamp is evaluated
    once, regardless of how many rows share it.
    """
    if not 0 < coverage <= 1:
        raise ValueError(f"the coverage must be above 0 and at most 1, not {coverage}")
    forecasts_df = drop_incomplete_rows(log_df, [forecast_col])
    residual = F.col(ACTUAL) - F.col(forecast_col)
    ts, block_keys = F.col("ts"), [*keys, "_block"]

    blocked_df = forecasts_df.withColumn("_block", time_bucket_index(ts, lookback))
    timestamps_df = blocked_df.groupBy(*block_keys).agg(
        F.collect_set(ts).alias("_times")
    )
    pooled_df = timestamps_df.join(
        _build_residual_pools(forecasts_df, residual, lookback, keys), block_keys
    )
    # Use Decimal so that floating-point error cannot shift a quantile position off an integer.
    tail_prob = (1 - Decimal(str(coverage))) / 2
    bounds = F.transform(
        "_times",
        lambda time: _interval_bounds(F.col("_pool"), time, tail_prob, min_history),
    )
    bounds_df = pooled_df.select(*keys, F.inline(bounds))
    return forecasts_df.join(allow_skew_split(bounds_df), [*keys, "ts"], "left").select(
        *forecasts_df.columns,
        F.coalesce("n_history", F.lit(0)).alias("n_history"),
        (F.col(forecast_col) + F.col("_low")).alias("lower_mw"),
        (F.col(forecast_col) + F.col("_high")).alias("upper_mw"),
        residual.between(F.col("_low"), F.col("_high")).alias("covered"),
    )


def _build_residual_pools(
    df: DataFrame, residual: Column, lookback: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Build each block's sorted `_pool` of applicable residuals and their validity periods."""
    validity_df = df.select(
        *keys,
        residual.alias("residual"),
        F.greatest(F.col("ts") + TICK, "logged_at").alias("since"),
        (F.col("ts") + lookback).alias("until"),
    )
    counts_df = (
        validity_df.filter("residual is not null and since <= until")
        .groupBy(validity_df.columns)
        .count()
    )
    blocks = F.sequence(
        *(time_bucket_index(F.col(bound), lookback) for bound in ("since", "until"))
    )
    entries = F.collect_list(F.struct("residual", "since", "until", "count"))
    # Pools are small but expensive to search, so prevent AQE from coalescing their partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked_df = counts_df.withColumn("_block", F.explode(blocks)).repartition(
        n_partitions, *keys, "_block"
    )
    return blocked_df.groupBy(*keys, "_block").agg(F.sort_array(entries).alias("_pool"))


def _interval_bounds(
    pool: Column, time: Column, tail_prob: Decimal, min_history: int
) -> Column:
    """Return a struct of `ts`, `n_history` and the tail quantiles `_low` and `_high` at `time`."""

    def summarize_history(history: Column) -> Column:
        def build_bounds(n_history: Column) -> Column:
            position = (n_history - 1) * F.lit(tail_prob)
            has_min_history = n_history >= max(min_history, 1)
            return F.struct(
                time.alias("ts"),
                n_history.alias("n_history"),
                F.when(has_min_history, _interpolate(history, position)).alias("_low"),
                F.when(
                    has_min_history, _interpolate(F.reverse(history), position)
                ).alias("_high"),
            )

        zero = F.lit(0).cast("long")
        return F.aggregate(history["count"], zero, lambda acc, n: acc + n, build_bounds)

    # Wrap the history in a single-element array so the filter is evaluated once, not on every use.
    valid_entries = F.filter(
        pool, lambda entry: time.between(entry["since"], entry["until"])
    )
    return F.transform(F.array(valid_entries), summarize_history)[0]


def _interpolate(entries: Column, position: Column) -> Column:
    """Interpolate the residual at a zero-based `position` in sorted entries weighted by `count`."""

    def residual_at(rank: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            updated = F.struct(
                (acc.seen + entry["count"]).alias("seen"), entry.residual
            )
            return F.when(acc.seen > rank, acc).otherwise(updated)

        initial = F.expr("named_struct('seen', 0L, 'residual', double(null))")
        return F.aggregate(
            F.slice(entries, 1, rank + 1), initial, accumulate, lambda acc: acc.residual
        )

    rank = F.floor(position).cast("long")
    floor_value = residual_at(rank)
    ceil_value = residual_at(F.ceil(position).cast("long"))
    return floor_value + (ceil_value - floor_value) * (position - rank).cast("double")
