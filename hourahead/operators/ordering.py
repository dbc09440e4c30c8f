"""Distributed sorting and ranking that avoid moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.operators import skew
from hourahead.storage.output import create_small_dataframe
from hourahead.storage.scratch import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def add_global_rank(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a consecutive, zero-based `rank` column ordered by `sort_cols`.

    Rows are sorted in parallel and checkpointed so that ranks stay stable across task retries.
    Only one count per partition is collected and broadcast.
    """
    sorted_df = checkpoint(
        df.sort(*sort_cols).withColumn("rank", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("partition", F.shiftright("rank", _ROW_BITS))
    counts = dict(sorted(sorted_df.groupBy("partition").count().collect()))
    offsets = accumulate(counts.values(), initial=0)
    gaps = [
        (part_id, (part_id << _ROW_BITS) - offset)
        for part_id, offset in zip(counts, offsets)
    ]
    gaps_df = create_small_dataframe(df.sparkSession, gaps, "partition long, gap long")
    ranked = sorted_df.join(F.broadcast(gaps_df), "partition")
    return ranked.withColumn("rank", F.col("rank") - F.col("gap")).drop(
        "partition", "gap"
    )


def sort_by_time(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sort by series and timestamp. Range partitioning splits a large series across tasks."""
    # Break ties on the input partition ID so that even rows sharing a timestamp can be split.
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*keys, "ts", "_origin").drop("_origin")


def rank_by_time(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add `time_rank` to timestamped rows: 1 plus the number of earlier rows in the series.

    Rows are ranked within each day and offset by the cumulative count of previous days, so no task
    sorts an entire series. If any day is too large for one task (e.g. due to a stuck clock), only
    the distinct timestamps are ranked and the ranks are joined back to the rows.
    """
    day_keys = [*keys, "_day"]
    with_day = df.withColumn("_day", F.col("ts").cast("date"))
    daily_counts = checkpoint(with_day.groupBy(*day_keys).count())
    day_offset = _count_before(Window.partitionBy(*keys).orderBy("_day")).alias(
        "_earlier"
    )
    offsets = daily_counts.select(*day_keys, day_offset)
    day_window = Window.partitionBy(*day_keys).orderBy("ts")

    if daily_counts.filter(F.col("count") > skew.ROWS_PER_TASK).isEmpty():
        rank = F.col("_earlier") + F.rank().over(day_window)
        return with_day.join(offsets, day_keys).select(
            *df.columns, rank.alias("time_rank")
        )
    ts_counts = with_day.groupBy(*day_keys, "ts").count().join(offsets, day_keys)
    rank = F.col("_earlier") + _count_before(day_window) + 1
    return skew.join_lookup(
        df, ts_counts.select(*keys, "ts", rank.alias("time_rank")), [*keys, "ts"]
    )


def _count_before(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")
