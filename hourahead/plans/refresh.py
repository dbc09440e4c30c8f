"""Incrementally refresh a table of lag features and targets, recomputing only affected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES, lag_column
from hourahead.operators.features import time_ordered_window, add_lag_features
from hourahead.operators.selection import drop_empty_rows
from hourahead.operators.splits import add_next_step_target
from hourahead.operators.totals import add_totals, hourly_totals, with_hourly_means
from hourahead.settings import Features
from hourahead.storage.merging import MergeTable
from hourahead.storage.scratch import cached

_GRID_DAY_KEYS = [*SERIES, "day"]
_DAYS_PER_YEAR = 365


class LagTable:
    """Hourly demand with lags and target, always equivalent to a full rebuild from all readings.

    A reading affects its own hour, the previous row's target and the lags of subsequent rows.
    Each row records the `batch` that last affected it. Lags are row-based and can span gaps of any
    length, so an index table tracks which hours exist, using one bitmask per grid and day.
    """

    def __init__(
        self, spark: SparkSession, output: str, lags: Sequence[int] = Features.lags
    ):
        self._table = MergeTable(spark, f"{output}/lag_features", [*SERIES, "ts"], "ts")
        self._days = MergeTable(
            spark, f"{output}/lag_days", SERIES, rows_per_key=_DAYS_PER_YEAR
        )
        self._lags = lags

    def merge(self, batch: str, readings: DataFrame) -> None:
        """Merge a batch of readings idempotently, skipping batch names that are already merged."""
        if self._table.has_batch(batch):
            return
        totals = hourly_totals(drop_empty_rows(readings, [DEMAND]), [DEMAND])
        with cached(totals.withColumn("n_new", F.col("n_readings"))) as batch_totals:
            updated_days = _merge_hour_bitmasks(
                _add_day(batch_totals).selectExpr("*", "1 << hour(ts) as hours")
            )
            self._days.merge(
                batch,
                updated_days,
                lambda old, new: _merge_hour_bitmasks(old.unionByName(new)),
            )
            if not self._table.exists():
                self._rewrite(batch, batch_totals)
                return
            with cached(self._days_in_reach(updated_days)) as required_days:
                stored = self._table.parts_of(
                    required_days.withColumnRenamed("day", "ts")
                )
                context = _add_day(stored).join(required_days, _GRID_DAY_KEYS, "semi")
                self._rewrite(
                    batch,
                    add_totals(context.withColumn("n_new", F.lit(0)), batch_totals),
                )

    def read(self, batch: str | None = None) -> DataFrame:
        """Return all rows, or only those last affected by `batch` if given."""
        df = self._table.read()
        filtered = df if batch is None else df.filter(F.col("batch") == batch)
        return filtered.select(
            *SERIES, "ts", DEMAND, *map(lag_column, self._lags), "target"
        )

    def _days_in_reach(self, updated_days: DataFrame) -> DataFrame:
        """Return the days in each updated grid that may contain affected rows or their inputs."""
        indexed_days = self._days.parts_of(updated_days).join(
            updated_days, list(SERIES), "semi"
        )
        days = indexed_days.join(
            updated_days.selectExpr(*_GRID_DAY_KEYS, "true as touched"),
            _GRID_DAY_KEYS,
            "left",
        )
        grid_window = Window.partitionBy(*SERIES)
        n_rows = F.bit_count("hours")
        with_offsets = days.withColumn(
            "end", F.sum(n_rows).over(grid_window.orderBy("day"))
        )
        start = F.col("end") - n_rows
        end = F.col("end")
        is_updated = F.col("touched")
        row_distance = F.least(
            start - F.max(F.when(is_updated, end)).over(grid_window.orderBy("day")),
            F.min(F.when(is_updated, start)).over(grid_window.orderBy(F.desc("day")))
            - end,
        )
        with_distance = with_offsets.withColumn("apart", row_distance)
        return with_distance.filter(F.col("apart") <= max(self._lags)).select(
            *_GRID_DAY_KEYS
        )

    def _rewrite(self, batch: str, totals: DataFrame) -> None:
        """Recompute lags and targets, and upsert the rows affected by new readings (`n_new` > 0)."""
        df = add_next_step_target(
            add_lag_features(with_hourly_means(totals), self._lags)
        )
        window = time_ordered_window()
        is_updated = F.col("n_new") > 0
        with_update_count = df.withColumn(
            "_touched", F.count_if(is_updated).over(window)
        )
        count_at_next_row = F.coalesce(F.lead("_touched").over(window), "_touched")
        count_before_max_lag = F.lag("_touched", max(self._lags) + 1, 0).over(window)
        flagged = with_update_count.withColumn(
            "_affected", count_at_next_row > count_before_max_lag
        )
        changes = flagged.filter("_affected").drop(
            "_affected", "_touched", "n_new", "target_ts"
        )
        self._table.merge(batch, changes.withColumn("batch", F.lit(batch)))


def _add_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.col("ts").cast("date"))


def _merge_hour_bitmasks(df: DataFrame) -> DataFrame:
    """Combine the `hours` bitmasks with bitwise OR, returning one row per grid and day."""
    return df.groupBy(*_GRID_DAY_KEYS).agg(F.bit_or("hours").alias("hours"))
