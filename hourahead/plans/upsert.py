"""Upsert new, late-arriving and corrected data into stored tables without a full rebuild."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.columns import SELECTED_MEASURES, SERIES
from hourahead.functions.clock import timestamp_ntz_literal
from hourahead.operators.indicators import extract_yearly_values
from hourahead.operators.resample import resample_hourly
from hourahead.operators.totals import add_totals, hourly_totals, with_hourly_means
from hourahead.plans.ingest import ingest
from hourahead.session import run_concurrently
from hourahead.settings import Measures
from hourahead.sources.deliveries import INDICATORS, DeliveryKind, build_delivery_kinds
from hourahead.storage.merging import Batch, MergeTable

_GRID_HOUR_KEYS = (*SERIES, "ts")
_NULL_DELIVERY_COLUMNS = (
    "bigint(null) as file_id",
    "cast(null as timestamp_ntz) as received_at",
)


class HourlyReadings:
    """A table of hourly means over all readings merged so far, independent of batching.

    It stores sums and counts partitioned by day and grid, so a batch rewrites only the affected
    partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        measures: Sequence[str] = SELECTED_MEASURES,
    ):
        self._table = MergeTable(
            spark, f"{output}/hourly_readings", _GRID_HOUR_KEYS, "ts"
        )
        self._measures = measures

    def merge(self, batch: Batch, readings: DataFrame) -> None:
        """Merge a batch of readings idempotently, skipping it if already merged."""
        self._table.merge(batch, hourly_totals(readings, self._measures), add_totals)

    def read(self) -> DataFrame:
        """Return hourly means, equivalent to `resample_hourly` over all readings merged so far."""
        means = with_hourly_means(self._table.read())
        return means.select(*SERIES, "ts", "n_readings", *self._measures)

    def read_changes(self, since: datetime) -> DataFrame:
        """Return hourly means with their change type (`outcome`) for arrivals at or after `since`."""
        outcome = (
            F.when(F.col("first_value_at") >= timestamp_ntz_literal(since), "inserted")
            .when(F.col("last_reading_at") >= timestamp_ntz_literal(since), "updated")
            .otherwise("kept")
        )
        means = with_hourly_means(self._table.read())
        return means.select(*SERIES, "ts", *self._measures, outcome.alias("outcome"))


def merge_workbook_deliveries(
    readings: DataFrame,
    workbooks: DataFrame,
    output: str,
    measures: Measures = Measures(),
) -> DataFrame:
    """Upsert `delivered_hours`, taking each hour entirely from the latest workbook containing it.

    The first run seeds the table from `readings`. Those rows have a null `file_id` until replaced.
    """

    def aggregate_hourly(df: DataFrame, *extra_keys: str) -> DataFrame:
        return resample_hourly(df, measures.kept, [*SERIES, *extra_keys])

    table = MergeTable(
        readings.sparkSession, f"{output}/delivered_hours", _GRID_HOUR_KEYS, "ts"
    )
    kind = build_delivery_kinds(measures)["readings"]
    _merge_deliveries(
        table, aggregate_hourly(readings), workbooks, kind, aggregate_hourly, output
    )
    return table.read().select(
        *_GRID_HOUR_KEYS, "file_id", "n_readings", *measures.kept
    )


def upsert_indicator_releases(
    indicators: DataFrame, releases: DataFrame, output: str
) -> DataFrame:
    """Upsert the long-format `indicator_values` with the latest released value for each key.

    The first run seeds the table from `indicators`, whose values are retained as `previous_value`.
    A release covers one area and many years, so the table is partitioned by area.
    """
    keys = ["area_id", "indicator_name", "year"]

    def aggregate_yearly(df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            extract_yearly_values(df)
            .groupBy(*keys, *extra_keys)
            .agg(F.avg("value").alias("value"))
        )

    path = f"{output}/indicator_values"
    table = MergeTable(indicators.sparkSession, path, keys, owner=["area_id"])
    seed_df = aggregate_yearly(indicators).withColumn("previous_value", F.col("value"))
    _merge_deliveries(table, seed_df, releases, INDICATORS, aggregate_yearly, output)
    return table.read().select(*keys, "value", "previous_value", "file_id")


def _merge_deliveries(
    table: MergeTable,
    seed_df: DataFrame,
    deliveries: DataFrame,
    kind: DeliveryKind,
    aggregate: Callable[..., DataFrame],
    output: str,
) -> None:
    """Seed the table if needed, ingest new files, and merge any loads not yet applied."""
    merge_fn = partial(_upsert_latest_delivery, keys=table.keys)
    _, loaded = run_concurrently(
        table.spark,
        [
            partial(
                table.merge,
                "start",
                seed_df.selectExpr("*", *_NULL_DELIVERY_COLUMNS),
                merge_fn,
            ),
            partial(ingest, deliveries, kind, f"{output}/{kind.table}"),
        ],
    )
    for load_id in range(loaded.count_loads()):
        if not table.has_batch(load_id):
            arrival_times = loaded.ledger(load_id).select("file_id", "received_at")
            changes = aggregate(loaded.rows(load_id), "file_id").join(
                arrival_times, "file_id"
            )
            table.merge(load_id, changes, merge_fn)


def _upsert_latest_delivery(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the most recently received row per key, preserving columns absent from `changes`."""
    latest_template = "max_by(`{0}`, struct(received_at, file_id)) as `{0}`"
    preserve_template = "max(`{0}`) as `{0}`"
    agg_exprs = (
        F.expr(
            (latest_template if name in changes.columns else preserve_template).format(
                name
            )
        )
        for name in stored.columns
        if name not in keys
    )
    return (
        stored.unionByName(changes, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
