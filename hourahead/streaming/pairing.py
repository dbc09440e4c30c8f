"""Join the readings stream with the weather stream, regardless of arrival order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourahead.columns import DEMAND, SELECTED_WEATHER, SERIES
from hourahead.operators.resample import truncate_to_hour
from hourahead.operators.selection import drop_incomplete_rows
from hourahead.session import run_concurrently
from hourahead.storage.merging import MergeTable
from hourahead.storage.output import OutputFolder
from hourahead.storage.scratch import cached
from hourahead.streaming.sinks import start_batches

_TABLE_NAME = "weather_pairs"
_GRID_TIME_KEYS = (*SERIES, "ts")


def start_weather_pairs(
    readings_df: DataFrame,
    weather_df: DataFrame,
    output_path: str,
    measures: Sequence[str] = SELECTED_WEATHER,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins readings to weather by grid and hour, appending to `weather_pairs`.

    Either side may arrive arbitrarily late, so both feeds are retained in full. They are stored in
    tables partitioned by day and grid rather than in Spark's state store, and a micro-batch reads
    only the partitions it touches. Each pair is emitted by the batch in which its later row arrives.
    """
    spark = readings_df.sparkSession
    feeds = {
        "readings": readings_df.select(*_GRID_TIME_KEYS, DEMAND),
        "weather": weather_df.select(*_GRID_TIME_KEYS, "obs_id", *measures),
    }

    def update_history(feed: str, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the feed's new rows to its history and return the batch's join candidates."""
        history = MergeTable(
            spark, f"{output_path}/state/{_TABLE_NAME}/{feed}", _GRID_TIME_KEYS, "ts"
        )
        new_df = batch_df.filter(F.col("feed") == feed).select(feeds[feed].columns)
        history.append(
            batch_id, new_df.withColumn("batch", F.lit(batch_id).cast("long"))
        )
        return history.parts_of(batch_df)

    def build_pairs(batch_df: DataFrame, batch_id: int) -> DataFrame:
        with cached(batch_df):
            updates = (
                partial(update_history, feed, batch_df, batch_id) for feed in feeds
            )
            demand_df, observations_df = run_concurrently(spark, updates)
        is_new = F.col("batch") == batch_id
        new_reading_pairs_df = _join_demand_with_weather(
            demand_df.filter(is_new), observations_df
        )
        return new_reading_pairs_df.union(
            _join_demand_with_weather(
                demand_df.filter(~is_new), observations_df.filter(is_new)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = OutputFolder(spark, f"{output_path}/{_TABLE_NAME}", resume=True)
        folder.table(f"batch={batch_id}", partial(build_pairs, batch_df, batch_id))

    tagged_readings_df, tagged_weather_df = (
        df.withColumn("feed", F.lit(feed)) for feed, df in feeds.items()
    )
    combined_df = drop_incomplete_rows(
        tagged_readings_df.unionByName(tagged_weather_df, allowMissingColumns=True),
        _GRID_TIME_KEYS,
    )
    return start_batches(combined_df, output_path, _TABLE_NAME, process_batch, interval)


def read_weather_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all joined rows written so far."""
    return spark.read.parquet(f"{output_path}/{_TABLE_NAME}").drop("batch")


def _join_demand_with_weather(
    demand_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Join on grid and hour. A plain inner join lets AQE split an hour skewed by a stuck clock."""
    left_df = truncate_to_hour(demand_df.drop("batch"), "hour")
    right_df = observations_df.drop("batch").withColumnRenamed("ts", "hour")
    return left_df.join(right_df, [*SERIES, "hour"]).drop("hour")
