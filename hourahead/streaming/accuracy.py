"""Daily accuracy per model, updated incrementally as scored forecasts are logged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourahead.columns import SERIES
from hourahead.operators.evaluation import (
    compute_accuracy_from_totals,
    comparable_scores,
    compute_error_totals,
)
from hourahead.operators.totals import add_totals
from hourahead.settings import Settings
from hourahead.storage.merging import MergeTable
from hourahead.streaming.sinks import start_batches

_TABLE_NAME = "daily_accuracy"
_GRID_DAY_KEYS = (*SERIES, "day")


def start_daily_accuracy(
    forecast_log_df: DataFrame,
    output_path: str,
    weights: Sequence[float] = Settings.blend_weights,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges forecast errors into running totals per grid, day and model."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = compute_error_totals(batch_df, keys=_GRID_DAY_KEYS)
        _get_totals_table(batch_df.sparkSession, output_path).merge(
            batch_id, totals_df, add_totals
        )

    scores_df = comparable_scores(forecast_log_df, weights).withColumn(
        "day", F.col("ts").cast("date")
    )
    return start_batches(
        scores_df.drop("ts", "logged_at"),
        output_path,
        _TABLE_NAME,
        process_batch,
        interval,
    )


def read_daily_accuracy(spark: SparkSession, output_path: str) -> DataFrame:
    """Return MAPE, MAE and RMSE per grid, day and model for all forecasts logged so far."""
    return compute_accuracy_from_totals(
        _get_totals_table(spark, output_path).read(), _GRID_DAY_KEYS
    )


def _get_totals_table(spark: SparkSession, output_path: str) -> MergeTable:
    return MergeTable(
        spark, f"{output_path}/{_TABLE_NAME}", [*_GRID_DAY_KEYS, "model"], "day"
    )
