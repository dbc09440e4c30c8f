"""Forecast targets and the chronological train/test split."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, READING_MEASURES, SERIES, lag_column
from hourahead.functions.clock import timestamp_ntz_literal
from hourahead.functions.nulls import any_null
from hourahead.operators.features import time_ordered_window
from hourahead.settings import Settings

TRAIN = "train"
TEST = "test"

_LABEL_COLUMNS = ("target", "target_ts", "split")
# Audit columns added to hourly rows by the cleaning and merge steps.
AUDIT_COLUMNS = ("is_outlier", "imputed", "filled")


class SplitError(ValueError):
    """The rows cannot be split into a training period and a later test period."""


def add_next_step_target(
    hourly: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Add the next row's demand as `target` and its timestamp as `target_ts`, even across a gap."""
    window = time_ordered_window(keys)
    return hourly.withColumns(
        {"target": F.lead(value).over(window), "target_ts": F.lead("ts").over(window)}
    )


def add_chronological_split(
    df: DataFrame, test_start: datetime = Settings.test_start
) -> DataFrame:
    """Add `split`: 'train' before `test_start` and 'test' from then on."""
    is_train = F.col("ts") < timestamp_ntz_literal(test_start)
    return df.withColumn("split", F.when(is_train, TRAIN).when(~is_train, TEST))


def label_hours(
    lagged: DataFrame,
    settings: Settings = Settings(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add the target and split columns. `split` is null if the target or any lag is null."""
    labelled = add_chronological_split(
        add_next_step_target(lagged, value, keys), settings.test_start
    )
    is_complete = ~any_null(["target", *map(lag_column, settings.features.lags)])
    return labelled.withColumn("split", F.when(is_complete, F.col("split")))


def filter_splits(labelled: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return labelled.filter(F.col("split").isin(*splits))


def select_features(df: DataFrame, keys: Sequence[str] = SERIES) -> list[str]:
    """Return the feature column names in schema order.

    Excludes the keys, timestamp, label columns, audit columns and meter measures. The measures
    would leak data, as they describe the hour still in progress when the forecast is made.
    """
    excluded = {*keys, "ts", *_LABEL_COLUMNS, *AUDIT_COLUMNS, *READING_MEASURES}
    return [name for name in df.columns if name not in excluded]


def summarise_splits(labelled: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Return the row count, time range and mean target for each split."""
    return (
        filter_splits(labelled, TRAIN, TEST)
        .groupBy(*keys, "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("target").alias("target_mean_mw"),
        )
    )


def check_no_overlap(
    labelled: DataFrame,
    test_start: datetime = Settings.test_start,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Report whether both splits have rows and training ends before testing starts.

    `n_leaked_targets` counts the training rows whose target falls in the test period.
    """
    ts, split = F.col("ts"), F.col("split")
    last_train = F.max(F.when(split == TRAIN, ts))
    first_test = F.min(F.when(split == TEST, ts))
    is_leaked = (split == TRAIN) & (
        F.col("target_ts") >= timestamp_ntz_literal(test_start)
    )
    return labelled.groupBy(*keys).agg(
        last_train.alias("last_train_ts"),
        first_test.alias("first_test_ts"),
        F.coalesce(last_train < first_test, F.lit(False)).alias("passed"),
        F.count_if(is_leaked).alias("n_leaked_targets"),
    )


def require_no_overlap(
    labelled: DataFrame, test_start: datetime = Settings.test_start
) -> None:
    """Raise `SplitError` unless `check_no_overlap` passes for all series combined."""
    result = check_no_overlap(labelled, test_start, keys=()).first()
    if not result.passed:
        raise SplitError(
            f"both splits need rows, and training must end before testing starts at {test_start}; "
            f"the last train hour is {result.last_train_ts}, the first test hour "
            f"{result.first_test_ts}"
        )
