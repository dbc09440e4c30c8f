"""Queries for feature engineering, targets, the time-based train/test split and scaling."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.columns import DEMAND, SELECTED_WEATHER, SERIES
from hourahead.operators import drift, features, scaling, splits
from hourahead.operators.indicators import pack_indicators
from hourahead.plans import open_schema
from hourahead.plans.prepare import LabelledHours, write_features, write_training_sets
from hourahead.queries import inputs
from hourahead.settings import Settings
from hourahead.sources.tables import RawTables
from hourahead.storage.scratch import new_run_folder


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute date parts, weekend and peak flags, and cyclical encodings per grid and hour."""
    return features.add_calendar_features(
        inputs.load_hourly_demand(spark, sf_dir)
    ).drop(DEMAND)


def lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add lags of 1, 2, 3, 24, 48 and 168 rows to each grid's hourly demand."""
    return features.add_lag_features(inputs.load_hourly_demand(spark, sf_dir))


def rolling_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rolling means, volatility and rate of change of past demand per grid and hour."""
    return features.add_rolling_features(inputs.load_hourly_demand(spark, sf_dir))


def clock_lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute time-based lags and targets, flagging hours where they match the row-based ones."""
    return features.add_time_based_lag_features(
        inputs.load_hourly_demand(spark, sf_dir)
    )


def feature_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each grid's first two weeks of demand with the main lag and rolling features."""
    return features.preview_features(inputs.load_hourly_demand(spark, sf_dir))


def feature_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the merged hourly rows with their 23 calendar, lag and rolling features."""
    return write_features(
        RawTables.read(spark, sf_dir), new_run_folder(spark, "feature_frame")
    )


def next_step_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows that have full lag history and a next-step demand target, with their split."""
    train_test_df = splits.filter_splits(
        _build_labelled_demand(spark, sf_dir), splits.TRAIN, splits.TEST
    )
    return train_test_df.select(*SERIES, "ts", DEMAND, "target", "target_ts", "split")


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the size, time range and mean target of each grid's train and test splits."""
    return splits.summarise_splits(_build_labelled_demand(spark, sf_dir))


def check_no_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each grid's training period ends before its test period, and report leakage."""
    return splits.check_no_overlap(_build_labelled_demand(spark, sf_dir))


def fit_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each feature's mean and scale on the training split only, in model input order."""
    labelled = LabelledHours.build(RawTables.read(spark, sf_dir))
    return scaling.fit_scaler(labelled.train, labelled.features)


def training_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write scaled train and test sets, split by time and excluding same-hour readings."""
    stored = write_training_sets(
        RawTables.read(spark, sf_dir), new_run_folder(spark, "training_sets")
    )
    return pack_indicators(stored, after=SELECTED_WEATHER[-1])


def open_schema_features(
    spark: SparkSession, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Write training sets from workbooks with arbitrary columns and return discovered features."""
    output = new_run_folder(spark, "open_schema")
    discovery = open_schema.discover_measures(
        *inputs.read_deliveries(spark, sf_dir), output, settings
    )
    train_test_df = open_schema.write_open_training_sets(discovery, output)
    return open_schema.unpivot_discovered_features(train_test_df, discovery.measures)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each scaled feature's drift from the training data, to decide when to retrain."""
    labelled = LabelledHours.build(RawTables.read(spark, sf_dir)).checkpoint()
    scaler = scaling.Scaler.from_table(
        scaling.fit_scaler(labelled.train, labelled.features)
    )
    return drift.feature_drift(
        scaling.apply_scaler(labelled.usable, scaler), labelled.features
    )


def _build_labelled_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return splits.label_hours(lag_features(spark, sf_dir))
