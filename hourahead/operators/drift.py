"""Feature drift between the train and test splits."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.kernels.distributions import (
    VALUE_COUNTS_SCHEMA,
    RANGE_SCHEMA,
    compare_range,
    count_values,
)
from hourahead.operators.splits import TEST, TRAIN, filter_splits
from hourahead.storage.output import create_small_dataframe

# Approximate number of rows that a task sorts and counts per batch.
_ROWS_PER_SORT = 150_000
# Target number of rows in each range partition of a feature.
_ROWS_PER_RANGE = 1_000_000
# Sample size for estimating range boundaries: rows per range, and an approximate cap on total cells.
_SAMPLED_PER_RANGE = 50
_MAX_SAMPLED_CELLS = 4_000_000


def feature_drift(
    labelled_df: DataFrame, features: Sequence[str], margin: float = 1e-6
) -> DataFrame:
    """Compare each feature's train and test distributions, pooling all series and ignoring nulls.

    `n_train` and `n_test` count the values. `mean_shift` is the test mean minus the train mean,
    `distance` is the exact Wasserstein distance (the area between the two empirical CDFs), and
    `n_outside` counts the test values more than `margin` outside the training range, where tree
    models cannot extrapolate. These three metrics are null if either split has no values.

    Each task counts its distinct values, and the counts are shuffled once, as arrays, by feature
    and value range. Choosing the ranges takes two extra scans, so the input should be persisted.
    """
    values_df = filter_splits(labelled_df, TRAIN, TEST).selectExpr(
        f"split = '{TRAIN}' as is_train",
        *(
            f"double(`{name}`) as x_{position}"
            for position, name in enumerate(features)
        ),
    )
    count_fn = partial(
        count_values,
        _compute_range_boundaries(values_df.drop("is_train")),
        _ROWS_PER_SORT,
    )
    grouped_counts = values_df.mapInArrow(count_fn, VALUE_COUNTS_SCHEMA).groupBy(
        "position", "range_no"
    )
    range_stats_df = grouped_counts.applyInArrow(
        lambda table: compare_range(margin, table), RANGE_SCHEMA
    )

    n_train = F.sum("n_train")
    n_test = F.sum("n_test")
    mean_shift = F.try_divide(F.sum("test_sum"), n_test) - F.try_divide(
        F.sum("train_sum"), n_train
    )
    has_both_splits = (n_train > 0) & (n_test > 0)
    metrics_df = range_stats_df.groupBy("position").agg(
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        mean_shift.alias("mean_shift"),
        F.when(has_both_splits, F.sum("area")).alias("distance"),
        F.when(has_both_splits, F.sum("n_outside")).alias("n_outside"),
    )
    names_df = create_small_dataframe(
        labelled_df.sparkSession, enumerate(features), "position int, feature string"
    )
    report_df = names_df.join(metrics_df, "position", "left").drop("position")
    return report_df.fillna(0, ["n_train", "n_test"])


def _compute_range_boundaries(df: DataFrame) -> list[np.ndarray]:
    """Estimate each column's range boundaries. They affect only load balancing, not the result."""
    n_rows, n_cols = df.count(), len(df.columns)
    n_ranges = math.ceil(n_rows / _ROWS_PER_RANGE)
    if n_ranges <= 1 or not n_cols:
        return [np.empty(0)] * n_cols
    sample_size = min(
        n_ranges * _SAMPLED_PER_RANGE, _MAX_SAMPLED_CELLS / n_cols, n_rows
    )
    sample = df.sample(sample_size / n_rows, seed=0).toArrow()
    sorted_columns = (
        np.sort(column.drop_null().to_numpy()) for column in sample.columns
    )
    step = math.ceil(sample_size / n_ranges)
    return [np.unique(values[step::step]) for values in sorted_columns]
