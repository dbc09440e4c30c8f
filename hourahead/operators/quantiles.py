"""Exact and approximate quartiles of raw readings, and box plot statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES
from hourahead.functions.statistics import QUARTILES, tukey_fences
from hourahead.operators.skew import find_large_groups, join_lookup
from hourahead.settings import Cleaning

# Spark's exact percentile holds a group's distinct values in one task's memory.
MAX_VALUES_IN_MEMORY = 250_000
# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_quartiles(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return `n_values` and exact, linearly interpolated `q1`, `median_mw` and `q3` per series."""
    values = _select_non_null_values(rows, value, keys)
    large_groups = find_large_groups(values, keys, MAX_VALUES_IN_MEMORY)
    if not large_groups.isEmpty():
        values = _collapse_between_quartiles(values, large_groups, value, keys)
    return _aggregate_quartiles(values, F.percentile(value, list(QUARTILES)), keys)


def approx_quartiles(
    rows: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Approximate `compute_quartiles` in a single pass, with a rank error of at most 0.01%."""
    estimates = F.percentile_approx(value, list(QUARTILES), SKETCH_ACCURACY)
    return _aggregate_quartiles(
        _select_non_null_values(rows, value, keys), estimates, keys
    )


def compute_boxplot_stats(
    rows: DataFrame,
    multiplier: float = Cleaning.iqr_multiplier,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Compute the quartiles, uncapped upper fence, whiskers and outlier counts for each series.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    quartiles = compute_quartiles(rows, value, keys)
    x = F.col(value)
    lower, upper = tukey_fences(F.col("q1"), F.col("q3"), multiplier)
    with_quartiles = join_lookup(
        _select_non_null_values(rows, value, keys), quartiles, keys
    )
    return with_quartiles.groupBy(*quartiles.columns).agg(
        upper.alias("upper_fence"),
        F.least(F.min(F.when(x >= lower, x)), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(x <= upper, x)), "q3").alias("whisker_high"),
        F.count_if(x < lower).alias("n_below"),
        F.count_if(x > upper).alias("n_above"),
    )


def _select_non_null_values(
    rows: DataFrame, value: str, keys: Sequence[str]
) -> DataFrame:
    return rows.select(*keys, value).dropna(subset=[value])


def _aggregate_quartiles(
    values: DataFrame, quartile_array: Column, keys: Sequence[str]
) -> DataFrame:
    quartile_cols = (
        quartile_array[i].alias(name)
        for i, name in enumerate(("q1", "median_mw", "q3"))
    )
    return values.groupBy(*keys).agg(F.count("*").alias("n_values"), *quartile_cols)


def _collapse_between_quartiles(
    values: DataFrame, large_groups: DataFrame, value: str, keys: Sequence[str]
) -> DataFrame:
    """Reduce the value cardinality of each series in `large_groups`, preserving its quartiles.

    Approximate percentiles give a narrow interval guaranteed to contain each quartile. Values
    outside these intervals are snapped to an interval edge, which preserves the sort order and
    therefore the ranks within the intervals.
    """
    margin = 3 / SKETCH_ACCURACY + 2 / MAX_VALUES_IN_MEMORY
    probabilities = [
        min(max(p + sign * margin, 0.0), 1.0) for p in QUARTILES for sign in (-1, 1)
    ]
    estimates = F.percentile_approx(value, probabilities, SKETCH_ACCURACY)
    edges = (estimates[i].alias(f"_edge_{i}") for i in range(len(probabilities)))
    intervals = join_lookup(values, large_groups, keys).groupBy(*keys).agg(*edges)
    x = F.col(value)
    min_edge, *inner_edges, max_edge = (
        F.col(f"_edge_{i}") for i in range(len(probabilities))
    )
    snapped = F.when(x < min_edge, min_edge).when(x > max_edge, max_edge)
    for gap_start, gap_end in zip(inner_edges[::2], inner_edges[1::2]):
        snapped = snapped.when((x > gap_start) & (x < gap_end), gap_start)
    with_intervals = join_lookup(values, intervals, keys, "left")
    return with_intervals.select(*keys, snapped.otherwise(x).alias(value))
