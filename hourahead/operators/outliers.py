"""Demand outlier detection using Tukey's fences and a cap on physical grid capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES
from hourahead.functions.statistics import tukey_fences, is_outlier
from hourahead.operators.skew import join_lookup
from hourahead.settings import Cleaning

_OUTER_QUARTILES = [0.25, 0.75]


def add_fences(quartiles: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Add the `lower_mw` and capped `upper_mw` fences, computed from `q1` and `q3`."""
    lower, upper = tukey_fences(
        F.col("q1"), F.col("q3"), cleaning.iqr_multiplier, cleaning.cap_mw
    )
    return quartiles.withColumns({"lower_mw": lower, "upper_mw": upper})


def flag_outliers(
    hourly: DataFrame,
    cleaning: Cleaning = Cleaning(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
    *,
    learn_from: Column | None = None,
) -> DataFrame:
    """Add the exact per-series `q1` and `q3`, their fences and an `is_outlier` flag to each row.

    If `learn_from` is given, the quartiles are computed only from rows matching that condition.
    """
    x = F.col(value)
    sample = x if learn_from is None else F.when(learn_from, x)
    q1_q3 = F.percentile(sample, _OUTER_QUARTILES).over(Window.partitionBy(*keys))
    quartiles = hourly.withColumn("_q", q1_q3).selectExpr(
        "*", "_q[0] as q1", "_q[1] as q3"
    )
    with_fences = add_fences(quartiles.drop("_q"), cleaning)
    return with_fences.withColumn(
        "is_outlier", is_outlier(x, F.col("lower_mw"), F.col("upper_mw"))
    )


def compute_iqr_fences(
    hourly: DataFrame,
    cleaning: Cleaning = Cleaning(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return the quartiles, fences, hour count and outlier count for each series."""
    flagged = flag_outliers(hourly, cleaning, value, keys)
    return flagged.groupBy(*keys).agg(
        F.count(value).alias("n_hours"),
        *(F.first(name).alias(name) for name in ("q1", "q3", "lower_mw", "upper_mw")),
        F.count_if("is_outlier").alias("n_outliers"),
    )


def mask_outliers(
    hourly: DataFrame,
    cleaning: Cleaning = Cleaning(),
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
    *,
    learn_from: Column | None = None,
) -> DataFrame:
    """Set outlier values to null without dropping rows, and add `raw_<value>` and `is_outlier`."""
    flagged = flag_outliers(hourly, cleaning, value, keys, learn_from=learn_from)
    with_raw = flagged.select(
        *hourly.columns, F.col(value).alias(f"raw_{value}"), "is_outlier"
    )
    return with_raw.withColumn(value, F.when(~F.col("is_outlier"), F.col(value)))


def build_outlier_alerts(
    readings: DataFrame,
    fences: DataFrame,
    cap_mw: float = Cleaning.cap_mw,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return the raw readings outside the precomputed fences, each with an alert `reason`.

    A series without fences is checked against the cap only. For `sized_like`, see `join_lookup`.
    """
    x, cap = F.col(value), F.lit(float(cap_mw))
    lower = F.col("lower_mw")
    upper = F.col("upper_mw")
    bounds = fences.select(*keys, lower, upper)
    reason = F.when(x > cap, "above_cap").when(x > upper, "high").otherwise("low")
    return (
        join_lookup(readings, bounds, keys, "left", sized_like=sized_like)
        .withColumn("upper_mw", F.coalesce(upper, cap))
        .filter(is_outlier(x, lower, upper))
        .withColumn("reason", reason)
    )
