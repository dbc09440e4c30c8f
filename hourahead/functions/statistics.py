"""Statistics that need more care than their built-in namesakes take."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: the correlation of two columns that are null in the same rows.

    It is null if either side is constant, where `corr` would fail. That is judged by the extremes,
    because rounding can leave the variance of equal values just above zero.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def tukey_fences(
    q1: Column, q3: Column, multiplier: float, cap: float | None = None
) -> tuple[Column, Column]:
    """Tukey's lower and upper fence. Without quartiles, the upper fence is the cap alone."""
    reach = (q3 - q1) * multiplier
    upper = q3 + reach
    return q1 - reach, upper if cap is None else F.least(upper, F.lit(float(cap)))


def is_outlier(value: Column, lower: Column, upper: Column) -> Column:
    """Whether the value lies strictly beyond a fence; never null."""
    return F.coalesce((value < lower) | (value > upper), F.lit(False))
