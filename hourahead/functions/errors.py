"""Row-level and aggregate forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor for the relative error denominator, so a zero actual gives a huge error rather than none.
MIN_DENOMINATOR = 2.0**-52


def percent_error(actual: Column, forecast: Column) -> Column:
    """Return the residual as a signed percentage of `actual`, or null if `actual` is zero."""
    return F.try_divide((actual - forecast) * 100, actual)


def relative_error(actual: Column, forecast: Column) -> Column:
    """Return the absolute error divided by the absolute value of `actual`."""
    return F.abs(actual - forecast) / F.greatest(F.abs(actual), F.lit(MIN_DENOMINATOR))


def mape(actual: Column, forecast: Column) -> Column:
    """Aggregate function: return the mean absolute percentage error."""
    return F.avg(relative_error(actual, forecast)) * 100


def mae(actual: Column, forecast: Column) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(F.abs(actual - forecast))


def rmse(actual: Column, forecast: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    residual = actual - forecast
    return F.sqrt(F.avg(residual * residual))
