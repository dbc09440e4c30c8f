"""Calendar features. Each function returns a mapping of column name to expression."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seasonal_components(ts: Column) -> dict[str, Column]:
    """Extract the hour, day of week (Monday is 0) and month from `ts`."""
    return {"hour": F.hour(ts), "dayofweek": F.weekday(ts), "month": F.month(ts)}


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Extract the seasonal components and quarter from `ts`."""
    return {**seasonal_components(ts), "quarter": F.quarter(ts)}


def weekend_flag(dayofweek: Column, weekend_days: Sequence[int]) -> dict[str, Column]:
    """Return a flag that is 1 on `weekend_days` (Monday is 0) and 0 otherwise."""
    return {"is_weekend": dayofweek.isin(*weekend_days).cast("int")}


def peak_flags(
    hour: Column, day: tuple[int, int], evening: tuple[int, int]
) -> dict[str, Column]:
    """Return 0/1 flags for the day and evening peak hours. Both ranges are inclusive."""
    return {
        "is_day_peak": hour.between(*day).cast("int"),
        "is_evening_peak": hour.between(*evening).cast("int"),
    }


def cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine, so it stays continuous where it wraps around."""
    angle = value * math.tau / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
