"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and Python `datetime` literals all convert through the session time
zone, which shifts timestamps that fall in a DST gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
# Resolution of Spark timestamps.
TICK = timedelta(microseconds=1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a datetime."""
    return F.expr(f"timestamp_ntz '{dt.isoformat()}'")


def steps_between(start: Column, end: Column, step: timedelta) -> Column:
    """Return the number of whole `step` intervals between `start` and `end`."""
    return F.call_function("div", end - start, F.lit(step))


def time_bucket_index(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`."""
    return steps_between(timestamp_ntz_literal(datetime.min), ts, width)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + F.lit(TICK) * F.unix_micros(
        instant
    )
