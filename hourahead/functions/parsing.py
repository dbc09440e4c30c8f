"""Strict parsing of raw strings into numbers and timestamps. Invalid values become null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourahead.functions.clock import timestamp_ntz_literal

# Validate with a regex before casting. Spark's cast accepts "1d", "0x1p3" and "Infinity", which are
# not valid meter readings, and incurs the overhead of an exception for every string it rejects.
_NUMBER = r"\A[\s\p{Z}]*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)[\s\p{Z}]*+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z"

# Epoch of spreadsheet serial dates.
SERIAL_EPOCH = datetime(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace."""
    number = F.nullif(F.regexp_extract(text, _NUMBER, 1), F.lit("")).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm[:ss]`, with a space or `T` separator, as TIMESTAMP_NTZ."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def serial_timestamp(days: Column) -> Column:
    """Convert a spreadsheet serial date, rounding to the second; null outside years 1 to 9999."""
    seconds = F.rint(days * _SECONDS_PER_DAY)
    min_secs = (datetime.min - SERIAL_EPOCH).total_seconds()
    max_secs = (datetime.max.replace(microsecond=0) - SERIAL_EPOCH).total_seconds()
    elapsed = seconds.cast("long").cast("interval second")
    return F.when(
        seconds.between(min_secs, max_secs),
        timestamp_ntz_literal(SERIAL_EPOCH) + elapsed,
    )
