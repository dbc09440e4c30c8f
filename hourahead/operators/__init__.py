"""DataFrame-to-DataFrame transformations.

The operators share these conventions:

- `keys` lists the non-null columns that identify a series. It may be empty for a single series.
- `ts` is the timestamp column, in wall-clock time without a time zone.
- Missing numeric values are null, not NaN; see `selection.nan_to_null`.
- *Raw* rows may be arbitrarily skewed across series, so operators on raw rows never shuffle a whole
  series into one task: they use map-side aggregation or split the series into time buckets.
- *Hourly* rows are unique per series and hour. A series therefore has at most 8,784 rows a year,
  regardless of its number of readings, so a window partitioned by series is safe.
"""
