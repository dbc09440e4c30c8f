"""DuckDB SQL for the queries in `profiling`."""

from itertools import combinations

from hourahead.columns import READING_MEASURES, WEATHER_MEASURES
from hourahead.queries.cleaning_sql import RESAMPLE_HOURLY_SQL
from hourahead.queries.inputs_sql import (
    HOURLY_DEMAND_SQL,
    TIME_ORDERED_WINDOW,
    READINGS_SQL,
    WEATHER_SQL,
    format_each,
)
from hourahead.queries.joins_sql import JOIN_ASOF_NEAREST_SQL
from hourahead.settings import Features

_READING_COLUMNS = ("ts", *READING_MEASURES, "remarks")
_WEATHER_COLUMNS = ("ts", *WEATHER_MEASURES)

_DEMAND_VALUES = (
    f"SELECT grid_id, demand_mw AS x FROM ({READINGS_SQL}) WHERE demand_mw IS NOT NULL"
)
_DATED_READINGS = f"SELECT * FROM ({READINGS_SQL}) WHERE ts IS NOT NULL"

# Pair count and Pearson correlation aggregates over the columns `x` and `y`.
_PEARSON = """
count(x + y) AS n_pairs,
if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1,
   corr(x, y), NULL) AS pearson_r
"""

PROFILE_RAW_DATA_SQL = f"""
SELECT 'grid_readings' AS source_name, grid_id, count(*) AS n_rows, 15 AS n_columns,
       {format_each("count(*) - count({0})", _READING_COLUMNS, " + ")} AS n_missing,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({READINGS_SQL})
GROUP BY grid_id
UNION ALL
SELECT 'weather_obs', grid_id, count(*), 7,
       {format_each("count(*) - count({0})", _WEATHER_COLUMNS, " + ")}, min(ts), max(ts)
FROM ({WEATHER_SQL})
GROUP BY grid_id
"""

MISSING_PROFILE_SQL = f"""
WITH counts AS (
    SELECT grid_id, count(*) AS n_rows, unnest([{format_each("'{0}'", _READING_COLUMNS)}]) AS column_name,
           unnest([{format_each("count(*) - count({0})", _READING_COLUMNS)}]) AS n_missing
    FROM ({READINGS_SQL})
    GROUP BY grid_id
),
shares AS (
    SELECT *, n_missing * 10000 // n_rows AS whole, 2 * (n_missing * 10000 % n_rows) AS twice_rest
    FROM counts
    WHERE n_missing > 0
)
SELECT grid_id, column_name, n_missing,
       (whole + (twice_rest > n_rows OR twice_rest = n_rows AND whole % 2 = 1)::INT) / 100
           AS pct_missing,
       row_number() OVER (PARTITION BY grid_id ORDER BY n_missing, column_name)::INT AS rank_no
FROM shares
"""

DEMAND_HISTOGRAM_SQL = f"""
WITH ranges AS (
    SELECT grid_id, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(80))::INT AS bin_no
    FROM ({_DEMAND_VALUES})
    GROUP BY grid_id
),
bins AS (
    SELECT grid_id, bin_no, lo + bin_no * (hi - lo) / 80 AS bin_lo,
           lo + (bin_no + 1) * (hi - lo) / 80 AS bin_hi
    FROM ranges
)
SELECT b.grid_id, bin_no, bin_lo, bin_hi, count(x) AS n_values
FROM bins b
LEFT JOIN ({_DEMAND_VALUES}) v
       ON v.grid_id = b.grid_id AND x >= bin_lo AND x < if(bin_no = 79, 'inf'::DOUBLE, bin_hi)
GROUP BY ALL
"""

BOX_SUMMARY_SQL = f"""
WITH boxes AS (
    SELECT grid_id, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median_mw, quantile_cont(x, 0.75) AS q3,
           q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM ({_DEMAND_VALUES})
    GROUP BY grid_id
),
whiskers AS (
    SELECT grid_id, least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), min(q1)) AS whisker_low,
           greatest(max(x) FILTER (x <= upper_fence), max(q3)) AS whisker_high
    FROM boxes JOIN ({_DEMAND_VALUES}) USING (grid_id)
    GROUP BY grid_id
)
SELECT boxes.*, whisker_low, whisker_high, count(*) FILTER (x < whisker_low) AS n_below,
       count(*) FILTER (x > whisker_high) AS n_above
FROM boxes JOIN whiskers USING (grid_id) JOIN ({_DEMAND_VALUES}) USING (grid_id)
GROUP BY ALL
"""

RESAMPLE_DAILY_SQL = f"""
WITH dated AS (SELECT grid_id, ts::DATE AS day, demand_mw FROM ({_DATED_READINGS})),
calendar AS (
    SELECT grid_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM dated
    GROUP BY grid_id
)
SELECT grid_id, day, avg(demand_mw) AS mean_demand_mw, count(demand_mw) AS n_values
FROM calendar LEFT JOIN dated USING (grid_id, day)
GROUP BY ALL
"""

SEASONAL_PROFILE_SQL = f"""
SELECT grid_id, dimension, bucket, avg(demand_mw) AS mean_demand_mw, count(demand_mw) AS n_values
FROM (
    SELECT *, unnest(['hour', 'dayofweek', 'month']) AS dimension,
           unnest([hour(ts), isodow(ts) - 1, month(ts)])::INT AS bucket
    FROM ({_DATED_READINGS})
)
GROUP BY ALL
"""

YEARLY_GROWTH_SQL = f"""
SELECT *, first_value(mean_demand_mw) OVER (PARTITION BY grid_id ORDER BY year) AS first_year_mw,
       first_value(mean_demand_mw) OVER (PARTITION BY grid_id ORDER BY year DESC) AS last_year_mw
FROM (
    SELECT grid_id, year(ts)::INT AS year, avg(demand_mw) AS mean_demand_mw,
           count(demand_mw) AS n_values
    FROM ({_DATED_READINGS})
    GROUP BY ALL
)
"""

TIMESTAMP_AUDIT_SQL = f"""
SELECT grid_id, count(*) AS n_rows, count(*) FILTER (ts IS NULL) AS n_undated,
       count(*) FILTER (past_hour = INTERVAL 0 MINUTE) AS n_on_hour,
       count(*) FILTER (past_hour = INTERVAL 30 MINUTE) AS n_half_hour,
       n_rows - n_undated - n_on_hour - n_half_hour AS n_other,
       count(DISTINCT ts) AS n_times,
       count(DISTINCT ts) FILTER (n_copies > 1) AS n_repeated_times,
       count(DISTINCT ts) FILTER (n_demands > 1) AS n_conflicting_times
FROM (
    SELECT grid_id, ts, ts - date_trunc('hour', ts) AS past_hour, count(*) OVER w AS n_copies,
           count(DISTINCT demand_mw) OVER w AS n_demands
    FROM ({READINGS_SQL})
    WINDOW w AS (PARTITION BY grid_id, ts)
)
GROUP BY grid_id
"""

INFER_FREQUENCY_SQL = f"""
SELECT grid_id, count(*) AS n_hours,
       if(n_hours >= 3 AND count(DISTINCT step) FILTER (row_no <= 100) = 1,
          min(step) FILTER (row_no <= 100), NULL) AS step_seconds,
       if(n_hours >= 3 AND count(DISTINCT step) = 1, min(step), NULL) AS whole_step_seconds
FROM (
    SELECT grid_id, row_number() OVER w AS row_no, date_diff('second', lag(ts) OVER w, ts) AS step
    FROM ({RESAMPLE_HOURLY_SQL})
    {TIME_ORDERED_WINDOW}
)
GROUP BY grid_id
"""

HOURLY_GAPS_SQL = f"""
SELECT grid_id, lag(ts) OVER w + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', lag(ts) OVER w, ts) - 1 AS missing_hours
FROM ({RESAMPLE_HOURLY_SQL})
{TIME_ORDERED_WINDOW}
QUALIFY missing_hours > 0
"""

COVARIATE_CORRELATION_SQL = f"""
SELECT grid_id, covariate, {_PEARSON}
FROM (
    SELECT grid_id, demand_mw AS x, unnest(['temperature_2m', 'relative_humidity_2m']) AS covariate,
           unnest([temperature_2m, relative_humidity_2m]) AS y
    FROM ({JOIN_ASOF_NEAREST_SQL})
)
GROUP BY ALL
"""

DEMAND_BY_TEMPERATURE_SQL = f"""
SELECT grid_id, floor(temperature_2m)::INT AS degree, count(*) AS n_values,
       avg(demand_mw) AS mean_mw, min(demand_mw) AS min_mw, max(demand_mw) AS max_mw
FROM ({JOIN_ASOF_NEAREST_SQL})
WHERE demand_mw IS NOT NULL AND temperature_2m IS NOT NULL
GROUP BY ALL
"""

WEATHER_REDUNDANCY_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, {_PEARSON}
    FROM (SELECT {a} AS x, {b} AS y FROM ({WEATHER_SQL}))
    """ for a, b in combinations(sorted(WEATHER_MEASURES), 2))

DEMAND_AUTOCORRELATION_SQL = f"""
WITH lagged AS (
    SELECT grid_id, demand_mw AS x, [{format_each("lag(demand_mw, {0}) OVER w", Features.lags)}] AS earlier
    FROM ({HOURLY_DEMAND_SQL})
    {TIME_ORDERED_WINDOW}
)
SELECT grid_id, lag_rows, {_PEARSON}
FROM (
    SELECT grid_id, x, unnest([{format_each("{0}", Features.lags)}]) AS lag_rows, unnest(earlier) AS y
    FROM lagged
)
GROUP BY ALL
"""
