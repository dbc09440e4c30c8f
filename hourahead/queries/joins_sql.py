"""DuckDB SQL for the queries in `joins`."""

from hourahead.columns import SELECTED_MEASURES, SELECTED_WEATHER
from hourahead.queries.cleaning_sql import CLEAN_READINGS_SQL, CLEAN_WEATHER_SQL
from hourahead.queries.indicators_sql import ANNUAL_INDICATORS_SQL, INDICATOR_NAMES_SQL
from hourahead.queries.inputs_sql import (
    FILL_GAPS_TEMPLATE,
    HOURLY_DEMAND_SQL,
    TIME_ORDERED_WINDOW,
    READINGS_SQL,
    WEATHER_SQL,
    format_each,
)

JOIN_ASOF_NEAREST_SQL = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS reading_no, grid_id, ts, demand_mw FROM ({READINGS_SQL})
)
SELECT r.grid_id, r.ts, r.demand_mw, o.obs_id, o.ts AS weather_ts, o.temperature_2m,
       o.relative_humidity_2m
FROM numbered r
LEFT JOIN ({WEATHER_SQL}) o
       ON o.grid_id = r.grid_id AND o.ts BETWEEN r.ts - INTERVAL 1 HOUR AND r.ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY reading_no
    ORDER BY abs(epoch_us(o.ts) - epoch_us(r.ts)), o.ts, if(o.ts <= r.ts, -o.obs_id, o.obs_id)
) = 1
"""

JOIN_COVARIATES_SQL = f"""
SELECT grid_id, ts, obs_id, demand_mw, {format_each("{0}", SELECTED_WEATHER)}
FROM ({HOURLY_DEMAND_SQL}) LEFT JOIN ({CLEAN_WEATHER_SQL}) USING (grid_id, ts)
"""

# One row per indicator and row of `hours`, with the value looked up by area and year.
_INDICATOR_VALUES_SQL = f"""
SELECT grid_id, ts, indicator_name, value
FROM (
    SELECT grid_id, ts, year(ts) AS year,
           unnest((SELECT list(indicator_name) FROM ({INDICATOR_NAMES_SQL}))) AS indicator_name
    FROM hours
)
LEFT JOIN grids USING (grid_id)
LEFT JOIN ({ANNUAL_INDICATORS_SQL}) USING (area_id, year, indicator_name)
"""

JOIN_ANNUAL_SQL = f"""
WITH hours AS ({HOURLY_DEMAND_SQL}),
packed AS (
    SELECT grid_id, ts, list(value ORDER BY indicator_name) AS econ
    FROM ({_INDICATOR_VALUES_SQL})
    GROUP BY ALL
)
SELECT grid_id, ts, demand_mw, area_id, coalesce(econ, []) AS econ
FROM hours LEFT JOIN grids USING (grid_id) LEFT JOIN packed USING (grid_id, ts)
"""

_READINGS_WITH_WEATHER_SQL = f"""
SELECT * EXCLUDE (obs_id)
FROM ({CLEAN_READINGS_SQL})
LEFT JOIN (
    SELECT * FROM ({CLEAN_WEATHER_SQL}) QUALIFY obs_id = max(obs_id) OVER (PARTITION BY grid_id, ts)
) USING (grid_id, ts)
"""

MERGE_SOURCES_SQL = f"""
WITH hours AS MATERIALIZED ({_READINGS_WITH_WEATHER_SQL}),
cells AS (
    SELECT grid_id, ts, indicator_name, {FILL_GAPS_TEMPLATE.format("value")}
    FROM ({_INDICATOR_VALUES_SQL})
    WINDOW w AS (PARTITION BY grid_id, indicator_name ORDER BY ts)
),
packed AS (SELECT grid_id, ts, list(value ORDER BY indicator_name) AS econ FROM cells GROUP BY ALL)
SELECT grid_id, ts, {format_each("{0}", SELECTED_MEASURES)}, {format_each(FILL_GAPS_TEMPLATE, SELECTED_WEATHER)},
       coalesce(econ, []) AS econ
FROM hours LEFT JOIN packed USING (grid_id, ts)
{TIME_ORDERED_WINDOW}
"""

MERGE_FILL_REPORT_SQL = f"""
WITH hours AS MATERIALIZED ({_READINGS_WITH_WEATHER_SQL}),
cells AS (
    SELECT grid_id, unnest([{format_each("'{0}'", SELECTED_MEASURES + SELECTED_WEATHER)}]) AS column_name,
           unnest([{format_each("{0}", SELECTED_MEASURES + SELECTED_WEATHER)}]) AS value
    FROM hours
    UNION ALL
    SELECT grid_id, alias, value
    FROM ({_INDICATOR_VALUES_SQL}) JOIN ({INDICATOR_NAMES_SQL}) USING (indicator_name)
),
by_grid AS (
    SELECT grid_id, column_name, count(*) AS n_rows, count(value) AS n_values
    FROM cells
    GROUP BY ALL
)
SELECT column_name, sum(n_rows - n_values)::BIGINT AS nulls_before,
       sum(if(n_values = 0, n_rows, 0))::BIGINT AS nulls_after
FROM by_grid
GROUP BY ALL
"""
