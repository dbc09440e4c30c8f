"""DuckDB SQL for the queries in `upserts`, expressed as full rebuilds."""

from hourahead.columns import SELECTED_MEASURES
from hourahead.queries.features_sql import LAG_FEATURES_SQL
from hourahead.queries.indicators_sql import UNPIVOT_YEARS_SQL
from hourahead.queries.inputs_sql import TIME_ORDERED_WINDOW, READINGS_SQL, format_each

UPSERT_HOURLY_READINGS_SQL = f"""
SELECT grid_id, date_trunc('hour', ts) AS ts, {format_each("avg({0}) AS {0}", SELECTED_MEASURES)},
       CASE WHEN NOT bool_or(has_value AND NOT is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (
    SELECT *, coalesce({format_each("{0}", SELECTED_MEASURES)}) IS NOT NULL AS has_value,
           received_at >= '2024-01-01' AS is_new
    FROM ({READINGS_SQL})
)
WHERE ts IS NOT NULL
GROUP BY 1, 2
HAVING bool_or(has_value)
"""

REFRESH_LAG_FEATURES_SQL = f"""
WITH touched AS (
    SELECT DISTINCT grid_id, date_trunc('hour', ts) AS ts, true AS is_touched
    FROM ({READINGS_SQL})
    WHERE demand_mw IS NOT NULL AND received_at >= '2024-01-01'
)
SELECT lagged.*, lead(demand_mw) OVER w AS target
FROM ({LAG_FEATURES_SQL}) lagged LEFT JOIN touched USING (grid_id, ts)
{TIME_ORDERED_WINDOW}
QUALIFY bool_or(is_touched) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 FOLLOWING)
"""

# SQL cannot parse delivered files, so these two queries read the accepted rows from `decoded_rows`.

LATEST_DELIVERED_HOURS_SQL = f"""
WITH hours AS (
    SELECT grid_id, date_trunc('hour', ts) AS ts, file_id, count(*) AS n_readings,
           {format_each("avg({0}) AS {0}", SELECTED_MEASURES)}
    FROM ({READINGS_SQL} UNION ALL BY NAME SELECT * FROM decoded_rows)
    WHERE ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT hours.*
FROM hours LEFT JOIN reading_workbooks USING (grid_id, file_id)
WHERE coalesce({format_each("{0}", SELECTED_MEASURES)}) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY grid_id, ts ORDER BY received_at DESC NULLS LAST, file_id DESC
) = 1
"""

LATEST_INDICATOR_VALUES_SQL = f"""
WITH means AS (
    SELECT area_id, indicator_name, year, file_id, avg(value) AS value
    FROM ({UNPIVOT_YEARS_SQL} UNION ALL BY NAME SELECT * FROM decoded_rows)
    WHERE indicator_name IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, indicator_name, year, value,
       max(value) FILTER (file_id IS NULL) OVER w AS previous_value, file_id
FROM means LEFT JOIN indicator_files USING (area_id, file_id)
WINDOW w AS (PARTITION BY area_id, indicator_name, year)
QUALIFY row_number() OVER (w ORDER BY received_at DESC NULLS LAST, file_id DESC) = 1
"""
