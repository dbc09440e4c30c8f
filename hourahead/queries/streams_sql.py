"""DuckDB SQL for the final results of the queries in `streams`."""

from hourahead.columns import SELECTED_WEATHER
from hourahead.queries.cleaning_sql import RESAMPLE_HOURLY_SQL, fences_sql
from hourahead.queries.evaluation_sql import ACCURACY_METRICS, FORECASTS_BY_MODEL_SQL
from hourahead.queries.features_sql import LAG_FEATURES_SQL, ROLLING_FEATURES_SQL
from hourahead.queries.inputs_sql import READINGS_SQL, WEATHER_SQL, format_each

STREAM_RESAMPLE_HOURLY_SQL = RESAMPLE_HOURLY_SQL

STREAM_LATEST_FEATURES_SQL = f"""
SELECT lags.*, rolling.* EXCLUDE (grid_id, ts, demand_mw)
FROM ({LAG_FEATURES_SQL}) lags JOIN ({ROLLING_FEATURES_SQL}) rolling USING (grid_id, ts)
QUALIFY ts = max(ts) OVER (PARTITION BY grid_id)
"""

STREAM_OUTLIER_ALERTS_SQL = f"""
SELECT *, CASE WHEN demand_mw > 25000 THEN 'above_cap'
               WHEN demand_mw > upper_mw THEN 'high'
               ELSE 'low' END AS reason
FROM (
    SELECT grid_id, ts, received_at, demand_mw, lower_mw, coalesce(upper_mw, 25000) AS upper_mw
    FROM ({READINGS_SQL}) LEFT JOIN ({fences_sql("ts < '2024-01-01'")}) USING (grid_id)
)
WHERE demand_mw > upper_mw OR demand_mw < lower_mw
"""

STREAM_JOIN_WEATHER_SQL = f"""
SELECT r.grid_id, r.ts, demand_mw, obs_id, {format_each("{0}", SELECTED_WEATHER)}
FROM ({READINGS_SQL}) r
JOIN ({WEATHER_SQL}) o ON o.grid_id = r.grid_id AND o.ts = date_trunc('hour', r.ts)
"""

STREAM_FORECAST_ACCURACY_SQL = f"""
SELECT grid_id, ts::DATE AS day, model, {ACCURACY_METRICS} FROM ({FORECASTS_BY_MODEL_SQL}) GROUP BY ALL
"""
