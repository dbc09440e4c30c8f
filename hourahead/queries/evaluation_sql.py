"""DuckDB SQL for the queries in `evaluation`."""

from hourahead.queries.cleaning_sql import CLEAN_READINGS_SQL
from hourahead.queries.inputs_sql import FORECAST_LOG_SQL, TIME_ORDERED_WINDOW

_BLENDED_SQL = f"""
SELECT *, 0.2 * forest_mw + 0.4 * deep_mw + 0.4 * compact_mw AS blend_mw FROM ({FORECAST_LOG_SQL})
"""
_COMPARABLE_SQL = f"SELECT * FROM ({_BLENDED_SQL}) WHERE actual_mw IS NOT NULL AND blend_mw IS NOT NULL"

FORECASTS_BY_MODEL_SQL = f"""
SELECT grid_id, ts, unnest(['forest', 'deep', 'compact', 'blend']) AS model, actual_mw,
       unnest([forest_mw, deep_mw, compact_mw, blend_mw]) AS predicted_mw
FROM ({_COMPARABLE_SQL})
"""

# Aggregate expressions over `actual_mw` and `predicted_mw`.
ACCURACY_METRICS = """
count(*) AS n_rows,
100 * avg(abs(actual_mw - predicted_mw) / greatest(abs(actual_mw), pow(2, -52))) AS mape,
avg(abs(actual_mw - predicted_mw)) AS mae,
sqrt(avg(pow(actual_mw - predicted_mw, 2))) AS rmse
"""

BLEND_PREDICTIONS_SQL = f"SELECT grid_id, ts, actual_mw, blend_mw FROM ({_BLENDED_SQL})"

MODEL_LEADERBOARD_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY grid_id ORDER BY mape, model)::INT AS rank_no
FROM (SELECT grid_id, model, {ACCURACY_METRICS} FROM ({FORECASTS_BY_MODEL_SQL}) GROUP BY ALL)
"""

OVERALL_LEADERBOARD_SQL = f"""
SELECT *, row_number() OVER (ORDER BY mape, model)::INT AS rank_no
FROM (SELECT model, {ACCURACY_METRICS} FROM ({FORECASTS_BY_MODEL_SQL}) WHERE actual_mw <> 0 GROUP BY ALL)
"""

EVALUATION_REPORT_SQL = f"""
SELECT grid_id, model AS best_model, n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       mape, mae, rmse
FROM ({MODEL_LEADERBOARD_SQL}) JOIN ({_COMPARABLE_SQL}) USING (grid_id)
WHERE rank_no = 1
GROUP BY ALL
"""

BEST_MODEL_FORECASTS_SQL = f"""
SELECT grid_id, ts, model, actual_mw, predicted_mw
FROM ({FORECASTS_BY_MODEL_SQL}) JOIN ({MODEL_LEADERBOARD_SQL}) USING (grid_id, model)
WHERE rank_no = 1
"""

FORECAST_WINDOW_SQL = f"""
SELECT grid_id, ts, actual_mw, blend_mw
FROM ({_COMPARABLE_SQL})
QUALIFY ts <= min(ts) OVER (PARTITION BY grid_id) + INTERVAL 14 DAY
"""

RESIDUALS_SQL = f"""
SELECT grid_id, ts, actual_mw, blend_mw, actual_mw - blend_mw AS residual_mw,
       100 * residual_mw / nullif(actual_mw, 0) AS pct_error
FROM ({_COMPARABLE_SQL})
"""

ERROR_HISTOGRAMS_SQL = f"""
WITH errors AS (
    SELECT * FROM (
        SELECT unnest(['residual', 'percent']) AS kind, unnest([residual_mw, pct_error]) AS x
        FROM ({RESIDUALS_SQL})
    )
    WHERE x IS NOT NULL
),
ranges AS (
    SELECT kind, min(x) = max(x) AS is_constant, min(x) - if(is_constant, 0.5, 0) AS lo,
           max(x) + if(is_constant, 0.5, 0) AS hi, unnest(range(80))::INT AS bin_no
    FROM errors
    GROUP BY kind
),
bins AS (
    SELECT *, lo + bin_no * (hi - lo) / 80 AS bin_lo, lo + (bin_no + 1) * (hi - lo) / 80 AS bin_hi
    FROM ranges
)
SELECT kind, bin_no, bin_lo, bin_hi,
       count(*) FILTER (if(is_constant, bin_no = 40, x >= bin_lo AND (x < bin_hi OR bin_no = 79)))
           AS n_values
FROM bins JOIN errors USING (kind)
GROUP BY ALL
"""

ERROR_BY_CALENDAR_SQL = f"""
SELECT model, dimension, bucket, count(*) AS n_rows, avg(residual) AS bias_mw,
       avg(abs(residual)) AS mae, 100 * avg(abs(residual / nullif(actual_mw, 0))) AS nonzero_mape
FROM (
    SELECT *, actual_mw - predicted_mw AS residual,
           unnest(['hour', 'dayofweek', 'month']) AS dimension,
           unnest([hour(ts), isodow(ts) - 1, month(ts)])::INT AS bucket
    FROM ({FORECASTS_BY_MODEL_SQL})
)
GROUP BY ALL
"""

WORST_FORECAST_HOURS_SQL = f"""
SELECT grid_id,
       row_number() OVER (
           PARTITION BY grid_id ORDER BY abs(residual_mw) DESC, ts, actual_mw, blend_mw
       )::INT AS rank_no,
       ts, actual_mw, blend_mw, residual_mw
FROM ({RESIDUALS_SQL})
QUALIFY rank_no <= 10
"""

BASELINE_ACCURACY_SQL = f"""
WITH scored AS (
    SELECT grid_id, lead(demand_mw) OVER w AS actual_mw,
           [lag(demand_mw, 1) OVER w, lag(demand_mw, 24) OVER w, lag(demand_mw, 168) OVER w,
            avg(demand_mw) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)] AS forecasts
    FROM ({CLEAN_READINGS_SQL})
    {TIME_ORDERED_WINDOW}
    QUALIFY year(ts) >= 2024 AND row_number() OVER w > 168 AND actual_mw IS NOT NULL
)
SELECT grid_id, baseline, {ACCURACY_METRICS}
FROM (
    SELECT *, unnest(['lag_1', 'lag_24', 'lag_168', 'mean_24']) AS baseline,
           unnest(forecasts) AS predicted_mw
    FROM scored
)
GROUP BY ALL
"""

FORECAST_INTERVALS_SQL = f"""
WITH log AS (
    SELECT *, actual_mw - blend_mw AS residual FROM ({_BLENDED_SQL}) WHERE blend_mw IS NOT NULL
),
bands AS (
    SELECT t.grid_id, t.ts, count(*) AS n,
           if(n >= 24, quantile_cont(h.residual, 0.05), NULL) AS low,
           if(n >= 24, quantile_cont(h.residual, 0.95), NULL) AS high
    FROM (SELECT DISTINCT grid_id, ts FROM log) t
    JOIN log h ON h.grid_id = t.grid_id AND h.residual IS NOT NULL AND h.logged_at <= t.ts
              AND h.ts < t.ts AND h.ts >= t.ts - INTERVAL 168 HOUR
    GROUP BY t.grid_id, t.ts
)
SELECT grid_id, ts, actual_mw, blend_mw, coalesce(n, 0) AS n_history, blend_mw + low AS lower_mw,
       blend_mw + high AS upper_mw, residual BETWEEN low AND high AS covered
FROM log LEFT JOIN bands USING (grid_id, ts)
"""
