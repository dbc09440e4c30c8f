"""DuckDB SQL for the queries in `features`."""

from hourahead.columns import SELECTED_WEATHER
from hourahead.queries.inputs_sql import (
    HOURLY_DEMAND_SQL,
    TIME_ORDERED_WINDOW,
    format_each,
)
from hourahead.queries.joins_sql import MERGE_SOURCES_SQL

_LAG_ROWS = (1, 2, 3, 24, 48, 168)
_PRECEDING_FRAME = "OVER (w ROWS BETWEEN {0} PRECEDING AND 1 PRECEDING)"

_CALENDAR_EXPRS = {
    "hour": "hour(ts)::INT",
    "dayofweek": "(isodow(ts) - 1)::INT",
    "month": "month(ts)::INT",
    "quarter": "quarter(ts)::INT",
    "is_weekend": "(dayname(ts) IN ('Friday', 'Saturday'))::INT",
    "is_day_peak": "(hour(ts) BETWEEN 12 AND 15)::INT",
    "is_evening_peak": "(hour(ts) BETWEEN 18 AND 21)::INT",
    "hour_sin": "sin(2 * pi() * hour(ts) / 24)",
    "hour_cos": "cos(2 * pi() * hour(ts) / 24)",
    "month_sin": "sin(2 * pi() * month(ts) / 12)",
    "month_cos": "cos(2 * pi() * month(ts) / 12)",
}
_LAG_EXPRS = {f"demand_lag_{n}h": f"lag(demand_mw, {n}) OVER w" for n in _LAG_ROWS}
_ROLLING_EXPRS = {
    **{
        f"demand_rmean_{n}h": f"avg(demand_mw) {_PRECEDING_FRAME.format(n)}"
        for n in (3, 6, 12, 24)
    },
    "demand_rstd_24h": f"stddev_samp(demand_mw) {_PRECEDING_FRAME.format(24)}",
    "demand_diff_1h": "lag(demand_mw, 1) OVER w - lag(demand_mw, 2) OVER w",
}
_FEATURE_EXPRS = _CALENDAR_EXPRS | _LAG_EXPRS | _ROLLING_EXPRS


def _select_list(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


CALENDAR_FEATURES_SQL = (
    f"SELECT grid_id, ts, {_select_list(_CALENDAR_EXPRS)} FROM ({HOURLY_DEMAND_SQL})"
)

LAG_FEATURES_SQL = f"SELECT *, {_select_list(_LAG_EXPRS)} FROM ({HOURLY_DEMAND_SQL}) {TIME_ORDERED_WINDOW}"

ROLLING_FEATURES_SQL = f"SELECT *, {_select_list(_ROLLING_EXPRS)} FROM ({HOURLY_DEMAND_SQL}) {TIME_ORDERED_WINDOW}"

_LAG_JOIN_TEMPLATE = """
LEFT JOIN hours e{0} ON e{0}.grid_id = h.grid_id AND e{0}.ts = h.ts - INTERVAL {0} HOUR"""

CLOCK_LAG_FEATURES_SQL = f"""
WITH hours AS ({HOURLY_DEMAND_SQL})
SELECT h.*, {format_each("e{0}.demand_mw AS demand_lag_{0}h", _LAG_ROWS)}, later.demand_mw AS target,
       count(*) OVER (
           PARTITION BY h.grid_id ORDER BY h.ts
           RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR FOLLOWING
       ) = 170 AS unbroken
FROM hours h {format_each(_LAG_JOIN_TEMPLATE, _LAG_ROWS, "")}
LEFT JOIN hours later ON later.grid_id = h.grid_id AND later.ts = h.ts + INTERVAL 1 HOUR
"""

FEATURE_PREVIEW_SQL = f"""
SELECT grid_id, ts, row_no, demand_mw, demand_lag_24h, demand_lag_168h, demand_rmean_6h,
       demand_rmean_24h, demand_diff_1h
FROM (
    SELECT *, (row_number() OVER w)::INT AS row_no, {_select_list(_LAG_EXPRS | _ROLLING_EXPRS)}
    FROM ({HOURLY_DEMAND_SQL})
    {TIME_ORDERED_WINDOW}
)
WHERE row_no <= 336
"""

FEATURE_FRAME_SQL = f"SELECT *, {_select_list(_FEATURE_EXPRS)} FROM ({MERGE_SOURCES_SQL}) {TIME_ORDERED_WINDOW}"

NEXT_STEP_TARGET_SQL = f"""
SELECT *, lead(demand_mw) OVER w AS target, lead(ts) OVER w AS target_ts,
       if(ts < '2024-01-01', 'train', 'test') AS split
FROM ({HOURLY_DEMAND_SQL})
{TIME_ORDERED_WINDOW}
QUALIFY row_number() OVER w > 168 AND target IS NOT NULL
"""

SPLIT_SUMMARY_SQL = f"""
SELECT grid_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(target) AS target_mean_mw
FROM ({NEXT_STEP_TARGET_SQL})
GROUP BY ALL
"""

CHECK_NO_OVERLAP_SQL = f"""
SELECT grid_id, max(ts) FILTER (split = 'train') AS last_train_ts,
       min(ts) FILTER (split = 'test') AS first_test_ts,
       coalesce(last_train_ts < first_test_ts, false) AS passed,
       count(*) FILTER (split = 'train' AND year(target_ts) >= 2024) AS n_leaked_targets
FROM (SELECT DISTINCT grid_id FROM ({HOURLY_DEMAND_SQL}))
LEFT JOIN ({NEXT_STEP_TARGET_SQL}) USING (grid_id)
GROUP BY grid_id
"""

# One row per usable hour and feature, plus each feature's training set statistics.
_FEATURE_VALUES_CTE = f"""
WITH usable AS (
    SELECT *, if(ts < '2024-01-01', 'train', 'test') AS split, lead(demand_mw) OVER w AS target
    FROM ({FEATURE_FRAME_SQL})
    {TIME_ORDERED_WINDOW}
    QUALIFY target IS NOT NULL AND {format_each("{0} IS NOT NULL", _LAG_EXPRS, " AND ")}
),
listed AS (
    SELECT grid_id, ts, split, target,
           [{format_each("'{0}'", SELECTED_WEATHER)}] || ['econ_' || i FOR i IN range(len(econ))]
               || [{format_each("'{0}'", _FEATURE_EXPRS)}] AS names,
           [{format_each("{0}", SELECTED_WEATHER)}] || econ || [{format_each("{0}", _FEATURE_EXPRS)}] AS features
    FROM usable
),
cells AS MATERIALIZED (
    SELECT grid_id, ts, split, target, unnest(names) AS feature,
           generate_subscripts(names, 1)::INT AS feature_no, unnest(features) AS x
    FROM listed
),
scaler AS (
    SELECT feature, feature_no, count(x) AS n_values,
           if(min(x) = max(x), min(x), favg(x)) AS mean_value,
           if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (SELECT feature, feature_no, if(split = 'train', x, NULL) AS x FROM cells)
    GROUP BY ALL
)
"""

FIT_SCALER_SQL = f"{_FEATURE_VALUES_CTE} SELECT * FROM scaler"

_SCALED_FEATURE_TEMPLATE = (
    "max((x - mean_value) / scale) FILTER (feature = '{0}') AS {0}"
)

TRAINING_SETS_SQL = f"""
{_FEATURE_VALUES_CTE}
SELECT grid_id, ts, split, target, {format_each(_SCALED_FEATURE_TEMPLATE, SELECTED_WEATHER)},
       coalesce(
           list((x - mean_value) / scale ORDER BY feature_no) FILTER (feature LIKE 'econ%'), []
       ) AS econ,
       {format_each(_SCALED_FEATURE_TEMPLATE, _FEATURE_EXPRS)}
FROM cells JOIN scaler USING (feature, feature_no)
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
{_FEATURE_VALUES_CTE},
scaled AS (
    SELECT feature, (x - mean_value) / scale AS z,
           if(split = 'train', z, NULL) AS train, if(split = 'test', z, NULL) AS test
    FROM cells JOIN scaler USING (feature, feature_no)
),
steps AS (
    SELECT feature, train, test,
           abs(count(train) OVER rising / nullif(count(train) OVER whole, 0)
               - count(test) OVER rising / nullif(count(test) OVER whole, 0))
               * coalesce(lead(z) OVER rising - z, 0) AS area,
           test < min(train) OVER whole - 1e-6 OR test > max(train) OVER whole + 1e-6 AS is_outside
    FROM scaled
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY z)
)
SELECT feature, count(train) AS n_train, count(test) AS n_test,
       favg(test) - favg(train) AS mean_shift, fsum(area) AS distance,
       if(n_train > 0 AND n_test > 0, count(*) FILTER (is_outside), NULL) AS n_outside
FROM steps
GROUP BY feature
"""
