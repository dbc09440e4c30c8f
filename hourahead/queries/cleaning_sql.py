"""DuckDB SQL for the queries in `cleaning`. Imputation uses a brute-force KNN search."""

from hourahead.columns import SELECTED_MEASURES, SELECTED_WEATHER
from hourahead.queries.inputs_sql import (
    FILL_GAPS_TEMPLATE,
    HOURLY_DEMAND_SQL,
    READINGS_SQL,
    WEATHER_SQL,
    format_each,
)

RESAMPLE_HOURLY_SQL = f"""
SELECT * FROM (
    SELECT grid_id, date_trunc('hour', ts) AS ts, count(*) AS n_readings,
           {format_each("avg({0}) AS {0}", SELECTED_MEASURES)}
    FROM ({READINGS_SQL})
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
)
WHERE coalesce({format_each("{0}", SELECTED_MEASURES)}) IS NOT NULL
"""


def fences_sql(fit_filter: str = "true") -> str:
    """Build SQL for each grid's quartiles and IQR fences, fitted on hours matching `fit_filter`."""
    return f"""
    SELECT grid_id, quantile_cont(demand_mw, 0.25) AS q1, quantile_cont(demand_mw, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_mw, least(q3 + 1.5 * (q3 - q1), 25000) AS upper_mw
    FROM ({HOURLY_DEMAND_SQL})
    WHERE {fit_filter}
    GROUP BY grid_id
    """


def _masked_sql(fit_filter: str = "true") -> str:
    return f"""
    SELECT h.* REPLACE (if(is_outlier, NULL, h.demand_mw) AS demand_mw)
    FROM (
        SELECT hours.*,
               coalesce(demand_mw < lower_mw OR demand_mw > upper_mw OR demand_mw > 25000, false)
                   AS is_outlier
        FROM ({RESAMPLE_HOURLY_SQL}) hours LEFT JOIN ({fences_sql(fit_filter)}) USING (grid_id)
    ) h
    """


def _knn_impute_sql(
    hourly_sql: str, fit_filter: str = "true", in_reach: str = "true"
) -> str:
    return f"""
    WITH hours AS MATERIALIZED ({hourly_sql}),
    cells AS MATERIALIZED (
        SELECT *, unnest([{format_each("'{0}'", SELECTED_MEASURES)}]) AS measure,
               unnest([{format_each("{0}", SELECTED_MEASURES)}]) AS cell
        FROM hours
    ),
    donors AS (SELECT * FROM cells WHERE cell IS NOT NULL AND {fit_filter}),
    pairs AS (
        SELECT r.grid_id, r.ts, r.measure, d.ts AS donor_ts, d.cell,
               {format_each("((r.{0} - d.{0}) IS NOT NULL)::INT", SELECTED_MEASURES, " + ")} AS shared,
               {format_each("coalesce((r.{0} - d.{0}) * (r.{0} - d.{0}), 0)", SELECTED_MEASURES, " + ")}
                   AS squares
        FROM cells r JOIN donors d USING (grid_id, measure)
        WHERE r.cell IS NULL AND {in_reach}
    ),
    nearest AS (
        SELECT *, sqrt(10 / shared * squares) AS distance
        FROM pairs
        WHERE shared > 0
        QUALIFY row_number() OVER (
            PARTITION BY grid_id, ts, measure ORDER BY distance, donor_ts
        ) <= 5
    ),
    weighted AS (
        SELECT grid_id, ts, measure, count(*) AS n_donors,
               if(min(distance) = 0, avg(cell) FILTER (distance = 0),
                  sum(cell / distance) / sum(1 / distance)) AS estimate
        FROM nearest
        GROUP BY ALL
    ),
    means AS (SELECT grid_id, measure, avg(cell) AS mean FROM donors GROUP BY ALL)
    SELECT grid_id, ts, measure, coalesce(estimate, mean) AS value,
           coalesce(n_donors, 0)::INT AS n_donors
    FROM cells
    LEFT JOIN weighted USING (grid_id, ts, measure)
    LEFT JOIN means USING (grid_id, measure)
    WHERE cell IS NULL
    """


def _cleaned_sql(fit_filter: str = "true") -> str:
    masked_sql = _masked_sql(fit_filter)
    return f"""
    SELECT grid_id, ts, {format_each("coalesce(m.{0}, e.{0}) AS {0}", SELECTED_MEASURES)}
    FROM ({masked_sql}) m
    LEFT JOIN (
        SELECT grid_id, ts, {format_each("max(value) FILTER (measure = '{0}') AS {0}", SELECTED_MEASURES)}
        FROM ({_knn_impute_sql(masked_sql, fit_filter)})
        GROUP BY ALL
    ) e USING (grid_id, ts)
    """


IQR_FENCES_SQL = f"""
SELECT grid_id, count(*) AS n_hours, q1, q3, lower_mw, upper_mw,
       count(*) FILTER (demand_mw < lower_mw OR demand_mw > upper_mw) AS n_outliers
FROM ({HOURLY_DEMAND_SQL}) JOIN ({fences_sql()}) USING (grid_id)
GROUP BY ALL
"""

MASK_OUTLIERS_SQL = f"""
SELECT grid_id, ts, h.demand_mw AS raw_demand_mw,
       h.demand_mw < lower_mw OR h.demand_mw > upper_mw AS is_outlier,
       if(is_outlier, NULL, h.demand_mw) AS demand_mw
FROM ({HOURLY_DEMAND_SQL}) h JOIN ({fences_sql()}) USING (grid_id)
"""

KNN_IMPUTE_SQL = _knn_impute_sql(RESAMPLE_HOURLY_SQL)

KNN_IMPUTE_NEARBY_SQL = _knn_impute_sql(
    RESAMPLE_HOURLY_SQL, in_reach="abs(date_diff('hour', r.ts, d.ts)) <= 168"
)

CLEAN_READINGS_SQL = _cleaned_sql()

CLEAN_READINGS_TRAIN_ONLY_SQL = _cleaned_sql("ts < '2024-01-01'")

CLEANING_REPORT_SQL = f"""
WITH cells AS (
    SELECT grid_id, is_outlier, unnest([{format_each("'{0}'", SELECTED_MEASURES)}]) AS column_name,
           unnest([{format_each("m.{0}", SELECTED_MEASURES)}]) AS masked,
           unnest([{format_each("c.{0}", SELECTED_MEASURES)}]) AS cleaned
    FROM ({_masked_sql()}) m JOIN ({CLEAN_READINGS_SQL}) c USING (grid_id, ts)
)
SELECT grid_id, column_name, count(*) - count(masked) AS nulls_before,
       count(*) - count(cleaned) AS nulls_after,
       count(*) FILTER (is_outlier AND column_name = 'demand_mw') AS n_outliers
FROM cells
GROUP BY ALL
"""

DAILY_BEFORE_AFTER_CLEANING_SQL = f"""
WITH after AS MATERIALIZED (
    SELECT grid_id, ts::DATE AS day, count(*) AS n_hours, avg(demand_mw) AS clean_mean_mw
    FROM ({CLEAN_READINGS_SQL})
    GROUP BY ALL
),
before AS (
    SELECT grid_id, ts::DATE AS day, avg(demand_mw) AS raw_mean_mw
    FROM ({READINGS_SQL})
    GROUP BY ALL
),
calendar AS (
    SELECT grid_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM after
    GROUP BY grid_id
)
SELECT grid_id, day, coalesce(n_hours, 0) AS n_hours, raw_mean_mw, clean_mean_mw
FROM calendar LEFT JOIN after USING (grid_id, day) LEFT JOIN before USING (grid_id, day)
"""

CLEAN_WEATHER_SQL = f"""
SELECT obs_id, grid_id, ts, {format_each("{0}", SELECTED_WEATHER)}
FROM ({WEATHER_SQL})
WHERE ts >= '2015-01-01'
"""

FILL_WEATHER_GAPS_SQL = f"""
WITH filled AS (
    SELECT obs_id, grid_id, ts, {format_each(FILL_GAPS_TEMPLATE, SELECTED_WEATHER)}
    FROM ({WEATHER_SQL})
    WINDOW w AS (PARTITION BY grid_id ORDER BY ts, obs_id)
)
SELECT f.*,
       {format_each("(o.{0} IS NULL AND f.{0} IS NOT NULL)::INT", SELECTED_WEATHER, " + ")} AS n_filled
FROM filled f JOIN ({WEATHER_SQL}) o USING (obs_id)
"""

SORT_BY_TIME_SQL = f"""
SELECT grid_id, ts, year(ts)::INT AS year,
       rank() OVER (PARTITION BY grid_id ORDER BY ts) AS time_rank, demand_mw, received_at
FROM ({READINGS_SQL})
WHERE ts IS NOT NULL
"""
