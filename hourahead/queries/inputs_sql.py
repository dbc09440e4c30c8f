"""DuckDB SQL for the inputs shared by multiple queries, with NaN converted to null."""

from collections.abc import Iterable

from hourahead.columns import READING_MEASURES, WEATHER_MEASURES


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Substitute each item for `{0}` in `template` and join the results with `separator`."""
    return separator.join(template.format(item) for item in items)


_NAN_TO_NULL_TEMPLATE = "if(isnan({0}), NULL, {0}) AS {0}"

READINGS_SQL = f"SELECT * REPLACE ({format_each(_NAN_TO_NULL_TEMPLATE, READING_MEASURES)}) FROM grid_readings"

WEATHER_SQL = f"SELECT * REPLACE ({format_each(_NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)}) FROM weather_obs"

FORECAST_LOG_SQL = f"""
SELECT grid_id, ts, {format_each(_NAN_TO_NULL_TEMPLATE, ["actual_mw", "forest_mw", "deep_mw", "compact_mw"])},
       logged_at
FROM forecast_log
"""

HOURLY_DEMAND_SQL = f"""
SELECT grid_id, date_trunc('hour', ts) AS ts, avg(demand_mw) AS demand_mw
FROM ({READINGS_SQL})
WHERE ts IS NOT NULL AND demand_mw IS NOT NULL
GROUP BY 1, 2
"""

# Named window `w` over each grid's hourly rows, ordered by timestamp.
TIME_ORDERED_WINDOW = "WINDOW w AS (PARTITION BY grid_id ORDER BY ts)"

# Forward-fill and then backward-fill a column over the window `w`.
FILL_GAPS_TEMPLATE = """coalesce(
    last_value({0} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value({0} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) AS {0}"""
