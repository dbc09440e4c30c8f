"""DuckDB SQL for the queries in `indicators`."""

from hourahead.queries.inputs_sql import FILL_GAPS_TEMPLATE, format_each
from hourahead.settings import Indicators

UNPIVOT_YEARS_SQL = """
SELECT area_id, indicator_name, indicator_code, heading[2:]::INT AS year,
       if(isnan(cell), NULL, cell) AS value
FROM econ_indicators UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
"""

_RELEVANT_SQL = f"""
SELECT area_id, indicator_name, year, avg(value) AS value
FROM ({UNPIVOT_YEARS_SQL})
WHERE value IS NOT NULL
  AND ({format_each("contains(lower(indicator_name), lower('{0}'))", Indicators.keywords, " OR ")})
GROUP BY ALL
"""

INDICATOR_NAMES_SQL = f"""
SELECT indicator_name, row_number() OVER (ORDER BY indicator_name) - 1 AS position,
       'econ_' || position AS alias
FROM (SELECT DISTINCT indicator_name FROM ({_RELEVANT_SQL}))
"""

ALIAS_INDICATORS_SQL = f"""
SELECT indicator_name, alias, count(DISTINCT area_id) AS n_areas, min(year) AS first_year,
       max(year) AS last_year
FROM ({_RELEVANT_SQL}) JOIN ({INDICATOR_NAMES_SQL}) USING (indicator_name)
GROUP BY ALL
"""

PIVOT_INDICATORS_SQL = f"""
WITH slots AS (
    SELECT *, unnest((SELECT list(indicator_name) FROM ({INDICATOR_NAMES_SQL}))) AS indicator_name
    FROM (SELECT DISTINCT area_id, year FROM ({_RELEVANT_SQL}))
)
SELECT area_id, year, list(value ORDER BY indicator_name) AS econ
FROM slots LEFT JOIN ({_RELEVANT_SQL}) USING (area_id, year, indicator_name)
GROUP BY ALL
"""

ANNUAL_INDICATORS_SQL = f"""
WITH relevant AS ({_RELEVANT_SQL}),
filled AS (
    SELECT area_id, year, indicator_name, {FILL_GAPS_TEMPLATE.format("value")}
    FROM (SELECT DISTINCT area_id, year FROM relevant)
    JOIN (SELECT DISTINCT area_id, indicator_name FROM relevant) USING (area_id)
    LEFT JOIN relevant USING (area_id, year, indicator_name)
    WINDOW w AS (PARTITION BY area_id, indicator_name ORDER BY year)
)
SELECT area_id, year, indicator_name, alias, value
FROM filled JOIN ({INDICATOR_NAMES_SQL}) USING (indicator_name)
WHERE year BETWEEN 2015 AND 2025
"""
