"""Small synthetic tables with many data quality issues and edge cases that are rare in real data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from hourahead.columns import READING_MEASURES, WEATHER_MEASURES
from tests.support.tables import append_parquet_file

NAN = float("nan")
YEARS = range(2013, 2027)
INDICATOR_SCHEMA = ", ".join(
    ["area_id bigint, indicator_name string, indicator_code string"]
    + [f"y{year} double" for year in YEARS]
)

# Start time, number of hours and base demand of each grid.
_GRIDS = {
    1: (datetime(2023, 12, 18), 480, 5_000),
    2: (
        datetime(2024, 3, 1),
        260,
        3_000,
    ),  # test period only; spans the spring DST transition
    3: (
        datetime(2014, 12, 29),
        230,
        24_800,
    ),  # near the cap; starts before the weather data
    4: (
        datetime(2023, 11, 4),
        60,
        -20,
    ),  # negative demand; spans the autumn DST transition
    -5: (datetime(2023, 12, 31, 23), 1, 900),
    6: (datetime(2023, 12, 31, 23), 2, 900),
    2**40: (datetime(2023, 12, 21), 330, 800),
}
_STUCK_GRID = 7
_GRID_WITHOUT_DEMAND = 8
_UNDATED_GRID = 9

_INDICATOR_NAMES = [
    "GDP per capita",
    "gdp per capita",
    "GDP per capita ",
    'Agro-industry, "net" (est.)',
    "Zonal energy use",
    "Échoppes: ENERGY USE",
    "GDP  per capita",
    "Population,total",
    None,
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write readings, weather, indicators, grids and a forecast log; return their directory."""
    rng = random.Random(seed)
    readings = generate_edge_case_readings(rng)
    for batch in (readings[::2], readings[1::2]):
        append_parquet_file(data_dir, "grid_readings", batch)
    append_parquet_file(data_dir, "weather_obs", generate_edge_case_weather(rng))
    append_parquet_file(
        data_dir, "econ_indicators", _generate_indicators(rng), INDICATOR_SCHEMA
    )
    append_parquet_file(data_dir, "forecast_log", generate_edge_case_forecast_log(rng))
    area_by_grid = {1: 10, 2: 11, 3: 10, 4: None, 6: 99, _STUCK_GRID: 12, 77: 10}
    append_parquet_file(
        data_dir,
        "grids",
        [
            {"grid_id": grid_id, "area_id": area_id}
            for grid_id, area_id in area_by_grid.items()
        ],
    )
    return str(data_dir)


def generate_edge_case_readings(rng: random.Random) -> list[dict]:
    """Generate readings with gaps, duplicates, spikes, missing values, stuck meters and late data."""
    rows = []
    for grid_id, (start, n_hours, base_demand) in _GRIDS.items():
        for hour in range(n_hours):
            if n_hours > 2 and rng.random() < 0.05:
                continue
            for seconds in rng.choice(
                [[0], [0], [0, 1800], [0, 0], [0, 0.000001, 1799.5, 3599.9]]
            ):
                # Low-cardinality values produce many ties in nearest-neighbour distance.
                measures = {name: float(rng.randrange(4)) for name in READING_MEASURES}
                spike_factor = rng.choice([1] * 40 + [0, 3, -1])
                measures["demand_mw"] = float(
                    (base_demand + 50 * rng.randrange(8)) * spike_factor
                )
                if grid_id == 2 or hour < 40:
                    measures["solar"] = None
                ts = start + timedelta(hours=hour, seconds=seconds)
                rows.append(
                    {
                        "grid_id": grid_id,
                        "ts": ts,
                        **_inject_missing_values(rng, measures),
                    }
                )
    for hour in range(200):
        ts = datetime(2023, 12, 20) + timedelta(hours=2 * hour)
        rows.append({"grid_id": _STUCK_GRID, "ts": ts, "demand_mw": 0.1})
        rows.append(
            {"grid_id": _GRID_WITHOUT_DEMAND, "ts": ts, "gas": 1.0, "demand_mw": NAN}
        )
    rows.append({"grid_id": 3, "ts": datetime(2026, 2, 1), "demand_mw": 24_900.0})
    rows += [
        {"grid_id": grid_id, "ts": None, "demand_mw": 30_000.0}
        for grid_id in (1, 1, _UNDATED_GRID)
    ]
    for row in rows:
        delay = timedelta(days=rng.choice([0] * 60 + [3, 30]), minutes=5)
        row["received_at"] = (row["ts"] or datetime(2024, 1, 1)) + delay
        row["remarks"] = rng.choice([None, None, "", " ", "made-up\nnote"])
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def generate_edge_case_weather(rng: random.Random) -> list[dict]:
    """Generate weather with gaps, duplicate and off-hour times, and one grid missing a measure."""
    rows = []
    for grid_id, (start, n_hours, _) in list(_GRIDS.items())[:-1]:
        for hour in range(5, n_hours + 2):
            for minutes in rng.choice(
                [[], [], [0], [0], [0], [0, 0], [0, 0, 0], [7.25, 40, 40]]
            ):
                measures = {
                    name: round(rng.uniform(-5, 30), 1) for name in WEATHER_MEASURES
                }
                if grid_id == 2:
                    measures |= {"wind_speed_10m": NAN, "relative_humidity_2m": 0.1}
                ts = start + timedelta(hours=hour, minutes=minutes)
                rows.append(
                    {
                        "grid_id": grid_id,
                        "ts": ts,
                        **_inject_missing_values(rng, measures),
                    }
                )
    rng.shuffle(rows)
    return [{"obs_id": 2**33 + index, **row} for index, row in enumerate(rows)]


def generate_edge_case_forecast_log(rng: random.Random) -> list[dict]:
    """Generate forecasts with missing values, duplicates, non-positive actuals and tied models."""
    start = datetime(2023, 2, 27)
    model_columns = ("forest_mw", "deep_mw", "compact_mw")
    rows = []
    for grid_id in (1, 2):
        for hour in range(400):
            actual = float(rng.randrange(900, 1100))
            values = {name: actual + rng.randrange(-40, 40) for name in model_columns}
            values = _inject_missing_values(rng, {"actual_mw": actual, **values})
            rows.append(
                {"grid_id": grid_id, "ts": start + timedelta(hours=hour), **values}
            )
    for grid_id, actual, forecasts in ((3, 100.0, (110, 90, 400)), (4, 0.0, (1, 2, 4))):
        values = dict(zip(model_columns, map(float, forecasts)))
        rows.append({"grid_id": grid_id, "ts": start, "actual_mw": actual, **values})
    rows.append({**rows[-1], "actual_mw": -3.0})
    rows += rng.sample(rows, 80)
    return [{**row, "logged_at": row["ts"]} for row in rows]


def _generate_indicators(rng: random.Random) -> list[dict]:
    rows = [
        {"area_id": 10, "indicator_name": "Energy use, never published", "y2020": NAN}
    ]
    for area_id, years in ((10, YEARS), (11, (2013, 2023, 2026)), (12, (2023,))):
        for name in rng.sample(_INDICATOR_NAMES, 7) + rng.sample(_INDICATOR_NAMES, 2):
            values = {
                f"y{year}": rng.choice([None, rng.uniform(-1, 1) * 1e11])
                for year in years
            }
            code = rng.choice([None, "A", "B"])
            rows.append(
                {
                    "area_id": area_id,
                    "indicator_name": name,
                    "indicator_code": code,
                    **values,
                }
            )
    return rows + rows[:4]


def _inject_missing_values(rng: random.Random, values: dict) -> dict:
    missing_rate = rng.choice([0, 0, 0, 0, 0.1, 0.1, 0.8, 1])
    return {
        name: rng.choice([None, NAN]) if rng.random() < missing_rate else value
        for name, value in values.items()
    }
