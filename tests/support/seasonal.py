"""Synthetic grids with seasonal, temperature-dependent demand that models can learn."""

import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support.tables import append_parquet_file

FIRST_HOUR = datetime(2023, 11, 15)
N_HOURS = 24 * 61
BASE_DEMAND_BY_GRID = {1: 3_000, 2: 6_000, 3: 12_000}


def simulate_temperature(ts: datetime) -> float:
    """Return the temperature at `ts`, modelled as a daily cycle plus a multi-day cycle."""
    days = (ts - FIRST_HOUR) / timedelta(days=1)
    return round(20 + 5 * math.sin(math.tau * days - 2) + 3 * math.sin(days / 2), 1)


def generate_seasonal_readings(grid_id: int) -> list[dict]:
    """Generate a grid's time-ordered readings with duplicates, spikes, a gap and leading nulls."""
    rng, rows = random.Random(grid_id), []
    for hour in range(N_HOURS):
        ts = FIRST_HOUR + timedelta(hours=hour)
        seasonality = (
            1 + 0.2 * math.sin(math.tau * hour / 24) - 0.08 * (ts.weekday() in (4, 5))
        )
        demand = float(
            round(
                BASE_DEMAND_BY_GRID[grid_id]
                * (seasonality + simulate_temperature(ts) / 200 + rng.gauss(0, 0.005))
            )
        )
        row = {
            "grid_id": grid_id,
            "ts": ts,
            "received_at": ts + timedelta(minutes=5),
            "demand_mw": 60_000.0 if hour % 400 == 399 else demand,
            "generation_mw": demand + rng.randrange(10),
            "solar": None if hour < 100 else float(ts.hour),
        }
        if not 500 <= hour < 506:
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def write_seasonal_tables(data_dir: Path) -> str:
    """Write the four forecast input tables. The last grid has neither weather nor indicators."""
    append_parquet_file(
        data_dir,
        "grid_readings",
        [
            row
            for grid_id in BASE_DEMAND_BY_GRID
            for row in generate_seasonal_readings(grid_id)
        ],
    )
    timestamps = [FIRST_HOUR + timedelta(hours=hour) for hour in range(N_HOURS)]
    weather_rows = [
        {
            "obs_id": obs_id,
            "grid_id": grid_id,
            "ts": ts,
            "temperature_2m": simulate_temperature(ts),
        }
        for obs_id, (grid_id, ts) in enumerate(product((1, 2), timestamps))
    ]
    append_parquet_file(data_dir, "weather_obs", weather_rows)
    append_parquet_file(
        data_dir,
        "grids",
        [{"grid_id": grid_id, "area_id": grid_id} for grid_id in (1, 2)],
    )
    append_parquet_file(
        data_dir,
        "econ_indicators",
        [
            (area_id, "GDP per capita", "G", 100.0 * area_id, 110.0 * area_id)
            for area_id in (1, 2)
        ],
        "area_id bigint, indicator_name string, indicator_code string, y2023 double, y2024 double",
    )
    return str(data_dir)
