"""Tests for the CLI and its settings files."""

import json
import shutil
from datetime import datetime

import pytest
from hourahead.settings import FULL, QUICK, load_settings
from tests.support.seasonal import generate_seasonal_readings, simulate_temperature
from tests.support.workbooks import build_workbook


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        "test_start = 2023-06-01\n[features]\nlags = [1, 24]\n[deep]\ntrees = 50\n"
    )
    settings = load_settings(path, QUICK)
    assert (settings.test_start, settings.features.lags) == (
        datetime(2023, 6, 1),
        (1, 24),
    )
    assert (settings.deep.trees, settings.deep.max_depth) == (50, QUICK.deep.max_depth)
    assert settings.cleaning == FULL.cleaning


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[cleaning]\ncap = 1", "unknown settings"),
        ("[features]\nlags = [0]", "at least 1"),
    ],
    ids=["misspelt", "would leak the current hour"],
)
def test_invalid_setting_raises_value_error(tmp_path, text, complaint):
    path = tmp_path / "settings.toml"
    path.write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_settings(path)


@pytest.fixture
def single_trees(tmp_path) -> list[str]:
    """Return CLI options that configure single-tree models and the output directory `out`."""
    models_toml = "".join(
        f"[{name}]\ntrees = 1\nmax_depth = 2\n" for name in QUICK.models
    )
    (tmp_path / "few.toml").write_text(
        f"{models_toml}[tuning]\ndepths = [2, 1]\nlearning_rates = [0.5]"
    )
    return [
        "--preset=quick",
        f"--settings={tmp_path}/few.toml",
        f"--output={tmp_path}/out",
    ]


@pytest.fixture
def three_files(tmp_path) -> list[str]:
    """Return CLI options for one grid's input files. The readings include an unconfigured column."""
    readings = generate_seasonal_readings(1)
    readings_sheet = [["datetime", "demand_mw", "generation_mw", "Spot price"]]
    readings_sheet += [
        [row["ts"], row["demand_mw"], row["generation_mw"], 7] for row in readings
    ]
    weather_sheet = [["made-up site"], [], [], ["time", "temperature_2m (°C)"]]
    weather_sheet += [
        [row["ts"].isoformat(), simulate_temperature(row["ts"])] for row in readings
    ]
    input_files = {
        "readings.xlsx": build_workbook(readings_sheet),
        "weather.xlsx": build_workbook(weather_sheet),
        "indicators.csv": b"Indicator Name,Indicator Code,2023\nUrban population,U,5\n",
    }
    for name, payload in input_files.items():
        (tmp_path / name).write_bytes(payload)
    return [f"--{name.partition('.')[0]}={tmp_path / name}" for name in input_files]
