"""Forecasting pipeline settings and their defaults."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, datetime, time
from pathlib import Path
from typing import Any

from hourahead.columns import (
    DEMAND,
    SELECTED_MEASURES,
    READING_MEASURES,
    REDUNDANT_WEATHER,
    SPARSE_MEASURES,
    WEATHER_MEASURES,
)


class SettingsError(ValueError):
    """Raised when a setting is unknown or invalid for the job."""


@dataclass(frozen=True)
class Measures:
    """Numeric columns of the source feeds. Unlisted columns are never read.

    Attributes:
        readings: Meter columns. All but the `sparse` ones are used for KNN imputation.
        sparse: Meter columns with too many missing values to be useful.
        leaky: Meter columns that leak same-hour demand and are excluded from the features.
            Defaults to all of them; any non-leaky column becomes the feature `<name>_now`.
        weather: Weather station columns. All but the `redundant` ones become features.
        redundant: Weather columns that are dropped.
    """

    readings: tuple[str, ...] = READING_MEASURES
    sparse: tuple[str, ...] = SPARSE_MEASURES
    leaky: tuple[str, ...] | None = None
    weather: tuple[str, ...] = WEATHER_MEASURES
    redundant: tuple[str, ...] = REDUNDANT_WEATHER

    def __post_init__(self):
        if DEMAND not in self.kept:
            raise SettingsError(
                f"{DEMAND} must be among the readings, and not be sparse"
            )

    @property
    def kept(self) -> tuple[str, ...]:
        """The non-sparse meter columns, which are resampled and cleaned."""
        return tuple(name for name in self.readings if name not in self.sparse)

    @property
    def modelled(self) -> tuple[str, ...]:
        """The meter columns used by the models: demand, followed by the non-leaky columns."""
        leaky_columns = self.kept if self.leaky is None else (DEMAND, *self.leaky)
        return (DEMAND, *(name for name in self.kept if name not in leaky_columns))

    @property
    def kept_weather(self) -> tuple[str, ...]:
        """The weather columns used as features."""
        return tuple(name for name in self.weather if name not in self.redundant)


@dataclass(frozen=True)
class OpenSchema:
    """Exclusions for workbook schema inference. All other discovered measures become features.

    Attributes:
        dropped_readings, dropped_weather: Headers that are ignored.
        leaky: Meter columns used only for KNN imputation, since they leak same-hour demand.
    """

    dropped_readings: tuple[str, ...] = ("remarks", *SPARSE_MEASURES)
    dropped_weather: tuple[str, ...] = REDUNDANT_WEATHER
    leaky: tuple[str, ...] = tuple(name for name in SELECTED_MEASURES if name != DEMAND)


@dataclass(frozen=True)
class Cleaning:
    """Settings for cleaning readings and weather.

    Attributes:
        cap_mw: Demand above this is physically impossible.
        iqr_multiplier: Distance from the quartiles to the outlier fences, in interquartile ranges.
        neighbours: Number of nearest neighbours used for KNN imputation.
        donor_radius_hours: If set, limits the neighbour search to this many hours away. Required
            for live forecasts, whose models should be trained with the same value.
        learn_before: If set, fences and imputation are fitted only on earlier hours. Set it to the
            start of the test period to keep that period from leaking into training.
        weather_start: Weather observations before this time are dropped.
    """

    cap_mw: float = 25_000.0
    iqr_multiplier: float = 1.5
    neighbours: int = 5
    donor_radius_hours: int | None = None
    learn_before: datetime | None = None
    weather_start: datetime = datetime(2015, 1, 1)


@dataclass(frozen=True)
class Indicators:
    """Keywords and year range for selecting economic indicators as features."""

    # Name substrings that identify indicators relevant to electricity demand.
    keywords: tuple[str, ...] = (
        "GDP per capita",
        "Electric power consumption",
        "Energy use",
        "Population, total",
        "Urban population",
        "Industry",
    )
    first_year: int = 2015
    last_year: int = 2025


@dataclass(frozen=True)
class Features:
    """Feature engineering settings.

    Lags and windows are measured in rows, Monday is day 0, and peak hour ranges are inclusive.
    """

    lags: tuple[int, ...] = (1, 2, 3, 24, 48, 168)
    mean_windows: tuple[int, ...] = (3, 6, 12, 24)
    std_window: int = 24
    weekend_days: tuple[int, ...] = (4, 5)
    day_peak: tuple[int, int] = (12, 15)
    evening_peak: tuple[int, int] = (18, 21)

    def __post_init__(self):
        if not self.lags or min(*self.lags, *self.mean_windows, self.std_window) < 1:
            raise SettingsError(
                "lags are needed, and they and all windows must be at least 1 row"
            )

    @property
    def history_rows(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max(*self.lags, *self.mean_windows, self.std_window, 2)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Each split considers `feature_fraction` of the features."""

    trees: int = 300
    max_depth: int = 20
    min_leaf_rows: int = 5
    feature_fraction: float = 1.0
    max_bins: int = 255
    seed: int = 42


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared loss, one tree per round.

    Trees grow level-wise, so `max_leaves` is enforced as the maximum depth that it allows.
    """

    trees: int = 800
    max_depth: int = 8
    max_leaves: int | None = None
    learning_rate: float = 0.03
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    min_leaf_rows: int = 5
    max_bins: int = 255
    seed: int = 42


@dataclass(frozen=True)
class Tuning:
    """Hyperparameter grid for the deep model.

    Candidates are evaluated on the last `validation_days` days of the training set.
    """

    depths: tuple[int, ...] = (4, 6, 8)
    learning_rates: tuple[float, ...] = (0.03, 0.3)
    validation_days: int = 1

    def __post_init__(self):
        if not (self.depths and self.learning_rates):
            raise SettingsError("tuning needs at least one depth and one learning rate")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for the forecasting pipeline.

    Attributes:
        test_start: Hours from this time on are held out for testing.
        forest, deep, compact: Hyperparameters for the three models.
        blend_weights: Ensemble weights for the forest, deep and compact models.
        anchor: If set, the feature used as the baseline prediction, so that the trees fit only
            the residual. Pooled grids differ widely in scale, and few or shallow trees would
            otherwise use all their splits to separate the grids by scale.
    """

    measures: Measures = Measures()
    open_schema: OpenSchema = OpenSchema()
    cleaning: Cleaning = Cleaning()
    indicators: Indicators = Indicators()
    features: Features = Features()
    test_start: datetime = datetime(2024, 1, 1)
    forest: Forest = Forest()
    deep: Boosting = Boosting()
    compact: Boosting = Boosting(
        max_depth=10, max_leaves=32, row_fraction=1.0, min_leaf_rows=20
    )
    blend_weights: tuple[float, float, float] = (0.2, 0.4, 0.4)
    anchor: str | None = None
    tuning: Tuning = Tuning()

    @property
    def models(self) -> dict[str, Forest | Boosting]:
        """The three models' settings, keyed by model name."""
        return {"forest": self.forest, "deep": self.deep, "compact": self.compact}


FULL = Settings()

# Fewer, shallower trees with a higher learning rate, for experiments and frequent retraining.
QUICK = Settings(
    forest=replace(FULL.forest, trees=10, max_depth=7),
    deep=replace(FULL.deep, trees=10, max_depth=5, learning_rate=0.3),
    compact=replace(FULL.compact, trees=10, max_leaves=16, learning_rate=0.5),
    anchor="demand_lag_1h",
)

# QUICK variant for training and serving live forecasts, which impute from hours within a week.
LIVE = replace(QUICK, cleaning=Cleaning(donor_radius_hours=168))

# QUICK variant for early stopping: the full number of rounds, with a high learning rate so that
# the deep model converges quickly.
EARLY_STOP = replace(
    QUICK, deep=replace(QUICK.deep, trees=FULL.deep.trees, learning_rate=1.0)
)

PRESETS = {"full": FULL, "quick": QUICK, "live": LIVE}


def load_settings(path: str | Path, base: Settings = FULL) -> Settings:
    """Return `base` with overrides from a TOML file that has one table per settings group."""
    return _apply_overrides(base, tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _apply_overrides(current: Any, override: Any) -> Any:
    if is_dataclass(current):
        unknown_keys = set(override) - {field.name for field in fields(current)}
        if unknown_keys:
            raise SettingsError(
                f"unknown settings for {type(current).__name__}: {sorted(unknown_keys)}"
            )
        changes = {
            name: _apply_overrides(getattr(current, name), override[name])
            for name in override
        }
        return replace(current, **changes)
    if isinstance(override, list):
        return tuple(override)
    if isinstance(override, date) and not isinstance(override, datetime):
        return datetime.combine(override, time())
    return override
