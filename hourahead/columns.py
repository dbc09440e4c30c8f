"""Column names shared across jobs, grouped by purpose.

The timestamp column is always `ts`, a wall-clock time without a time zone.
"""

SERIES = ("grid_id",)
DEMAND = "demand_mw"

# Meter measures in MW: generation, demand, load shedding, fuel mix and imports.
READING_MEASURES = (
    "generation_mw",
    "demand_mw",
    "load_shedding",
    "gas",
    "liquid_fuel",
    "coal",
    "hydro",
    "solar",
    "wind",
    "india_bheramara_hvdc",
    "india_tripura",
    "india_adani",
    "nepal",
)
# Measures that are too sparse to be useful.
SPARSE_MEASURES = ("wind", "india_adani", "nepal")
SELECTED_MEASURES = tuple(
    name for name in READING_MEASURES if name not in SPARSE_MEASURES
)

# Weather station measures.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation_sum",
    "wind_speed_10m",
    "soil_temperature_0_to_7cm",
)
# Columns highly correlated with air temperature, plus a helper column found in some exports.
REDUNDANT_WEATHER = (
    "apparent_temperature",
    "soil_temperature_0_to_7cm",
    "month_period",
)
SELECTED_WEATHER = tuple(
    name for name in WEATHER_MEASURES if name not in REDUNDANT_WEATHER
)
# Weather measures compared with demand in the exploratory reports.
MAIN_WEATHER = ("temperature_2m", "relative_humidity_2m")

# The trained models, in the order of the blend weights.
MODELS = ("forest", "deep", "compact")
BLEND = "blend"


def forecast_column(model: str) -> str:
    """Return the name of a model's forecast column."""
    return f"{model}_mw"


def current_column(measure: str) -> str:
    """Return the feature name for a measure's value in the hour the forecast is made."""
    return f"{measure}_now"


def lag_column(rows: int) -> str:
    """Return the feature name for demand lagged by `rows` steps."""
    return f"demand_lag_{rows}h"


def rolling_mean_column(rows: int) -> str:
    """Return the feature name for mean demand over the preceding `rows` steps."""
    return f"demand_rmean_{rows}h"


FORECASTS = {model: forecast_column(model) for model in (*MODELS, BLEND)}
