"""Weighted blending of the three models' forecasts, and optimisation of the blend weights."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import BLEND, MODELS, forecast_column
from hourahead.functions.errors import percent_error
from hourahead.settings import Settings
from hourahead.storage.output import create_small_dataframe
from hourahead.storage.scratch import cached

# Each iteration more than halves the search region, so this many reach double precision.
_MAX_PASSES = 60
# A MAPE below this is rounding noise, which further iterations cannot improve on.
_NEGLIGIBLE_MAPE = 1e-12


def blend_predictions(
    forecasts_df: DataFrame, weights: Sequence[float] = Settings.blend_weights
) -> DataFrame:
    """Add the weighted sum `blend_mw`, null if any forecast is null. Weights are not normalised."""
    columns = (F.col(forecast_column(model)) for model in MODELS)
    first_term, *other_terms = (
        column * weight for column, weight in zip(columns, weights, strict=True)
    )
    return forecasts_df.withColumn(forecast_column(BLEND), sum(other_terms, first_term))


def fit_blend_weights(
    forecast_log: DataFrame,
    default: Sequence[float] = Settings.blend_weights,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Find the non-negative weights summing to 1 that minimise the MAPE on nonzero actuals.

    Returns one row, whose `mape` is guaranteed to be within the relative `tolerance` of the
    optimum, along with `default_mape` for the default weights.

    Uses a cutting-plane method, as the MAPE is convex in the weights. One aggregation computes its
    value and subgradient at a few trial points, and each subgradient excludes a half-plane that
    cannot improve by the tolerance. New trials come from the remaining polygon until it is empty.
    """
    actual = F.col("actual_mw")
    signed_errors = forecast_log.select(
        *(
            percent_error(actual, F.col(forecast_column(model))).alias(model)
            for model in MODELS
        )
    ).dropna()
    schema = ", ".join(
        [
            "n_rows bigint",
            *(f"w_{m} double" for m in MODELS),
            "mape double, default_mape double",
        ]
    )
    with cached(signed_errors):
        n_rows, default_mape = _evaluate_default_weights(signed_errors, default)
        if not n_rows:
            return create_small_dataframe(
                forecast_log.sparkSession, [(0, None, None, None, None, None)], schema
            )
        weights, mape = _search(signed_errors, tolerance)
    is_default_feasible = min(default) >= 0 and np.isclose(sum(default), 1)
    if is_default_feasible and default_mape <= mape:
        weights, mape = default, default_mape
    return create_small_dataframe(
        forecast_log.sparkSession, [(n_rows, *weights, mape, default_mape)], schema
    )


def _evaluate_default_weights(
    signed_errors: DataFrame, weights: Sequence[float]
) -> tuple[int, float | None]:
    """Return the row count and the MAPE for `weights`, which need not sum to 1."""
    weighted_error = sum(
        F.col(model) * weight for model, weight in zip(MODELS, weights, strict=True)
    )
    blend_error = weighted_error + 100 * (1 - sum(weights))
    return tuple(signed_errors.agg(F.count("*"), F.avg(F.abs(blend_error))).first())


def _search(signed_errors: DataFrame, tolerance: float) -> tuple[list[float], float]:
    vertices = np.eye(len(MODELS))
    subgradients = np.empty((0, len(MODELS)))
    best_weights, best_mape = None, np.inf
    for _ in range(_MAX_PASSES):
        centre = vertices.mean(axis=0)
        trial_weights = np.vstack(
            [centre, *(centre + scale * (vertices - centre) for scale in (0.4, 1))]
        )
        trial_subgradients = _compute_subgradients(signed_errors, trial_weights)
        mapes = np.sum(trial_subgradients * trial_weights, axis=1)
        if mapes.min() < best_mape:
            best_weights = trial_weights[mapes.argmin()]
            best_mape = max(mapes.min(), 0.0)
        subgradients = np.vstack([subgradients, trial_subgradients])
        for subgradient in subgradients:
            vertices = _clip_polygon(vertices, subgradient, best_mape / (1 + tolerance))
        if not len(vertices) or best_mape < _NEGLIGIBLE_MAPE:
            break
    return np.clip(best_weights, 0, 1).tolist(), float(best_mape)


def _compute_subgradients(
    signed_errors: DataFrame, trial_weights: np.ndarray
) -> np.ndarray:
    """Return a subgradient s per trial: `MAPE(w) >= s @ w` for all w, with equality at the trial."""
    weights_sql = ", ".join(
        f"array({', '.join(f'{w!r}d' for w in row)})" for row in trial_weights.tolist()
    )
    blend_error = " + ".join(
        f"weights[{i}] * {model}" for i, model in enumerate(MODELS)
    )
    trials_df = signed_errors.selectExpr(
        "*", f"posexplode(array({weights_sql})) as (trial, weights)"
    )
    subgradient_exprs = (
        F.expr(f"avg(sign({blend_error}) * {model})") for model in MODELS
    )
    return np.array(
        sorted(trials_df.groupBy("trial").agg(*subgradient_exprs).collect())
    )[:, 1:]


def _clip_polygon(vertices: np.ndarray, normal: np.ndarray, limit: float) -> np.ndarray:
    """Clip a convex polygon to the half-plane `normal @ point <= limit`."""
    clipped_vertices = []
    for vertex, next_vertex in zip(vertices, np.roll(vertices, -1, axis=0)):
        excess = normal @ vertex - limit
        next_excess = normal @ next_vertex - limit
        if excess <= 0:
            clipped_vertices.append(vertex)
        if excess * next_excess < 0:
            clipped_vertices.append(
                vertex + (next_vertex - vertex) * excess / (excess - next_excess)
            )
    return np.array(clipped_vertices).reshape(-1, vertices.shape[1])
