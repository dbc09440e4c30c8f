"""Queries that evaluate the accuracy of logged forecasts and naive baselines."""

from pyspark.sql import DataFrame, SparkSession

from hourahead.columns import BLEND, FORECASTS, SERIES
from hourahead.operators import blending, evaluation, intervals
from hourahead.operators.cleaning import clean_demand
from hourahead.operators.evaluation import ACTUAL
from hourahead.plans.evaluate import write_evaluation
from hourahead.queries import inputs
from hourahead.storage.scratch import new_run_folder

_BLEND_MW = FORECASTS[BLEND]
_ACTUAL_AND_BLEND_COLUMNS = (*SERIES, "ts", ACTUAL, _BLEND_MW)


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each grid's leaderboard and best-model diagnostics, and return that model's metrics."""
    return write_evaluation(
        _load_scores(spark, sf_dir), new_run_folder(spark, "evaluation")
    )


def blend_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend the three models' logged forecasts using fixed weights."""
    return blending.blend_predictions(inputs.forecast_log(spark, sf_dir)).select(
        *_ACTUAL_AND_BLEND_COLUMNS
    )


def fit_blend_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit blend weights that minimise percentage error and compare them with the fixed weights."""
    return blending.fit_blend_weights(inputs.forecast_log(spark, sf_dir))


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate and rank the three models and their blend for each grid."""
    return evaluation.model_leaderboard(_load_scores(spark, sf_dir))


def overall_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the four models across all grids, excluding zero actuals that would dominate MAPE."""
    return evaluation.model_leaderboard(
        _load_scores(spark, sf_dir).filter(f"{ACTUAL} != 0"), keys=()
    )


def best_model_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actuals and forecasts for each grid's most accurate model."""
    scores = _load_scores(spark, sf_dir)
    best_forecasts = evaluation.select_best_model_forecasts(
        scores, evaluation.best_model(scores)
    )
    return best_forecasts.select(*SERIES, "ts", "model", ACTUAL, "predicted_mw")


def forecast_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actuals and blended forecasts for the first 14 days of each grid."""
    return evaluation.filter_forecast_window(
        _load_scores(spark, sf_dir).select(*_ACTUAL_AND_BLEND_COLUMNS)
    )


def residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the blend's signed error for each logged forecast, in MW and as a percentage."""
    return evaluation.add_residuals(
        _load_scores(spark, sf_dir).select(*_ACTUAL_AND_BLEND_COLUMNS), _BLEND_MW
    )


def forecast_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add 90% prediction intervals from the prior week's blend residuals known at forecast time."""
    blended = blending.blend_predictions(inputs.forecast_log(spark, sf_dir))
    forecast_log = blended.select(*_ACTUAL_AND_BLEND_COLUMNS, "logged_at")
    return intervals.add_forecast_intervals(forecast_log, _BLEND_MW).drop("logged_at")


def error_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 80-bin histograms of the blend's residuals and percentage errors across all grids."""
    return evaluation.compute_error_histograms(_load_scores(spark, sf_dir), _BLEND_MW)


def error_by_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's error and bias by hour, day of week and month."""
    return evaluation.compute_error_by_calendar(_load_scores(spark, sf_dir))


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate error quantiles per model across all grids, for sizing reserves."""
    return evaluation.approx_error_quantiles(_load_scores(spark, sf_dir))


def worst_forecast_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each grid's ten blended forecasts with the largest absolute error."""
    return evaluation.get_worst_forecast_hours(_load_scores(spark, sf_dir), _BLEND_MW)


def baseline_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate naive baseline forecasts on each grid's test period."""
    return evaluation.compute_baseline_accuracy(
        clean_demand(inputs.readings(spark, sf_dir))
    )


def _load_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.comparable_scores(
        inputs.forecast_log(spark, sf_dir).drop("logged_at")
    )
