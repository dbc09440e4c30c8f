"""Tests for forecast blending, evaluation metrics and profiling reports."""

import numpy as np
import pytest

from hourahead.operators import evaluation
from hourahead.operators.blending import blend_predictions, fit_blend_weights
from hourahead.plans.profile import write_profile
from hourahead.queries import inputs, profiling_sql
from hourahead.queries.evaluation import fit_blend_weights as fit_on_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    timestamp_at,
    create_df,
    collect_sorted_tuples,
    collect_column,
)

COLUMNS = ["actual_mw", "forest_mw", "deep_mw", "compact_mw"]
FORECAST_ROWS = [(100, 110, 90, 100), (200, 180, 210, 190), (400, 400, 380, 440)]


def create_forecast_log_df(spark, forecasts):
    return create_df(
        spark,
        "forecast_log",
        [(1, timestamp_at(hour), *row) for hour, row in enumerate(forecasts)],
    )


def mape(forecasts, weights):
    blended = np.atleast_2d(weights) @ forecasts[:, 1:].T
    return 100 * np.mean(np.abs(1 - blended / forecasts[:, 0]), axis=1)


def assert_weights_near_optimal(fit_result, forecasts):
    """Assert that the weights are valid and their MAPE is about as low as a fine grid search's."""
    weights = fit_result[1:4]
    assert fit_result.n_rows == len(forecasts)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert fit_result.mape == pytest.approx(mape(forecasts, weights)[0], abs=1e-9)
    assert (
        fit_result.mape
        <= fit_result.default_mape
        == pytest.approx(mape(forecasts, [0.2, 0.4, 0.4])[0])
    )
    weight_grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)])
        / 100
    )
    assert fit_result.mape <= mape(forecasts, weight_grid).min() * 1.0005 + 1e-9


def test_blend_applies_weights_without_normalising(spark):
    log_df = create_forecast_log_df(spark, [*FORECAST_ROWS, (1, 1, None, 1)])
    assert collect_column(blend_predictions(log_df), "blend_mw") == [98, 196, 408, None]
    assert collect_column(blend_predictions(log_df, (1, 0, 2)), "blend_mw") == [
        310,
        560,
        1280,
        None,
    ]


def test_best_model_metrics_match_hand_computed_values(spark):
    best = evaluation.best_model(
        evaluation.comparable_scores(create_forecast_log_df(spark, FORECAST_ROWS))
    ).first()
    assert best.best_model == "blend"
    assert (best.mape, best.mae, best.rmse) == pytest.approx((2, 14 / 3, 28**0.5))


def test_pooled_reports_are_empty_without_scores(spark):
    empty_df = evaluation.comparable_scores(
        create_forecast_log_df(spark, [(None, 1, 1, 1)])
    )
    assert evaluation.model_leaderboard(empty_df, keys=()).isEmpty()
    assert evaluation.approx_error_quantiles(empty_df).isEmpty()
    assert evaluation.compute_error_histograms(empty_df, "blend_mw").isEmpty()


@pytest.mark.parametrize(
    "noise",
    [(5, 8, 6), (1, 50, 50), (0, 9, 9), (0, 0, 0)],
    ids=["inside", "near a corner", "one is exact", "all are exact"],
)
def test_fit_blend_weights_is_as_accurate_as_grid_search(spark, noise):
    rng = np.random.default_rng(5)
    actual = rng.choice([-80, 100, 300], size=(500, 1))
    forecasts = np.hstack([actual, actual + rng.normal(0, noise, size=(500, 3))])
    invalid_rows = [(0, 1, 2, 3), (None, 1, 2, 3), (5, None, 2, 3)]
    assert_weights_near_optimal(
        fit_blend_weights(
            create_forecast_log_df(spark, forecasts.tolist() + invalid_rows)
        ).first(),
        forecasts,
    )


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_fit_blend_weights_handles_very_few_rows(spark, rows):
    fit_result = fit_blend_weights(
        create_forecast_log_df(spark, FORECAST_ROWS[:rows])
    ).first()
    assert_weights_near_optimal(fit_result, np.array(FORECAST_ROWS[:rows]))


def test_fit_blend_weights_is_near_optimal_on_sample_tables(spark, sample_tables):
    log_df = inputs.forecast_log(spark, sample_tables)
    valid_df = log_df.select(COLUMNS).dropna().filter("actual_mw != 0")
    assert_weights_near_optimal(
        fit_on_tables(spark, sample_tables).first(), np.array(valid_df.collect())
    )


def test_fit_blend_weights_returns_nulls_without_valid_rows(spark):
    assert collect_sorted_tuples(
        fit_blend_weights(create_forecast_log_df(spark, [(0, 1, 2, 3)]))
    ) == [(0, *[None] * 5)]


def test_write_profile_writes_all_reports(spark, awkward_tables, tmp_path):
    readings_df = inputs.readings(spark, awkward_tables)
    weather_df = inputs.weather(spark, awkward_tables)
    report_names = set(write_profile(readings_df, weather_df, str(tmp_path))) - {
        "summary"
    }
    assert len(report_names) == 7
    for name in report_names:
        expected = run_sql(
            getattr(profiling_sql, f"{name.upper()}_SQL"), awkward_tables
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)
