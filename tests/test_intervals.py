"""Tests for forecast intervals against hand-computed values and a brute-force reference."""

import random
from datetime import timedelta

import numpy as np
import pytest

from hourahead.operators.intervals import add_forecast_intervals
from tests.support.tables import timestamp_at, create_df, collect_sorted_tuples

LOG_SCHEMA = "grid_id bigint, ts timestamp_ntz, actual_mw double, blend_mw double, logged_at timestamp_ntz"
INTERVAL_COLUMNS = ("n_history", "lower_mw", "upper_mw", "covered")


def test_history_includes_only_past_week_rows_logged_by_forecast_time(spark):
    history_rows = [
        (1, timestamp_at(32), 90.0, 100.0, timestamp_at(33)),
        (1, timestamp_at(199), 130.0, 100.0, timestamp_at(200)),
    ]
    too_old = (1, timestamp_at(31.9), 0.0, 100.0, timestamp_at(33))
    logged_late = (1, timestamp_at(100), 0.0, 100.0, timestamp_at(200.1))
    no_actual = (1, timestamp_at(150), None, 100.0, timestamp_at(151))
    other_grid = (2, timestamp_at(150), 0.0, 100.0, timestamp_at(151))
    target_rows = [
        (1, timestamp_at(200), actual, 50.0, timestamp_at(0))
        for actual in (None, 41.0, 42.0, 78.0, 79.0)
    ]
    no_forecast = (1, timestamp_at(200), 1.0, None, timestamp_at(201))
    log_df = create_df(
        spark,
        LOG_SCHEMA,
        [
            *history_rows,
            too_old,
            logged_late,
            no_actual,
            other_grid,
            no_forecast,
            *target_rows,
        ],
    )
    intervals_df = add_forecast_intervals(log_df, "blend_mw", min_history=2)
    assert intervals_df.count() == 11
    assert collect_sorted_tuples(
        intervals_df.filter("blend_mw = 50"), "actual_mw", *INTERVAL_COLUMNS
    ) == [
        (None, 2, 42.0, 78.0, None),
        (41.0, 2, 42.0, 78.0, False),
        (42.0, 2, 42.0, 78.0, True),
        (78.0, 2, 42.0, 78.0, True),
        (79.0, 2, 42.0, 78.0, False),
    ]
    assert collect_sorted_tuples(
        intervals_df.filter("grid_id = 2"), *INTERVAL_COLUMNS
    ) == [(0, None, None, None)]


@pytest.mark.parametrize("coverage", [0.5, 0.9, 1.0])
def test_intervals_match_brute_force_with_ties_duplicates_and_irregular_timestamps(
    spark, coverage
):
    rng, rows, lookback = random.Random(5), [], timedelta(hours=30)
    for _ in range(400):
        hour = rng.randrange(400) / 2
        delay = rng.choice([-3, 0, 1, 1, 29.5, 30, 31])
        row = (
            rng.randrange(2),
            timestamp_at(hour),
            float(rng.randrange(20)),
            10.0,
            timestamp_at(hour + delay),
        )
        rows += [row] * rng.choice([1] * 20 + [2, 3, 60])
    result_rows = add_forecast_intervals(
        create_df(spark, LOG_SCHEMA, rows), "blend_mw", coverage, lookback
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        history = [
            actual
            for grid_id, ts, actual, _, logged_at in rows
            if grid_id == row.grid_id
            and row.ts - lookback <= ts < row.ts
            and logged_at <= row.ts
        ]
        assert row.n_history == len(history)
        quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
        expected_bounds = (
            list(np.quantile(history, quantile_levels))
            if len(history) >= 24
            else [None, None]
        )
        assert [row.lower_mw, row.upper_mw] == pytest.approx(expected_bounds)


def test_empty_log_produces_no_intervals(spark):
    assert add_forecast_intervals(
        create_df(spark, LOG_SCHEMA, []), "blend_mw"
    ).isEmpty()
