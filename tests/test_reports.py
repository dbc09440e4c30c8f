"""Tests for data profiling and forecast error reports, using small hand-computed examples."""

import pytest

from hourahead.operators import profiling
from hourahead.operators.evaluation import compute_error_by_calendar
from hourahead.operators.features import add_time_based_lag_features
from tests.support.tables import timestamp_at, create_df, collect_sorted_tuples

READINGS_SCHEMA = "grid_id bigint, ts timestamp_ntz, demand_mw double"


def create_readings_df(spark, *hours_by_grid):
    """Create readings at the given hours for grids 0, 1, 2..., with demand equal to the hour offset."""
    return create_df(
        spark,
        READINGS_SCHEMA,
        [
            (g, timestamp_at(h), h)
            for g, hours in enumerate(hours_by_grid)
            for h in hours
        ],
    )


def test_missing_value_profile_ranks_columns_and_rounds_percentages_half_to_even(spark):
    rows = [
        (1, 1, None if i < 3 else 1, *[None if i < 1 else 1] * 2) for i in range(32)
    ]
    df = create_df(spark, "grid_id bigint, full int, c int, b int, a int", rows)
    assert collect_sorted_tuples(
        profiling.profile_missing_values(df, df.columns[1:])
    ) == [
        (1, "a", 1, 3.12, 1),
        (1, "b", 1, 3.12, 2),
        (1, "c", 3, 9.38, 3),
    ]


def test_timestamp_audit_reports_alignment_duplicates_and_conflicts(spark):
    readings = [
        (None, 1),
        (None, 2),
        (0, 5),
        (0, 5),
        (0.5, 5),
        (0.5, 6),
        (1, 7),
        (1, None),
        (1.25, 8),
    ]
    rows = [
        (1, None if hour is None else timestamp_at(hour), demand)
        for hour, demand in readings
    ]
    assert profiling.audit_timestamps(
        create_df(spark, READINGS_SCHEMA, rows)
    ).first().asDict() == {
        "grid_id": 1,
        "n_rows": 9,
        "n_undated": 2,
        "n_on_hour": 4,
        "n_half_hour": 2,
        "n_other": 1,
        "n_times": 4,
        "n_repeated_times": 3,
        "n_conflicting_times": 1,
    }


def test_infer_frequency_requires_three_evenly_spaced_timestamps(spark):
    frequency_df = profiling.infer_frequency(
        create_readings_df(spark, [0, 2, 4], [0, 1, 2, 9], [0, 1]), head=3
    )
    assert collect_sorted_tuples(frequency_df) == [
        (0, 3, 7_200, 7_200),
        (1, 4, 3_600, None),
        (2, 2, None, None),
    ]


def test_hourly_gaps_are_detected_per_grid(spark):
    gaps_df = profiling.find_hourly_gaps(create_readings_df(spark, [0, 1, 3, 7], [20]))
    assert collect_sorted_tuples(gaps_df) == [
        (0, timestamp_at(2), timestamp_at(2), 1),
        (0, timestamp_at(4), timestamp_at(6), 3),
    ]


def test_yearly_growth_includes_first_and_last_year_means(spark):
    growth_df = profiling.compute_yearly_growth(
        create_readings_df(spark, [1, 743, 744])
    )
    assert collect_sorted_tuples(growth_df) == [
        (0, 2023, 372, 2, 372, 744),
        (0, 2024, 744, 1, 372, 744),
    ]


def test_time_based_lags_are_null_for_missing_hours(spark):
    lagged_df = add_time_based_lag_features(
        create_readings_df(spark, [0, 1, 2, 3, 5]), lags=(2,)
    )
    assert collect_sorted_tuples(
        lagged_df, "demand_mw", "demand_lag_2h", "target", "unbroken"
    ) == [
        (0, None, 1, False),
        (1, None, 2, False),
        (2, 0, 3, True),
        (3, 1, None, False),
        (5, 3, None, False),
    ]


def test_error_by_calendar_excludes_zero_actuals_from_mape_only(spark):
    schema = "ts timestamp_ntz, actual_mw double, only_mw double"
    # The first two timestamps fall on a Friday, and the third on a Saturday.
    predictions_df = create_df(
        spark,
        schema,
        [
            (timestamp_at(0), 100, 90),
            (timestamp_at(1), 0, 4),
            (timestamp_at(24), 100, 130),
        ],
    )
    errors_df = compute_error_by_calendar(predictions_df, {"only": "only_mw"}).drop(
        "model"
    )
    expected = [
        ("dayofweek", 4, 2, 3, 7, 10),
        ("dayofweek", 5, 1, -30, 30, 30),
        ("hour", 0, 2, -10, 20, 20),
        ("hour", 1, 1, -4, 4, None),
        ("month", 12, 3, -8, 44 / 3, 20),
    ]
    assert collect_sorted_tuples(errors_df) == [pytest.approx(row) for row in expected]
