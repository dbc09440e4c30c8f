"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from hourahead.queries import evaluation, features, joins, profiling
from tests.support.plans import get_physical_plan


def extract_shuffle_keys(plan):
    """Return the hash partitioning column names for each shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (evaluation.residuals, 0),
        (evaluation.model_leaderboard, 1),
        (profiling.missing_profile, 1),
        (profiling.seasonal_profile, 1),
        (profiling.weather_redundancy, 1),
        (features.rolling_features, 2),
        (features.check_no_overlap, 2),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample_tables, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_tables))
    assert plan.count("ReadSchema") == 1
    assert len(extract_shuffle_keys(plan)) == shuffles


def test_rolling_features_use_column_pruning_filter_pushdown_and_single_window(
    spark, sample_tables
):
    plan = get_physical_plan(features.rolling_features(spark, sample_tables))
    assert (
        "ReadSchema: struct<grid_id:bigint,ts:timestamp_ntz,demand_mw:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert len(re.findall(r"\(\d+\) Window", plan)) == 1


def test_asof_join_does_not_partition_by_grid_alone(spark, sample_tables):
    shuffle_keys = extract_shuffle_keys(
        get_physical_plan(joins.join_asof_nearest(spark, sample_tables))
    )
    assert shuffle_keys and all(len(keys) > 1 for keys in shuffle_keys)


def test_worst_hours_query_applies_partial_top_n_before_shuffle(spark, sample_tables):
    plan = get_physical_plan(evaluation.worst_forecast_hours(spark, sample_tables))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("query", [features.fit_scaler])
def test_long_pipelines_scan_readings_once_and_avoid_cross_joins(
    spark, sample_tables, query
):
    result_df = query(spark, sample_tables)
    result_df.collect()
    final_plan, _, details = get_physical_plan(result_df).partition(
        "== Initial Plan =="
    )
    nodes = details.split("\n\n")
    scan_ids = [
        re.search(r"\d+", node)[0] for node in nodes if "grid_readings.parquet" in node
    ]
    assert sum(f"Scan parquet  ({scan_id})" in final_plan for scan_id in scan_ids) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", details
    )
