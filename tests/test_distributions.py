"""Tests for quartiles, box plots and histograms, checked against NumPy."""

import numpy as np
import pytest

from hourahead.operators import quantiles
from hourahead.operators.histogram import compute_histogram
from hourahead.queries.evaluation import approx_error_quantiles
from hourahead.queries.evaluation_sql import FORECASTS_BY_MODEL_SQL
from hourahead.queries.inputs_sql import READINGS_SQL
from hourahead.queries.profiling import approx_quartiles
from tests.support.compare import run_sql
from tests.support.tables import create_demand_df, collect_sorted_tuples, collect_column


def assert_rank_error_within_tolerance(estimate, values, probability):
    """Assert that the estimate's rank error is at most 0.1% of the value count, plus one."""
    assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_quartiles_are_interpolated_and_skip_nulls(spark):
    quartiles_df = quantiles.compute_quartiles(
        create_demand_df(spark, [1, 2, 4, 8, None])
    )
    assert collect_sorted_tuples(quartiles_df) == [(1, 4, 1.75, 3, 5)]


def test_quartiles_are_exact_for_series_exceeding_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 1000)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 100)
    rng = np.random.default_rng(1)
    values_by_grid = {
        1: rng.normal(size=20_002),
        2: np.concatenate([np.zeros(3_000), rng.exponential(size=3_000)]),
        **{10 + size: rng.normal(size=size) for size in range(1, 40)},
    }
    rows = [
        (grid_id, value)
        for grid_id, values in values_by_grid.items()
        for value in values.tolist()
    ]
    quartiles_df = quantiles.compute_quartiles(
        spark.createDataFrame(rows, "grid_id bigint, demand_mw double")
    )
    assert quartiles_df.count() == len(values_by_grid)
    for grid_id, n_values, *quartiles in quartiles_df.collect():
        assert n_values == len(values_by_grid[grid_id])
        assert quartiles == pytest.approx(
            np.quantile(values_by_grid[grid_id], [0.25, 0.5, 0.75]), rel=1e-12
        )


def test_whiskers_end_at_observations_but_never_inside_the_box(spark):
    demand_df = create_demand_df(spark, [10, 12, 14, 16, 100]).union(
        create_demand_df(spark, [0, 0, 0, 8], 2)
    )
    boxplot_df = quantiles.compute_boxplot_stats(demand_df)
    assert collect_sorted_tuples(
        boxplot_df, "grid_id", "whisker_low", "whisker_high", "n_below", "n_above"
    ) == [
        (1, 10, 16, 0, 1),
        (2, 0, 2, 0, 1),
    ]


@pytest.mark.parametrize(
    ("values", "bins"), [([0, 1, 2, 3, 4], 4), ([5, 5], 2), ([-7, 93], 5)]
)
def test_single_series_histogram_matches_numpy(spark, values, bins):
    histogram_df = compute_histogram(
        create_demand_df(spark, [*values, None]), bins, keys=()
    )
    counts, edges = np.histogram(values, bins)
    assert collect_column(histogram_df, "n_values", "bin_no") == counts.tolist()
    assert collect_column(histogram_df, "bin_lo", "bin_no") == edges[:-1].tolist()


def test_histogram_counts_match_reported_floating_point_bin_edges(spark):
    values = np.arange(3, 84) / 10
    bins = (
        compute_histogram(create_demand_df(spark, values.tolist()))
        .orderBy("bin_no")
        .collect()
    )
    assert sum(row.n_values for row in bins) == len(values)
    for row in bins[:-1]:
        assert row.n_values == np.sum((values >= row.bin_lo) & (values < row.bin_hi))


@pytest.mark.parametrize("tables", ["large_sample_tables", "awkward_tables"])
def test_approx_quartiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings_pdf = (
        run_sql(READINGS_SQL, data_dir).to_pandas().dropna(subset="demand_mw")
    )
    estimates = {
        row.grid_id: row for row in approx_quartiles(spark, data_dir).collect()
    }
    assert set(estimates) == set(readings_pdf.grid_id)
    for grid_id, values in readings_pdf.groupby("grid_id").demand_mw:
        row = estimates[grid_id]
        assert row.n_values == len(values)
        assert row.upper_mw == min(row.q3 + 1.5 * (row.q3 - row.q1), 25_000)
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median_mw, 0.5),
            (row.q3, 0.75),
        ):
            assert_rank_error_within_tolerance(estimate, values.to_numpy(), probability)


@pytest.mark.parametrize("tables", ["large_sample_tables", "awkward_tables"])
def test_approx_error_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts_pdf = run_sql(FORECASTS_BY_MODEL_SQL, data_dir).to_pandas()
    estimates = {
        row.model: row for row in approx_error_quantiles(spark, data_dir).collect()
    }
    for model, errors in (
        (forecasts_pdf.actual_mw - forecasts_pdf.predicted_mw)
        .abs()
        .groupby(forecasts_pdf.model)
    ):
        row = estimates.pop(model)
        assert row.n_rows == len(errors)
        for estimate, probability in (
            (row.p50_mw, 0.5),
            (row.p90_mw, 0.9),
            (row.p99_mw, 0.99),
        ):
            assert_rank_error_within_tolerance(estimate, errors.to_numpy(), probability)
    assert not estimates
