"""Tests for k-nearest-neighbour imputation, checked against a brute-force search."""

import math
import random
from datetime import timedelta
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourahead.kernels.neighbours import DonorSearch
from hourahead.operators.impute import KnnImputer
from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import (
    create_arrow_table,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
)

MEASURES = ("a", "b", "c")
SCHEMA = "grid_id bigint, ts timestamp_ntz, a double, b double, c double"


def nan_euclidean_distance(left, right):
    squared_diffs = [
        (x - y) * (x - y) for x, y in zip(left[2:], right[2:]) if None not in (x, y)
    ]
    return (
        math.sqrt(len(MEASURES) / len(squared_diffs) * sum(squared_diffs))
        if squared_diffs
        else None
    )


def find_donors_brute_force(rows, k, radius_hours=None):
    """Return up to `k` nearest donors for each missing cell as (distance, ts, value) tuples."""
    radius = timedelta.max if radius_hours is None else timedelta(hours=radius_hours)
    return {
        (*row[:2], measure): sorted(
            (nan_euclidean_distance(row, donor), donor[1], donor[col_index])
            for donor in rows
            if donor[0] == row[0] and abs(donor[1] - row[1]) <= radius
            if donor[col_index] is not None
            and nan_euclidean_distance(row, donor) is not None
        )[:k]
        for row in rows
        for col_index, measure in enumerate(MEASURES, start=2)
        if row[col_index] is None
    }


def inverse_distance_weighted_mean(donors):
    if exact_matches := [value for distance, _, value in donors if distance == 0]:
        return fmean(exact_matches)
    return fmean(
        [value for *_, value in donors], [1 / distance for distance, *_ in donors]
    )


def generate_hourly_rows(cardinality):
    rng = random.Random(cardinality)
    return [
        (
            grid_id,
            timestamp_at(hour),
            *(
                rng.choice([None] + [float(rng.randrange(cardinality))] * 4)
                for _ in "abc"
            ),
        )
        for grid_id, n_hours in ((1, 300), (2, 40), (3, 3), (4, 1))
        for hour in range(n_hours)
    ]


def create_single_grid_df(spark, measure_rows):
    return create_df(
        spark,
        SCHEMA,
        [(1, timestamp_at(hour), *row) for hour, row in enumerate(measure_rows)],
    )


def test_fill_uses_exact_matches_inverse_distance_weights_or_mean_fallback(spark):
    rows = [
        (0, 0, 10),
        (3, 4, 20),
        (6, 8, 40),
        (0, 0, None),
        (9, 12, None),
        (None, None, None),
    ]
    filled_df = KnnImputer(2, MEASURES).fill(create_single_grid_df(spark, rows))
    expected = [*rows[:3], (0, 0, 10), (9, 12, 100 / 3), (3.6, 4.8, 70 / 3)]
    assert [row[2:] for row in collect_sorted_tuples(filled_df)] == [
        pytest.approx(row) for row in expected
    ]


def test_fill_respects_donor_filter_and_target_measures(spark):
    hourly_df = create_single_grid_df(
        spark, [(1, 5, None), (2, 7, 3), (2, None, None), (None, 7, 3)]
    )
    filled_df = KnnImputer(1, MEASURES).fill(
        hourly_df, ["b", "c"], learn_from=F.col("a") == 1
    )
    assert [row[2:] for row in collect_sorted_tuples(filled_df)[2:]] == [
        (2, 5, None),
        (None, 7, 3),
    ]


@pytest.mark.parametrize("spread", [3, 1000], ids=["many ties", "few ties"])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"tile_receivers": 30, "tile_donors": 50},
        {"radius_hours": 6},
        {"radius_hours": 0},
    ],
    ids=["one tile", "many tiles", "nearby", "no reach"],
)
def test_donor_search_matches_brute_force(spark, spread, options):
    rows = generate_hourly_rows(spread)
    expected = find_donors_brute_force(rows, 5, options.get("radius_hours"))
    estimates = (
        KnnImputer(5, MEASURES, **options)
        .estimates(create_df(spark, SCHEMA, rows))
        .collect()
    )
    assert sorted(cell[:3] for cell in estimates) == sorted(expected)
    for cell in estimates:
        donors = expected[cell[:3]]
        assert (cell.n_donors, cell.donor_ts) == (
            len(donors),
            [ts for _, ts, _ in donors],
        )
        assert not donors or cell.value == pytest.approx(
            inverse_distance_weighted_mean(donors)
        )


def test_approximate_donor_distances_are_within_slack_factor(spark):
    rows = generate_hourly_rows(1000)
    rows_by_key = {row[:2]: row for row in rows}
    exact_donors = find_donors_brute_force(rows, 5)
    for cell in (
        KnnImputer(5, MEASURES, slack=1.5)
        .estimates(create_df(spark, SCHEMA, rows))
        .collect()
    ):
        col_index = 2 + MEASURES.index(cell.measure)
        donor_rows = [rows_by_key[cell.grid_id, ts] for ts in cell.donor_ts]
        donors = [
            (nan_euclidean_distance(rows_by_key[cell[:2]], row), row[1], row[col_index])
            for row in donor_rows
        ]
        assert len(set(donors)) == cell.n_donors == len(exact_donors[cell[:3]])
        if donors:
            assert donors == sorted(donors)
            assert donors[-1][0] <= 1.5 * exact_donors[cell[:3]][-1][0]
            assert cell.value == pytest.approx(inverse_distance_weighted_mean(donors))


def create_correlated_series(spark, n_hours):
    """Create a series of correlated measures with null rates of 1% (`a`), 30% (`b`), 99.5% (`c`)."""
    return spark.range(n_hours).selectExpr(
        "1L as grid_id",
        "timestamp_ntz '2015-01-01' + make_dt_interval(0, int(id)) as ts",
        *(
            f"if(pmod(hash(id, '{name}'), 1000) < {nulls_per_thousand}, null, "
            f"pmod(hash(id), 9000) + pmod(hash('{name}', id), 90000) / 1000) as {name}"
            for name, nulls_per_thousand in zip(MEASURES, (10, 300, 995))
        ),
    )


def test_range_tiling_on_lead_measure_finds_approximate_nearest_donors(spark):
    hourly_df = create_correlated_series(spark, 4_000)
    rows_by_ts = {row.ts: row for row in hourly_df.collect()}

    def collect_donor_stats(imputer):
        return {
            cell[:3]: (
                cell.n_donors,
                nan_euclidean_distance(
                    rows_by_ts[cell.ts], rows_by_ts[cell.donor_ts[-1]]
                ),
            )
            for cell in imputer.estimates(hourly_df).filter("n_donors > 0").collect()
        }

    exact = collect_donor_stats(KnnImputer(5, MEASURES))
    approx = collect_donor_stats(
        KnnImputer(5, MEASURES, slack=1.5, lead="a", tile_receivers=256)
    )
    assert len(approx) == len(exact) and all(
        approx[cell][0] == exact[cell][0] for cell in exact
    )
    assert (
        fmean(
            approx[cell][1] <= 1.5 * max_distance
            for cell, (_, max_distance) in exact.items()
        )
        > 0.99
    )


def test_range_tiling_shuffle_rows_scale_linearly_with_series_length(spark):
    imputer = KnnImputer(5, MEASURES, lead="a")
    for n_hours in (20_000, 80_000):
        prepared = imputer._prepare(
            create_correlated_series(spark, n_hours), MEASURES, F.lit(True)
        )
        assert imputer._range_tiles(prepared).count() < 3 * n_hours
    assert imputer._hash_tiles(prepared).count() > 20 * n_hours


def search_tiles(rows, k, batch_size=10_000):
    """Run the donor search kernel without Spark, using one tile per grid."""
    schema = f"{SCHEMA}, tile bigint, receives boolean, donates boolean"
    batches = create_arrow_table(
        schema, [(*row, 0, True, True) for row in rows]
    ).to_batches(batch_size)
    search = DonorSearch(
        ["grid_id"], MEASURES, MEASURES, k, slack=1.0, radius_hours=None
    )
    return [
        tuple(row.values()) for batch in search(batches) for row in batch.to_pylist()
    ]


CELL_STRATEGY = st.none() | st.integers(-3, 3).map(float)


@settings(max_examples=300, deadline=None, database=None)
@given(
    cells=st.lists(
        st.tuples(st.integers(1, 3), CELL_STRATEGY, CELL_STRATEGY, CELL_STRATEGY),
        min_size=1,
        max_size=30,
    ),
    copies=st.integers(1, 4),
    k=st.integers(1, 4),
    batch_size=st.integers(1, 15),
)
def test_tile_search_is_independent_of_batch_boundaries(cells, copies, k, batch_size):
    rows = sorted(
        (grid_id, timestamp_at(hour), *values)
        for hour, (grid_id, *values) in enumerate(cells * copies)
    )
    expected = [
        (*cell, ts, distance, value)
        for cell, donors in find_donors_brute_force(rows, k).items()
        for distance, ts, value in donors
    ]
    assert sorted(search_tiles(rows, k, batch_size)) == sorted(expected)


@pytest.mark.parametrize("levels", [1, 100_000], ids=["stuck meter", "varied"])
def test_donor_search_prunes_most_pairwise_comparisons(monkeypatch, levels):
    comparison_counts = []
    original_measure = DonorSearch._measure

    def count_comparisons(search, rows, receivers, donors):
        comparison_counts.append(donors.size)
        return original_measure(search, rows, receivers, donors)

    monkeypatch.setattr(DonorSearch, "_measure", count_comparisons)
    loads = random.Random(1).choices(range(levels), k=10_000)
    rows = [
        (1, timestamp_at(hour), load, load, 1 if hour % 2 else None)
        for hour, load in enumerate(loads)
    ]
    assert len(search_tiles(rows, k=5)) == 5 * 5_000
    assert sum(comparison_counts) < 0.01 * 5_000**2


def test_single_tile_donors_are_preaggregated_without_changing_estimates(spark):
    hourly_df = spark.range(300).selectExpr(
        "1L as grid_id",
        "timestamp_ntz '2024-01-01' + make_dt_interval(0, int(id)) as ts",
        "if(id % 3 = 0, id % 7, 7 * sin(id)) as a",
        "if(id % 10 = 0, null, cos(id)) as b",
    )
    imputer = KnnImputer(measures=["a", "b"])
    prepared = imputer._prepare(hourly_df, ["b"], hourly_df.ts.isNotNull())
    assert imputer._candidates(prepared, ["b"], settle=True).count() == 30
    filled_by_ts = dict(imputer.fill(hourly_df).select("ts", "b").collect())
    estimates = imputer.estimates(hourly_df).select("ts", "value").collect()
    assert len(estimates) == 30 and all(
        filled_by_ts[ts] == value for ts, value in estimates
    )


def test_single_tile_series_are_shuffled_once(spark):
    hourly_df = spark.range(40_000).selectExpr(
        "id div 400 as grid_id",
        "timestampadd(hour, id % 400, timestamp_ntz '2024-01-01') as ts",
        "if(id % 400 = 7, null, sin(id)) as a",
        "cos(id) as b",
        "sqrt(id) as c",
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, hourly_df.repartition("grid_id").toArrow
    )
    estimates_df = KnnImputer(measures=MEASURES).estimates(hourly_df)
    assert (
        0
        < measure_shuffle_bytes(spark, estimates_df.collect)
        < 1.5 * single_shuffle_bytes
    )
