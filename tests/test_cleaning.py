"""Tests for resampling, outlier masking, gap filling and the cleaning output tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hourahead.operators import cleaning, fill, resample
from hourahead.operators.cleaning import clean_demand, clean_readings
from hourahead.operators.outliers import compute_iqr_fences, mask_outliers
from hourahead.operators.resample import resample_daily, resample_hourly
from hourahead.operators.selection import filter_before
from hourahead.plans.archive import archive_readings
from hourahead.plans.prepare import write_clean_readings
from hourahead.settings import Cleaning, Settings
from hourahead.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.plans import measure_shuffle_bytes
from tests.support.tables import (
    timestamp_at,
    create_demand_df,
    create_df,
    collect_sorted_tuples,
    collect_column,
)


def test_resample_hourly_averages_readings_and_omits_empty_hours(spark):
    rows = [
        (timestamp_at(0), 10),
        (timestamp_at(0), 20),
        (timestamp_at(0.5), 60),
        (timestamp_at(0.9), None),
        (timestamp_at(1), None),
        (timestamp_at(3), 5),
    ]
    series_df = create_df(spark, "ts timestamp_ntz, load double", [*rows, (None, 7)])
    hourly_df = resample_hourly(series_df, ["load"], keys=())
    assert collect_sorted_tuples(hourly_df) == [
        (timestamp_at(0), 4, 30),
        (timestamp_at(3), 1, 5),
    ]


def test_resample_daily_keeps_empty_days(spark):
    rows = [
        (1, timestamp_at(hour), value) for hour, value in ((0, 2), (23, 4), (72, None))
    ]
    daily_df = resample_daily(
        create_df(spark, "grid_id bigint, ts timestamp_ntz, demand_mw double", rows)
    )
    assert [row[2:] for row in collect_sorted_tuples(daily_df)] == [
        (3, 2),
        (None, 0),
        (None, 0),
        (None, 0),
    ]


@pytest.mark.parametrize(
    ("cap", "upper", "kept"),
    [(1000, 22, [10, 12, 14, 16]), (16, 16, [10, 12, 14, 16]), (15, 15, [10, 12, 14])],
)
def test_masks_only_values_strictly_outside_iqr_fences_or_above_cap(
    spark, cap, upper, kept
):
    demand_df = create_demand_df(spark, [10, 12, 14, 16, 100])
    config = Cleaning(cap_mw=cap)
    fences_df = compute_iqr_fences(demand_df, config)
    assert collect_sorted_tuples(fences_df, "lower_mw", "upper_mw", "n_outliers") == [
        (6, upper, 5 - len(kept))
    ]
    assert (
        collect_column(mask_outliers(demand_df, config), "demand_mw")
        == (kept + [None] * 5)[:5]
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (fill.forward_fill, [None, 3, 3, 7, 7]),
        (fill.backward_fill, [3, 3, 7, 7, None]),
        (fill.fill_gaps, [3, 3, 3, 7, 7]),
    ],
)
def test_fill_does_not_cross_series_boundaries(spark, operator, expected):
    demand_df = create_demand_df(spark, [None, 3, None, 7, None]).union(
        create_demand_df(spark, [None], 2)
    )
    filled_df = operator(demand_df, ["demand_mw"])
    assert collect_column(filled_df, "demand_mw", ["grid_id", "ts"]) == [
        *expected,
        None,
    ]


def test_clean_demand_supports_mixed_type_composite_keys(spark, awkward_tables):
    readings_df = read_table(spark, awkward_tables, "grid_readings")
    keys = ["region", "feeder"]
    key_exprs = {
        "region": F.expr("string(grid_id % 2)"),
        "feeder": F.expr("grid_id div 2"),
    }
    actual_df = clean_demand(
        readings_df.withColumns(key_exprs).drop("grid_id"), keys=keys
    )
    assert_same_rows(
        actual_df,
        clean_readings(readings_df).withColumns(key_exprs).select(actual_df.columns),
    )


def test_clean_demand_supports_single_series_without_keys(spark, awkward_tables):
    readings_df = read_table(spark, awkward_tables, "grid_readings").filter(
        "grid_id = 1"
    )
    actual_df = clean_demand(readings_df.drop("grid_id"), keys=())
    assert_same_rows(actual_df, clean_demand(readings_df).drop("grid_id"))


def test_cleaning_with_cutoff_does_not_leak_future_data(spark, awkward_tables):
    readings_df = read_table(spark, awkward_tables, "grid_readings")
    cutoff = Settings.test_start
    config = Cleaning(learn_before=cutoff)
    assert_same_rows(
        filter_before(clean_readings(readings_df, config), cutoff),
        clean_readings(filter_before(readings_df, cutoff), config),
    )


def test_write_clean_readings_flags_outliers_and_reports_changes(spark, tmp_path):
    rows = [
        {"grid_id": 1, "ts": timestamp_at(hour), "demand_mw": demand, "gas": gas}
        for hour, (demand, gas) in enumerate(
            [(10, 1), (12, 2), (14, None), (16, 4), (100, 4)]
        )
    ]
    write_clean_readings(create_df(spark, "grid_readings", rows), str(tmp_path))
    outlier = (
        spark.read.parquet(f"{tmp_path}/clean_readings").filter("is_outlier").first()
    )
    assert (outlier.ts, outlier.demand_mw) == (timestamp_at(4), 16)
    report_df = spark.read.parquet(f"{tmp_path}/cleaning_report")
    report = {row.column_name: row[2:] for row in report_df.collect()}
    assert (report["demand_mw"], report["gas"], report["coal"]) == (
        (1, 0, 1),
        (1, 0, 0),
        (5, 5, 0),
    )


def test_archive_is_complete_sorted_and_overwritten_on_rerun(
    spark, awkward_tables, tmp_path
):
    readings_df = read_table(spark, awkward_tables, "grid_readings")
    archive_readings(readings_df, str(tmp_path))
    readings_df = readings_df.filter("year(ts) is distinct from 2014")
    dated_df = archive_readings(readings_df, str(tmp_path))

    undated_df = spark.read.parquet(f"{tmp_path}/undated")
    assert_same_rows(dated_df.drop("year").union(undated_df), readings_df)
    files = list(Path(tmp_path, "dated").glob("year=*/*.parquet"))
    assert {file.parent.name[5:] for file in files} == {"2015", "2023", "2024", "2026"}
    for file in files:
        sort_keys = [
            (row["grid_id"], row["ts"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_cleaning_sparse_readings_with_hot_key_shuffles_once(spark, monkeypatch):
    readings_df = spark.range(22_000).selectExpr(
        "least(id div 400, 50) as grid_id",
        "timestampadd(minute, if(id < 20000, id % 400 * 50, id), timestamp_ntz '2024-01-01') as ts",
        "case when id % 97 = 0 then 900 when id % 31 > 0 then 100 + sin(id) end as demand_mw",
        "if(id % 43 = 0, null, cos(id)) as a",
        "sqrt(id) as b",
    )
    monkeypatch.setattr(resample, "_READINGS_PER_TASK", 4_000)

    def run_cleaning():
        return clean_readings(readings_df, measures=["demand_mw", "a", "b"]).toArrow()

    single_shuffle_bytes = measure_shuffle_bytes(
        spark, readings_df.repartition("grid_id").toArrow
    )
    assert 0 < measure_shuffle_bytes(spark, run_cleaning) < 1.2 * single_shuffle_bytes
    assert len(resample.SeriesSizes.of(readings_df).hot) == 1

    single_pass_result = run_cleaning()
    monkeypatch.setattr(cleaning, "_can_search_whole", lambda *_: False)
    assert_same_rows(single_pass_result, run_cleaning())
