"""End-to-end forecast tests: outputs, resuming a run and inference with saved models."""

import json
import shutil
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hourahead.plans.prepare import LabelledHours
from hourahead.sources.tables import RawTables
from tests.support.compare import assert_same_rows


@pytest.fixture
def raw(spark, seasonal_tables):
    return RawTables.read(spark, seasonal_tables)


def get_modification_times(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_latest_hour_features_match_full_build(spark, awkward_tables):
    raw_tables = RawTables.read(spark, awkward_tables)
    expected_df = LabelledHours.build(raw_tables).rows.filter("target_ts is null")
    assert_same_rows(
        LabelledHours.build(raw_tables, only_newest=True).rows, expected_df
    )
