"""Tests for filtering and reshaping yearly indicators."""

import pytest

from hourahead.operators import indicators
from hourahead.operators.joins import join_annual
from hourahead.plans.prepare import write_annual_indicators
from hourahead.queries import indicators as queries
from hourahead.queries import indicators_sql
from hourahead.settings import Indicators, Settings
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    append_parquet_file,
    create_demand_df,
    create_df,
    collect_sorted_tuples,
)

LONG_FORMAT_SCHEMA = "area_id bigint, year int, indicator_name string, value double"


def test_unpivot_accepts_digit_only_year_columns_of_any_type(spark):
    wide_df = spark.sql(
        "select 'a' as name, 1 as `2020`, '..' as `2021`, 3d as y2022, 4 as `2022 x`"
    )
    assert collect_sorted_tuples(
        indicators.unpivot_years(wide_df, ["name"]), "year", "value"
    ) == [
        (2020, 1),
        (2021, None),
        (2022, 3),
    ]
    with pytest.raises(ValueError, match="no year columns"):
        indicators.unpivot_years(wide_df.select("name"), ["name"])


def test_keyword_filter_matches_substrings_case_insensitively(spark):
    names = ["Suburban POPULATION", "Urban-population", "ÉNERGIE", None]
    df = create_df(spark, "indicator_name string", zip(names))
    filtered_df = indicators.filter_keywords(df, ["Urban population", "énergie"])
    assert collect_sorted_tuples(filtered_df) == [
        ("Suburban POPULATION",),
        ("ÉNERGIE",),
    ]


def test_pivot_averages_duplicates_and_drops_nulls(spark):
    rows = [
        (1, "b", 1),
        (1, "b", 3),
        (1, "Z", 2),
        (1, "n", None),
        (2, "b", None),
        (3, "b", 5),
    ]
    values_df = indicators.extract_yearly_values(
        create_df(spark, LONG_FORMAT_SCHEMA, [(7, *row) for row in rows])
    )
    pivoted = indicators.pivot_indicators(values_df)
    assert pivoted.names == ["Z", "b"]
    wide_df = indicators.expand_indicators(pivoted.rows, pivoted.names)
    assert collect_sorted_tuples(wide_df, "year", "econ_0", "econ_1") == [
        (1, 2, 2),
        (3, None, 5),
    ]


def test_stored_dimension_is_wide_and_filled_from_out_of_range_years(spark, tmp_path):
    rows = [(2010, "a", 1), (2020, "b", 2), (2030, "a", 3), (2030, "c", 4)]
    source_df = create_df(spark, LONG_FORMAT_SCHEMA, [(7, *row) for row in rows])
    write_annual_indicators(
        source_df, str(tmp_path), Settings(indicators=Indicators((".",)))
    )
    stored_df = spark.read.parquet(f"{tmp_path}/annual_indicators")
    assert stored_df.columns == ["area_id", "year", "econ_0", "econ_1", "econ_2"]
    assert collect_sorted_tuples(stored_df) == [(7, 2020, 1, 2, 4)]
    aliases_df = spark.read.parquet(f"{tmp_path}/indicator_aliases")
    assert collect_sorted_tuples(aliases_df) == [
        ("econ_0", "a"),
        ("econ_1", "b"),
        ("econ_2", "c"),
    ]


def test_annual_join_adds_empty_array_when_no_indicators_match(spark):
    annual_dim = indicators.annual_indicators(
        create_df(spark, LONG_FORMAT_SCHEMA, [(7, 2023, "Fish ponds", 1)])
    )
    joined_df = join_annual(
        create_demand_df(spark, [5]), create_df(spark, "grids", [(1, 7)]), annual_dim
    )
    assert collect_sorted_tuples(joined_df, "area_id", "econ") == [(7, [])]
    assert indicators.unpivot_dimension(annual_dim).isEmpty()


def test_queries_match_sql_with_thousands_of_indicators(spark, tmp_path):
    id_schema = "area_id bigint, indicator_name string, indicator_code string"
    rows = [
        (i % 2, f"Industry {i}", "", i, None if i % 3 else -i) for i in range(5_000)
    ]
    append_parquet_file(
        tmp_path, "econ_indicators", rows, f"{id_schema}, y2020 double, y2021 double"
    )
    for name in ("alias_indicators", "pivot_indicators", "annual_indicators"):
        expected = run_sql(getattr(indicators_sql, f"{name.upper()}_SQL"), tmp_path)
        assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)
