"""Tests for row filtering, column selection and cleaning."""

from hourahead.operators import selection
from hourahead.operators.cleaning import clean_weather
from tests.support.tables import (
    timestamp_at,
    create_demand_df,
    create_df,
    collect_sorted_tuples,
    collect_column,
)


def test_nan_to_null_handles_special_characters_in_column_names(spark):
    df = create_df(
        spark, "a double, b string, c bigint", [(float("nan"), "NaN", 0), (1.5, "x", 1)]
    )
    cleaned_df = selection.nan_to_null(df.toDF("flow (m.s)", "b", "c"))
    assert cleaned_df.orderBy("c").collect() == [(None, "NaN", 0), (1.5, "x", 1)]


def test_filter_since_includes_cutoff_and_filter_before_excludes_it(spark):
    demand_df = create_demand_df(spark, [0, 1, 2])
    assert collect_column(
        selection.filter_since(demand_df, timestamp_at(1)), "demand_mw"
    ) == [1, 2]
    assert collect_column(
        selection.filter_before(demand_df, timestamp_at(1)), "demand_mw"
    ) == [0]


def test_drops_empty_and_incomplete_rows_based_on_column_subset(spark):
    df = create_df(
        spark, "id int, a double, b double", [(1, 1, 1), (2, 1, None), (3, None, None)]
    )
    assert collect_sorted_tuples(selection.drop_empty_rows(df, ["a", "b"]), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        selection.drop_incomplete_rows(df, ["a", "b"]), "id"
    ) == [(1,)]


def test_clean_weather_allows_missing_redundant_columns_and_keeps_unknown_columns(
    spark,
):
    schema = "grid_id bigint, ts timestamp_ntz, apparent_temperature double, cloud_cover double"
    cleaned_df = clean_weather(create_df(spark, schema, [(1, timestamp_at(0), 1, 2)]))
    assert cleaned_df.columns == ["grid_id", "ts", "cloud_cover"]
