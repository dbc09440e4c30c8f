"""Join weather and annual indicators to hourly data."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import SERIES
from hourahead.functions.nulls import any_null, null_column_names
from hourahead.operators.features import time_ordered_window
from hourahead.operators.fill import fill_gaps
from hourahead.operators.indicators import AnnualDimension
from hourahead.operators.skew import allow_skew_split, find_skewed_days, join_lookup

# Maximum number of time ranges in a scan filter. The ranges are chosen to skip the longest gaps.
_MAX_SCAN_RANGES = 16


def join_covariates(
    hourly: DataFrame, covariates: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Left-join covariates on series and exact timestamp; multiple matches repeat the hourly row.

    Spark cannot split skewed partitions on the right side of a left join. If the covariates may be
    skewed, they are inner-joined to the hourly rows instead and unioned with the unmatched hours.
    """
    join_keys = [*keys, "ts"]
    conflicting_cols = set(hourly.columns) & set(covariates.columns) - set(join_keys)
    if conflicting_cols:
        raise ValueError(f"both sides have the columns {sorted(conflicting_cols)}")
    if find_skewed_days(covariates, keys).isEmpty():
        return hourly.join(covariates, join_keys, "left")
    unmatched_df = hourly.join(
        covariates.select(join_keys).distinct(), join_keys, "anti"
    )
    return unmatched_df.unionByName(
        join_lookup(covariates, hourly, join_keys), allowMissingColumns=True
    )


def prune_covariates(
    covariates: DataFrame, hourly: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Filter covariates to the series and time ranges covered by `hourly`.

    The scan skips long gaps with no hourly data, so one series from years ago does not force it
    to read all the years in between. `hourly` is read twice and should be cached.
    """
    days = sorted(
        day for (day,) in hourly.select(F.col("ts").cast("date")).distinct().collect()
    )
    longest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_SCAN_RANGES - 1
    ]
    gap_bounds = sorted(
        day
        for gap in longest_gaps
        if gap[1] - gap[0] > timedelta(days=1)
        for day in gap
    )
    range_bounds = [*days[:1], *gap_bounds, *days[-1:]]
    predicates = [
        f"ts between timestamp_ntz '{start}' and timestamp_ntz '{end} 23:59:59.999999'"
        for start, end in zip(range_bounds[::2], range_bounds[1::2])
    ]
    periods_df = hourly.groupBy(*keys).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    joined_df = join_lookup(
        covariates.filter(" or ".join(predicates) or "false"), periods_df, keys
    )
    return joined_df.filter("ts between _first and _last").select(covariates.columns)


def get_latest_observations(
    weather: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the highest `obs_id` even if it has nulls."""
    measures = [name for name in weather.columns if name not in (*keys, "ts", "obs_id")]
    latest_aggs = (F.expr(f"max_by(`{name}`, obs_id) as `{name}`") for name in measures)
    grouped = weather.groupBy(*keys, "ts")
    return (
        grouped.agg(*latest_aggs)
        if measures
        else weather.select(*keys, "ts").distinct()
    )


def join_annual(
    hourly: DataFrame,
    grids: DataFrame,
    annual: AnnualDimension,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Add each series' `area_id`, and that area's indicators for the year of `ts` as `econ`.

    Each area's years are collected into a map and joined to the series registry first. Hourly rows
    are then shuffled only by series, never by area, so large areas do not cause skew.
    """
    joined_df = _join_indicators_by_year(
        hourly, grids.select(*keys, "area_id"), annual, keys
    )
    return joined_df.select(
        "*", _indicators_for_year(F.year("ts"), annual.width).alias("econ")
    ).drop("_years")


def merge_sources(
    hourly: DataFrame,
    weather: DataFrame,
    grids: DataFrame,
    annual: AnnualDimension,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Join weather and `econ` to the hourly rows and fill their nulls within each series.

    `filled` lists the columns and aliases that were null before filling. Indicators are constant
    within a year, so they are computed for each series' first row of the year and forward-filled.
    The hourly rows are thus read once, and are shuffled and sorted without their indicators.
    """
    with_weather_df = hourly.join(
        get_latest_observations(weather, keys), [*keys, "ts"], "left"
    )
    value_cols = [name for name in with_weather_df.columns if name not in (*keys, "ts")]
    weather_cols = [name for name in value_cols if name not in hourly.columns]

    window = time_ordered_window(keys)
    year = F.col("_year")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_year = ~year.eqNullSafe(F.lag(year).over(window)) & ~any_null(keys)
    temp_cols = {"_year": F.year("ts"), "_missing": null_column_names(value_cols)}
    filled_df = fill_gaps(with_weather_df.withColumns(temp_cols), weather_cols, keys)
    with_years_df = filled_df.withColumn(
        "_own_years", F.when(is_first_in_year, F.collect_set(year).over(full_window))
    )

    registry_df = grids.groupBy(*keys).agg(
        F.min("area_id").alias("area_id"), F.count("*").alias("_entries")
    )
    year_start_indicators = F.when(
        F.col("_entries") > 1,
        F.raise_error("a series is listed more than once in the grids"),
    ).when(
        F.col("_own_years").isNotNull(),
        _filled_indicators_for_year(year, F.col("_own_years"), annual.width),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined_df = _join_indicators_by_year(with_years_df, registry_df, annual, keys)
    missing_names = (F.nullif(name, F.lit("")) for name in ("_missing", "_annual.gaps"))
    merged_df = joined_df.withColumn(
        "_annual", F.last(year_start_indicators, True).over(running_window)
    ).withColumns(
        {"econ": F.col("_annual.econ"), "filled": F.concat_ws(",", *missing_names)}
    )
    return merged_df.drop(
        registry_df.area_id, *temp_cols, "_own_years", "_years", "_entries", "_annual"
    )


def _join_indicators_by_year(
    hourly: DataFrame,
    registry_df: DataFrame,
    annual: AnnualDimension,
    keys: Sequence[str],
) -> DataFrame:
    """Left-join the series registry and `_years`, a map from year to the area's `econ`."""
    econ_by_year = F.map_from_entries(F.collect_list(F.struct("year", "econ")))
    areas_df = allow_skew_split(
        annual.rows.groupBy("area_id").agg(econ_by_year.alias("_years"))
    )
    return hourly.join(
        registry_df.join(areas_df, "area_id", "left"), list(keys), "left"
    )


def _indicators_for_year(year: Column, width: int) -> Column:
    """Look up a year's indicators in `_years`, defaulting to an array of `width` nulls."""
    nulls = F.array_repeat(F.lit(None).cast("double"), width)
    return F.coalesce(F.try_element_at("_years", year), nulls)


def _filled_indicators_for_year(
    year: Column, series_years: Column, width: int
) -> Column:
    """Return a struct of a year's filled `econ` and `gaps`, the aliases that were null.

    Nulls are filled from the nearest earlier year, falling back to the nearest later year.
    """
    earlier_years = F.sort_array(
        F.filter(series_years, lambda other_year: other_year < year), asc=False
    )
    later_years = F.sort_array(
        F.filter(series_years, lambda other_year: other_year > year)
    )

    def fill_from_year(acc: Column, other_year: Column) -> Column:
        return F.zip_with(
            acc, _indicators_for_year(other_year, width), lambda x, y: F.coalesce(x, y)
        )

    def alias_if_null(value: Column, position: Column) -> Column:
        return F.when(value.isNull(), F.format_string("econ_%d", position))

    raw_values = _indicators_for_year(year, width)
    return F.struct(
        F.aggregate(
            F.concat(earlier_years, later_years), raw_values, fill_from_year
        ).alias("econ"),
        F.concat_ws(",", F.transform(raw_values, alias_if_null)).alias("gaps"),
    )
