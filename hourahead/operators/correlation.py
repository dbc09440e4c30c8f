"""Correlation reports that support feature selection. Each report uses a single aggregation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, MAIN_WEATHER, SERIES, WEATHER_MEASURES, lag_column
from hourahead.functions.statistics import pearson
from hourahead.operators.asof import join_asof_nearest
from hourahead.operators.features import add_lag_features
from hourahead.settings import Features


def covariate_correlation(
    readings: DataFrame,
    weather: DataFrame,
    covariates: Sequence[str] = MAIN_WEATHER,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Correlate each series' raw demand with the nearest observation of each covariate."""
    joined_df = join_asof_nearest(
        readings.select(*keys, "ts", value), weather, covariates, keys=keys
    )
    return _correlate(
        joined_df, [(name, value) for name in covariates], keys, covariate=covariates
    )


def demand_by_temperature(
    readings: DataFrame,
    weather: DataFrame,
    temperature_col: str = "temperature_2m",
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Aggregate raw demand by one-degree bin of the nearest observation, for a compact scatter plot."""
    demand_df = readings.select(*keys, "ts", value).dropna()
    joined_df = join_asof_nearest(demand_df, weather, [temperature_col], keys=keys)
    temperature_bin = F.floor(temperature_col).cast("int").alias("degree")
    return (
        joined_df.dropna(subset=[temperature_col])
        .groupBy(*keys, temperature_bin)
        .agg(
            F.count("*").alias("n_values"),
            F.avg(value).alias("mean_mw"),
            F.min(value).alias("min_mw"),
            F.max(value).alias("max_mw"),
        )
    )


def pairwise_correlation(
    df: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Correlate every pair of measures over all rows, to identify redundant ones."""
    pairs = list(combinations(sorted(measures), 2))
    left_names, right_names = zip(*pairs)
    # Append an all-null row so that every pair appears even when the input is empty.
    null_row_df = df.sparkSession.range(1, numPartitions=1)
    padded_df = df.select(*measures).unionByName(null_row_df, allowMissingColumns=True)
    return _correlate(padded_df, pairs, (), measure_a=left_names, measure_b=right_names)


def autocorrelation(
    hourly_df: DataFrame,
    lags: Sequence[int] = Features.lags,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Compute the autocorrelation of each series' demand at the given lags, measured in rows."""
    pairs = [(lag_column(n), value) for n in lags]
    return _correlate(
        add_lag_features(hourly_df, lags, value, keys), pairs, keys, lag_rows=lags
    )


def _correlate(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    keys: Sequence[str],
    **labels: Sequence,
) -> DataFrame:
    """Compute `n_pairs` and `pearson_r` per group and column pair, with the pair's `labels` values.

    The pairs are exploded into rows just before the map-side aggregation. That is many times faster
    than one aggregate per pair, whose generated code grows too large for the JVM to compile.
    """
    xs_sql = ", ".join(f"nvl2(`{y}`, `{x}`, null)" for x, y in pairs)
    ys_sql = ", ".join(f"nvl2(`{x}`, `{y}`, null)" for x, y in pairs)
    arrays_df = df.selectExpr(*keys, f"array({xs_sql}) as xs", f"array({ys_sql}) as ys")
    exploded_df = arrays_df.selectExpr(*keys, "ys", "posexplode(xs) as (pair, x)")
    pair_index = F.col("pair")
    x = F.col("x")
    y = F.expr("ys[pair]")
    correlations_df = exploded_df.groupBy(*keys, pair_index).agg(
        *(
            F.lit(list(values))[pair_index].alias(name)
            for name, values in labels.items()
        ),
        F.count(x).alias("n_pairs"),
        pearson(x, y).alias("pearson_r"),
    )
    return correlations_df.drop("pair")
