"""Evaluation of forecasts against metered actuals.

The input, `scores`, has one row per forecast hour with `actual_mw` and one column per model.
`forecast_cols` maps each model's name to its column. With `keys=()`, all series are pooled.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import FORECASTS, SERIES, lag_column, rolling_mean_column
from hourahead.functions import errors
from hourahead.operators.blending import blend_predictions
from hourahead.operators.features import add_lag_features, add_rolling_means
from hourahead.operators.histogram import compute_histogram
from hourahead.operators.profiling import group_by_calendar_buckets
from hourahead.operators.quantiles import SKETCH_ACCURACY
from hourahead.operators.selection import drop_incomplete_rows
from hourahead.operators.skew import join_lookup
from hourahead.operators.splits import TEST, label_hours, filter_splits
from hourahead.settings import Settings

ACTUAL = "actual_mw"

# Takes the actual column and one model's forecast column; returns aggregates keyed by metric name.
MetricsFn = Callable[[Column, Column], dict[str, Column]]


def comparable_scores(
    forecast_log: DataFrame, weights: Sequence[float] = Settings.blend_weights
) -> DataFrame:
    """Add the blended forecast, and drop rows that are missing the actual or any forecast."""
    return drop_incomplete_rows(
        blend_predictions(forecast_log, weights), [ACTUAL, *FORECASTS.values()]
    )


def model_leaderboard(
    scores: DataFrame,
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return each model's MAPE, MAE and RMSE, ranked by MAPE and then by name."""
    return leaderboard_from_rankings(rank_models(scores, forecast_cols, keys), keys)


def best_model(
    scores: DataFrame,
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Return the top-ranked model with its metrics and evaluation period."""
    return get_best_model(rank_models(scores, forecast_cols, keys), keys)


def leaderboard_from_rankings(rankings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the `model_leaderboard` result from the output of `rank_models`."""
    return rankings_df.select("*", F.posexplode("ranking")).selectExpr(
        *keys,
        "col.model",
        "n_rows",
        "col.mape",
        "col.mae",
        "col.rmse",
        "pos + 1 as rank_no",
    )


def get_best_model(rankings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the `best_model` result from the output of `rank_models`."""
    return rankings_df.selectExpr("*", "ranking[0] as best").selectExpr(
        *keys,
        "best.model as best_model",
        "n_rows",
        "first_ts",
        "last_ts",
        "best.mape",
        "best.mae",
        "best.rmse",
    )


def select_best_model_forecasts(
    scores: DataFrame,
    best_models_df: DataFrame,
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Replace the forecast columns with the `model` chosen by `best_model` and its `predicted_mw`."""
    joined_df = join_lookup(
        scores, best_models_df.selectExpr(*keys, "best_model as model"), keys
    )
    model_cases = (
        F.when(F.col("model") == name, F.col(column))
        for name, column in forecast_cols.items()
    )
    return joined_df.withColumn("predicted_mw", F.coalesce(*model_cases)).drop(
        *forecast_cols.values()
    )


def filter_forecast_window(
    scores: DataFrame, days: int = 14, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Keep the rows from each series' first hour to exactly `days` days later, inclusive."""
    cutoffs_df = scores.groupBy(*keys).agg(
        (F.min("ts") + timedelta(days=days)).alias("_end")
    )
    return join_lookup(scores, cutoffs_df, keys).filter("ts <= _end").drop("_end")


def add_residuals(scores: DataFrame, forecast_col: str) -> DataFrame:
    """Add `residual_mw`, positive where the forecast was too low, and the signed `pct_error`."""
    actual = F.col(ACTUAL)
    predicted = F.col(forecast_col)
    return scores.withColumns(
        {
            "residual_mw": actual - predicted,
            "pct_error": errors.percent_error(actual, predicted),
        }
    )


def compute_error_histograms(
    scores: DataFrame, forecast_col: str, bins: int = 80, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram of forecast errors for each `kind`: 'residual' (in MW) and 'percent'."""
    errors_df = add_residuals(scores, forecast_col).selectExpr(
        *keys, "residual_mw as residual", "pct_error as `percent`"
    )
    unpivoted_df = errors_df.unpivot(list(keys), None, "kind", "error")
    return compute_histogram(unpivoted_df, bins, "error", [*keys, "kind"])


def get_worst_forecast_hours(
    scores: DataFrame, forecast_col: str, top_n: int = 10, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Return each series' `top_n` largest absolute errors. Tasks apply the limit before the shuffle."""
    sort_cols = F.abs("residual_mw").desc(), "ts", ACTUAL, forecast_col
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    ranked_df = add_residuals(scores, forecast_col).withColumn("rank_no", rank)
    worst_df = ranked_df.filter(F.col("rank_no") <= top_n)
    return worst_df.select(*keys, "rank_no", "ts", ACTUAL, forecast_col, "residual_mw")


def compute_error_by_calendar(
    scores: DataFrame,
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each model's bias and error by hour of day, by weekday and by month."""

    def build_metrics(actual: Column, forecast: Column) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "bias_mw": F.avg(actual - forecast),
            "mae": errors.mae(actual, forecast),
            "nonzero_mape": F.avg(F.abs(errors.percent_error(actual, forecast))),
        }

    aggregated_df = group_by_calendar_buckets(scores, keys).agg(
        _model_metrics_array(forecast_cols, build_metrics)
    )
    return aggregated_df.select("*", F.inline("models")).select(
        *keys, "model", "dimension", "bucket", "figures.*"
    )


def approx_error_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles of each model's absolute error, with a rank error of at most 0.01%."""

    def build_metrics(actual: Column, forecast: Column) -> dict[str, Column]:
        probabilities = [p / 100 for p in percentiles]
        quantiles = F.percentile_approx(
            F.abs(actual - forecast), probabilities, SKETCH_ACCURACY
        )
        estimates = {f"p{p}_mw": quantiles[i] for i, p in enumerate(percentiles)}
        return {"n_rows": F.count("*"), **estimates}

    return _aggregate_by_model(scores, forecast_cols, build_metrics, keys)


def compute_error_totals(
    scores: DataFrame,
    forecast_cols: Mapping[str, str] = FORECASTS,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Compute each model's error sums, which `totals.add_totals` can update incrementally."""

    def build_metrics(actual: Column, forecast: Column) -> dict[str, Column]:
        abs_error = F.abs(actual - forecast)
        return {
            "n_rows": F.count("*"),
            "sum_relative": F.sum(errors.relative_error(actual, forecast)),
            "sum_absolute": F.sum(abs_error),
            "sum_squared": F.sum(abs_error * abs_error),
        }

    return _aggregate_by_model(scores, forecast_cols, build_metrics, keys)


def compute_accuracy_from_totals(
    totals_df: DataFrame, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute MAPE, MAE and RMSE from the output of `compute_error_totals`."""
    return totals_df.selectExpr(
        *keys,
        "model",
        "n_rows",
        "sum_relative / n_rows * 100 as mape",
        "sum_absolute / n_rows as mae",
        "sqrt(sum_squared / n_rows) as rmse",
    )


def compute_baseline_accuracy(
    hourly_df: DataFrame, settings: Settings = Settings(), keys: Sequence[str] = SERIES
) -> DataFrame:
    """Compute the test-period accuracy of the naive baselines that a trained model must outperform."""
    naive_lags = (1, 24, 168)
    baselines = {f"lag_{n}": lag_column(n) for n in naive_lags}
    baselines["mean_24"] = rolling_mean_column(24)
    lagged_df = add_lag_features(
        hourly_df, sorted({*naive_lags, *settings.features.lags}), keys=keys
    )
    labelled_df = label_hours(
        add_rolling_means(lagged_df, [24], keys=keys), settings, keys=keys
    )
    scores = filter_splits(labelled_df, TEST).withColumnRenamed("target", ACTUAL)
    leaderboard_df = model_leaderboard(scores, baselines, keys)
    return leaderboard_df.drop("rank_no").withColumnRenamed("model", "baseline")


def _model_metrics_array(
    forecast_cols: Mapping[str, str], metrics_fn: MetricsFn
) -> Column:
    """Build `models`, an array of (`model`, `figures`) structs, to aggregate all models in one pass."""
    model_structs = []
    for model, column in forecast_cols.items():
        metrics = metrics_fn(F.col(ACTUAL), F.col(column))
        metrics_struct = F.struct(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        model_structs.append(
            F.struct(F.lit(model).alias("model"), metrics_struct.alias("figures"))
        )
    return F.array(*model_structs).alias("models")


def _aggregate_by_model(
    scores: DataFrame,
    forecast_cols: Mapping[str, str],
    metrics_fn: MetricsFn,
    keys: Sequence[str],
) -> DataFrame:
    aggregated_df = scores.groupBy(*keys).agg(
        _model_metrics_array(forecast_cols, metrics_fn)
    )
    metrics_df = aggregated_df.select(*keys, F.inline("models")).select(
        *keys, "model", "figures.*"
    )
    return metrics_df.filter("n_rows > 0")


def rank_models(
    scores: DataFrame, forecast_cols: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's row count, time range and `ranking` (model metrics by ascending MAPE)."""
    actual = F.col(ACTUAL)
    model_structs = [
        F.struct(
            errors.mape(actual, F.col(column)).alias("mape"),
            F.lit(model).alias("model"),
            errors.mae(actual, F.col(column)).alias("mae"),
            errors.rmse(actual, F.col(column)).alias("rmse"),
        )
        for model, column in forecast_cols.items()
    ]
    rankings_df = scores.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sort_array(F.array(*model_structs)).alias("ranking"),
    )
    return rankings_df.filter("n_rows > 0")
