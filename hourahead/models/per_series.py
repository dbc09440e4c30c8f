"""A separate model for every series, as an alternative to one pooled model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourahead.columns import SERIES, lag_column
from hourahead.kernels.boosting import SeriesBooster
from hourahead.operators.splits import TEST, TRAIN, filter_splits, select_features


def per_series_forecasts(
    labelled_df: DataFrame,
    booster: SeriesBooster = SeriesBooster(),
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """For each series that has both splits, fit a model on its train rows and score its test rows.

    Returns `target`, `lag_mw` (the previous row's demand), `predicted_mw` and `n_train`. The model
    predicts the change from `lag_mw`, which can be learned from just a few days of history.

    Each series is fitted within one task, so many train in parallel; MLlib would need a job per
    tree level for each series. Group size is bounded, as an hourly series takes 3 MB per year.
    """
    lag_col = lag_column(1)
    features_sql = ", ".join(
        f"double(`{name}`)" for name in select_features(labelled_df, keys)
    )
    examples_df = filter_splits(labelled_df, TRAIN, TEST).selectExpr(
        *keys,
        "ts",
        "target",
        f"{lag_col} as lag_mw",
        f"split = '{TRAIN}' as is_train",
        f"target - {lag_col} as label",
        f"array({features_sql}) as features",
    )
    series_window = Window.partitionBy(*keys)
    has_both_splits = F.bool_or("is_train").over(series_window) & ~F.bool_and(
        "is_train"
    ).over(series_window)
    eligible_df = (
        examples_df.withColumn("_both", has_both_splits).filter("_both").drop("_both")
    )

    passthrough_cols = [*keys, "ts", "target", "lag_mw"]
    schema = f"{examples_df.select(passthrough_cols).schema.toDDL()}, prediction double, n_train bigint"
    scored_df = eligible_df.groupBy(*keys).applyInArrow(
        lambda table: booster.forecast(table), schema
    )
    return scored_df.selectExpr(
        *passthrough_cols, "lag_mw + prediction as predicted_mw", "n_train"
    )
