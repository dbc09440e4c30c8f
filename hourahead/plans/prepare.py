"""Write the intermediate tables for modelling: cleaned data, merges, features and scaled sets."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from hourahead.columns import DEMAND, SERIES, current_column
from hourahead.operators import cleaning, splits
from hourahead.operators.features import add_all_features, get_latest_rows
from hourahead.operators.fill import build_fill_report
from hourahead.operators.indicators import (
    AnnualDimension,
    get_indicator_aliases,
    annual_indicators,
    pack_indicators,
    expand_indicators,
)
from hourahead.operators.joins import merge_sources
from hourahead.operators.scaling import Scaler, apply_scaler, fit_scaler
from hourahead.settings import Settings
from hourahead.sources.tables import RawTables
from hourahead.storage.output import OutputFolder
from hourahead.storage.scratch import checkpoint_columns


@dataclass(frozen=True)
class LabelledHours:
    """Cleaned hourly rows with demand, unscaled features, `target` and `split`.

    `is_outlier`, `imputed` and `filled` record the changes made during cleaning and merging.
    """

    rows: DataFrame
    indicator_names: Sequence[str]

    @classmethod
    def build(
        cls,
        raw: RawTables,
        settings: Settings = Settings(),
        *,
        only_newest: bool = False
    ) -> "LabelledHours":
        """Build the query plan from raw tables, imputing only the measures that models need.

        With `only_newest`, return only the latest hour per grid. All hours are still used as
        imputation donors and for gap filling, but only those in the latest hour's lookback window
        are imputed and have features computed.
        """
        annual = annual_indicators(raw.indicators, settings.indicators)
        measures = settings.measures
        n_latest = settings.features.history_rows + 1 if only_newest else None
        cleaned = cleaning.clean_readings(
            raw.readings,
            settings.cleaning,
            measures.kept,
            wanted=measures.modelled,
            newest=n_latest,
        ).withColumnRenamed("filled", "imputed")
        labelled = splits.label_hours(
            build_model_inputs(cleaned, raw, annual, settings, n_latest), settings
        )
        return cls(
            labelled.filter("target_ts is null") if only_newest else labelled,
            annual.names,
        )

    def checkpoint(self) -> "LabelledHours":
        """Checkpoint the rows to avoid recomputing them on each training or scoring pass."""
        return LabelledHours(checkpoint_columns(self.rows), self.indicator_names)

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return splits.filter_splits(self.rows, splits.TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return splits.filter_splits(self.rows, splits.TEST)

    @property
    def usable(self) -> DataFrame:
        """The training and test splits combined."""
        return splits.filter_splits(self.rows, splits.TRAIN, splits.TEST)

    @property
    def features(self) -> list[str]:
        """The feature column names, in model input order."""
        return splits.select_features(self.rows)

    def cleaning_report(self) -> DataFrame:
        """Count masked demand outliers and nulls before and after imputation, per grid."""
        audit_df = self.rows.selectExpr(
            *SERIES, DEMAND, "is_outlier", "imputed as filled"
        )
        return cleaning.cleaning_report(audit_df, [DEMAND])

    def fill_report(self, weather: Sequence[str]) -> DataFrame:
        """Count nulls before and after filling in the demand, `weather` and indicator columns."""
        weather_columns = [name for name in weather if name in self.rows.columns]
        return build_fill_report(
            self.rows,
            [DEMAND, *weather_columns, *get_indicator_aliases(self.indicator_names)],
        )


def build_model_inputs(
    cleaned: DataFrame,
    raw: RawTables,
    annual: AnnualDimension,
    settings: Settings,
    n_latest: int | None = None,
) -> DataFrame:
    """Add all features to cleaned hourly rows, keeping only the `n_latest` per grid if set."""
    renames = {
        name: current_column(name)
        for name in settings.measures.modelled
        if name != DEMAND
    }
    merged = _merge(cleaned.withColumnsRenamed(renames), raw, annual, settings)
    hourly = merged if n_latest is None else get_latest_rows(merged, n_latest)
    return expand_indicators(add_all_features(hourly, settings.features), annual.names)


def write_clean_readings(
    readings: DataFrame, output: str, settings: Settings = Settings()
) -> dict[str, DataFrame]:
    """Write `clean_readings` and a `cleaning_report` of masked and imputed values."""
    folder = OutputFolder(readings.sparkSession, output)
    measures = settings.measures.kept
    build_cleaned = partial(
        cleaning.clean_readings, readings, settings.cleaning, measures
    )
    cleaned = folder.table("clean_readings", build_cleaned)
    report = folder.table(
        "cleaning_report", partial(cleaning.cleaning_report, cleaned, measures)
    )
    return {"clean_readings": cleaned.drop(*cleaning.NOTES), "cleaning_report": report}


def write_clean_weather(
    weather: DataFrame, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write `clean_weather`."""
    build_cleaned = partial(_prepare_weather, weather, settings)
    return OutputFolder(weather.sparkSession, output).table(
        "clean_weather", build_cleaned
    )


def write_annual_indicators(
    indicators: DataFrame, output: str, settings: Settings = Settings()
) -> AnnualDimension:
    """Write the wide `annual_indicators` table and its column lookup, `indicator_aliases`."""
    annual = annual_indicators(indicators, settings.indicators)
    tables = OutputFolder(indicators.sparkSession, output).tables(
        annual_indicators=lambda: expand_indicators(annual.rows, annual.names),
        indicator_aliases=lambda: annual.legend.select("alias", "indicator_name"),
    )
    return replace(annual, rows=pack_indicators(tables["annual_indicators"], "year"))


def write_merged(
    raw: RawTables, output: str, settings: Settings = Settings()
) -> dict[str, DataFrame]:
    """Write `merged` (cleaned readings joined to weather and indicators) and its `fill_report`."""
    folder = OutputFolder(raw.spark, output)
    annual = annual_indicators(raw.indicators, settings.indicators)
    hourly = _merge(_prepare_readings(raw, settings), raw, annual, settings)
    merged = folder.table("merged", partial(expand_indicators, hourly, annual.names))
    value_columns = merged.drop(*SERIES, "ts", "filled").columns
    report = folder.table(
        "fill_report", partial(build_fill_report, merged, value_columns)
    )
    return {"merged": merged.drop("filled"), "fill_report": report}


def write_features(
    raw: RawTables, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write `features`: the merged hourly rows with all measures and feature columns."""
    annual = annual_indicators(raw.indicators, settings.indicators)
    merged = _merge(_prepare_readings(raw, settings), raw, annual, settings).drop(
        "filled"
    )
    build_features = partial(add_all_features, merged, settings.features)
    return OutputFolder(raw.spark, output).table("features", build_features)


def write_labelled_hours(
    raw: RawTables,
    output: str,
    settings: Settings = Settings(),
    *,
    resume: bool = False
) -> LabelledHours:
    """Write `labelled_hours` so that later runs can train or score without cleaning again."""
    labelled = LabelledHours.build(raw, settings)
    stored = OutputFolder(raw.spark, output, resume).table(
        "labelled_hours", lambda: labelled.rows
    )
    return LabelledHours(stored, labelled.indicator_names)


def write_training_sets(
    raw: RawTables, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the scaled `training_sets` (partitioned by split), `scaler` and `split_summary`.

    Raises `SplitError` unless both splits have rows and training ends before testing starts.
    """
    folder = OutputFolder(raw.spark, output)
    labelled = LabelledHours.build(raw, settings).checkpoint()
    splits.require_no_overlap(labelled.rows, settings.test_start)
    reports = folder.tables(
        scaler=partial(fit_scaler, labelled.train, labelled.features),
        split_summary=partial(splits.summarise_splits, labelled.rows, keys=()),
    )
    unscaled = labelled.usable.select(
        *SERIES, "ts", "split", "target", *labelled.features
    )
    build_scaled = partial(apply_scaler, unscaled, Scaler.from_table(reports["scaler"]))
    return folder.table("training_sets", build_scaled, partition_by=["split"]).select(
        unscaled.columns
    )


def _prepare_readings(raw: RawTables, settings: Settings) -> DataFrame:
    cleaned = cleaning.clean_readings(
        raw.readings, settings.cleaning, settings.measures.kept
    )
    return cleaned.drop(*cleaning.NOTES)


def _prepare_weather(weather: DataFrame, settings: Settings) -> DataFrame:
    start = settings.cleaning.weather_start
    redundant_columns = settings.measures.redundant
    return cleaning.clean_weather(weather, start, redundant_columns)


def _merge(
    hourly: DataFrame, raw: RawTables, annual: AnnualDimension, settings: Settings
) -> DataFrame:
    return merge_sources(
        hourly, _prepare_weather(raw.weather, settings), raw.grids, annual
    )
