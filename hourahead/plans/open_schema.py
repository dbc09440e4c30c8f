"""Build model inputs from workbooks whose schema is not known in advance.

Each file is parsed once into rows with a map of header to numeric value, so a new column needs no
change to the settings or a stored schema. Headers are arbitrary text and may differ only in case,
whereas Spark column names are case-insensitive. Measures therefore use aliases such as
`reading_3` and `weather_0`, which the `measures` table maps back to their headers.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.columns import DEMAND, SERIES, current_column
from hourahead.plans.forecast import observations
from hourahead.plans.ingest import LoadedFiles, ingest_each
from hourahead.plans.prepare import write_training_sets
from hourahead.settings import Measures, Settings
from hourahead.sources.deliveries import TABLE_ORDER, build_open_schema_delivery_kinds
from hourahead.sources.tables import RawTables
from hourahead.sources.workbooks import NUMBERS
from hourahead.storage.output import create_small_dataframe, write_table

_MEASURE_SCHEMA = "source_name string, header string, alias string, feature string"


class Measure(NamedTuple):
    """A workbook header with its source, column alias and feature name (None if it is leaky)."""

    source_name: str
    header: str
    alias: str
    feature: str | None


@dataclass(frozen=True)
class Discovery:
    """Raw tables with one column per discovered measure, and the matching settings."""

    raw: RawTables
    settings: Settings
    measures: Sequence[Measure]


def discover_measures(
    reading_files: DataFrame,
    weather_files: DataFrame,
    indicator_files: DataFrame,
    grids: DataFrame,
    output: str,
    settings: Settings = Settings(),
    file_order: Sequence[str] = TABLE_ORDER,
) -> Discovery:
    """Ingest delivered files, quarantine invalid ones, and write the discovered `measures`.

    A header is a measure if it has a numeric value in any accepted file and `settings.open_schema`
    does not drop it. The measure is null for files without that header. For duplicate headers, the
    leftmost column is used. The result can be passed to any job that takes raw tables and settings.
    """
    kinds = build_open_schema_delivery_kinds().values()
    deliveries = dict(zip(kinds, (reading_files, weather_files, indicator_files)))
    loaded_readings, loaded_weather, loaded_indicators = ingest_each(deliveries, output)
    schema_config = settings.open_schema
    known = settings.measures

    reading_measures = [Measure(loaded_readings.kind.table, DEMAND, DEMAND, None)]
    for i, header in enumerate(
        _collect_numeric_headers(
            loaded_readings, known.readings, (DEMAND, *schema_config.dropped_readings)
        )
    ):
        feature = (
            None if header in schema_config.leaky else current_column(f"reading_{i}")
        )
        reading_measures.append(
            Measure(loaded_readings.kind.table, header, f"reading_{i}", feature)
        )
    weather_measures = [
        Measure(loaded_weather.kind.table, header, f"weather_{i}", f"weather_{i}")
        for i, header in enumerate(
            _collect_numeric_headers(
                loaded_weather, known.weather, schema_config.dropped_weather
            )
        )
    ]
    discovered = [*reading_measures, *weather_measures]
    write_table(
        create_small_dataframe(grids.sparkSession, discovered, _MEASURE_SCHEMA),
        f"{output}/measures",
    )

    measures = Measures(
        readings=tuple(measure.alias for measure in reading_measures),
        leaky=tuple(
            measure.alias for measure in reading_measures if not measure.feature
        ),
        weather=tuple(measure.alias for measure in weather_measures),
    )
    readings = _expand_measures(loaded_readings.rows(), reading_measures)
    weather = _expand_measures(
        observations(loaded_weather, file_order), weather_measures
    )
    raw = RawTables(readings, weather, loaded_indicators.rows(), grids)
    return Discovery(raw, replace(settings, measures=measures), discovered)


def write_open_training_sets(discovery: Discovery, output: str) -> DataFrame:
    """Run `write_training_sets`, then write `feature_list`: the scaler joined to source headers."""
    training_sets = write_training_sets(discovery.raw, output, discovery.settings)
    spark = training_sets.sparkSession
    header_lookup = create_small_dataframe(
        spark, discovery.measures, _MEASURE_SCHEMA
    ).drop("alias")
    feature_list = spark.read.parquet(f"{output}/scaler").join(
        header_lookup, "feature", "left"
    )
    write_table(feature_list.orderBy("feature_no"), f"{output}/feature_list")
    return training_sets


def unpivot_discovered_features(
    training_sets: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Unpivot the discovered features to long format, naming each by its source header."""
    feature_structs = [
        F.struct(F.lit(source_name), F.lit(header), F.col(feature).alias("value"))
        for source_name, header, _, feature in measures
        if feature
    ]
    feature_array = F.array(*feature_structs).cast(
        "array<struct<source_name string, feature string, value double>>"
    )
    return training_sets.select(
        *SERIES, "ts", "split", "target", F.inline(feature_array)
    ).select(*SERIES, "ts", "source_name", "feature", "split", "target", "value")


def _collect_numeric_headers(
    loaded: LoadedFiles, known: Sequence[str], dropped: Sequence[str]
) -> list[str]:
    """Return headers with numeric values: `known` ones in their given order, then the rest sorted.

    Only distinct headers are collected to the driver. Each one not in `dropped` becomes a column.
    """
    headers_df = loaded.rows().select(F.explode(F.map_keys(NUMBERS))).distinct()
    headers = {header for (header,) in headers_df.collect()} - set(dropped)
    return [*(name for name in known if name in headers), *sorted(headers - set(known))]


def _expand_measures(df: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    measure_columns = {
        alias: F.try_element_at(NUMBERS, F.lit(header))
        for _, header, alias, _ in measures
    }
    return df.withColumns(measure_columns).drop(NUMBERS)
