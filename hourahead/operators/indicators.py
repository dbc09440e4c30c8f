"""Build an annual dimension table from published economic indicators.

Indicator names are long and may contain any punctuation, so the selected ones are aliased as
`econ_0`, `econ_1` and so on, in code point order of the names. The values for each area and year
are stored in that order in a single array column, `econ`, which keeps query plans small regardless
of the number of indicators. `expand_indicators` expands it into one column per alias.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourahead.operators.fill import fill_array_gaps
from hourahead.operators.ordering import add_global_rank
from hourahead.operators.skew import Lookup
from hourahead.settings import Indicators
from hourahead.storage.output import create_small_dataframe

_YEAR_COLUMN_PATTERN = re.compile(r"y([0-9]{4})|([0-9]+)")
_ALIAS_PATTERN = re.compile(r"econ_[0-9]+")
# Estimated size of an indicator name for join planning, measured in fixed-width values.
_NAME_WIDTH = 64
# Up to this many names are indexed on the driver, which avoids the jobs of a distributed sort.
_SMALL_NAME_COUNT_THRESHOLD = 2_000


@dataclass(frozen=True)
class AnnualDimension:
    """Dimension table of `area_id`, `year` and `econ`, an array of `width` elements.

    `legend` maps each `position` in `econ` to its `indicator_name` and `alias`.
    """

    rows: DataFrame
    legend: DataFrame
    width: int

    @cached_property
    def names(self) -> list[str]:
        """Indicator names by position, collected only by jobs that need a column per indicator."""
        return [
            name
            for _, name in sorted(self.legend["position", "indicator_name"].collect())
        ]


def get_indicator_aliases(names: Sequence[str]) -> list[str]:
    """Return the column aliases for the given indicator names."""
    return [f"econ_{position}" for position in range(len(names))]


def unpivot_years(
    wide_df: DataFrame,
    id_cols: Sequence[str] = ("area_id", "indicator_name", "indicator_code"),
) -> DataFrame:
    """Unpivot year columns, named like `2015` or `y2015`, into rows of `year` and `value`."""
    matches = list(filter(None, map(_YEAR_COLUMN_PATTERN.fullmatch, wide_df.columns)))
    if not matches:
        raise ValueError(f"no year columns among {wide_df.columns}")
    years_sql = ", ".join(str(int(match[1] or match[2])) for match in matches)
    values_sql = ", ".join(f"try_cast(`{match[0]}` as double)" for match in matches)
    exploded_df = wide_df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) as (position, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, f"array({years_sql})[position] as year", "value"
    )


def extract_yearly_values(indicators: DataFrame) -> DataFrame:
    """Return a wide or long indicator table in long format, dropping null names and values."""
    long_df = indicators if "year" in indicators.columns else unpivot_years(indicators)
    return long_df.filter("indicator_name is not null and value is not null")


def filter_keywords(
    indicators: DataFrame, keywords: Sequence[str] = Indicators.keywords
) -> DataFrame:
    """Keep rows whose indicator name contains a case-insensitive match for any keyword regex."""
    return indicators.filter(
        F.col("indicator_name").rlike(f"(?iu){'|'.join(keywords)}")
    )


def filter_year_range(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep rows from `first_year` to `last_year`, inclusive."""
    return df.filter(F.col("year").between(first_year, last_year))


def select_relevant_values(
    indicators: DataFrame, settings: Indicators = Indicators()
) -> DataFrame:
    """Return the yearly values of demand-related indicators, selected by keyword."""
    return extract_yearly_values(filter_keywords(indicators, settings.keywords))


def alias_indicators(values_df: DataFrame) -> DataFrame:
    """Return each indicator's alias, number of areas covered, and first and last year."""
    coverage_df = values_df.groupBy("indicator_name").agg(
        F.count_distinct("area_id").alias("n_areas"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return _add_aliases(coverage_df).select(
        "indicator_name", "alias", *coverage_df.columns[1:]
    )


def pivot_indicators(values_df: DataFrame) -> AnnualDimension:
    """Pivot to one row per area and year that has data, averaging each indicator's values."""
    alias_lookup = _build_alias_lookup(values_df.select("indicator_name").distinct())
    grouped = alias_lookup.join(values_df).groupBy("area_id", "year", "position")
    means_df = grouped.agg(F.avg("value").alias("mean"))
    # Pad each value with nulls up to the next populated position to avoid per-element lookups.
    window = Window.partitionBy("area_id", "year").orderBy("position")
    gap = (
        F.lead("position", 1, alias_lookup.n_rows).over(window) - F.col("position") - 1
    )
    runs_sql = "sort_array(collect_list(struct(position, mean, gap)))"
    padded_sql = f"transform({runs_sql}, run -> array(run.mean) || array_repeat(double(null), run.gap))"
    econ = F.expr(
        f"array_repeat(double(null), min(position)) || flatten({padded_sql}) as econ"
    )
    by_area_year = (
        means_df.repartition("area_id")
        .withColumn("gap", gap)
        .groupBy("area_id", "year")
    )
    return AnnualDimension(
        by_area_year.agg(econ), alias_lookup.rows, alias_lookup.n_rows
    )


def annual_indicators(
    indicators: DataFrame, settings: Indicators = Indicators()
) -> AnnualDimension:
    """Select, pivot and fill the indicators.

    The year filter is applied last, so years outside the range can still be used to fill gaps.
    """
    pivoted = pivot_indicators(select_relevant_values(indicators, settings))
    filled_df = fill_array_gaps(pivoted.rows, "econ", ["area_id"], "year")
    filtered_df = filter_year_range(filled_df, settings.first_year, settings.last_year)
    return replace(pivoted, rows=filtered_df)


def unpivot_dimension(annual: AnnualDimension) -> DataFrame:
    """Unpivot the dimension to one row per non-null value, with `indicator_name` and `alias`."""
    exploded_df = annual.rows.select(
        "area_id", "year", F.posexplode("econ").alias("position", "value")
    )
    alias_lookup = Lookup(annual.legend, ["position"], _NAME_WIDTH, annual.width)
    joined_df = alias_lookup.join(exploded_df.filter("value is not null"))
    return joined_df.select("area_id", "year", "indicator_name", "alias", "value")


def expand_indicators(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the `econ` array with one column per alias, preserving column order."""
    indicator_exprs = [
        f"get(econ, {i}) as {alias}"
        for i, alias in enumerate(get_indicator_aliases(names))
    ]
    econ_index = df.columns.index("econ")
    quoted_cols = [f"`{name}`" for name in df.columns]
    return df.selectExpr(
        *quoted_cols[:econ_index], *indicator_exprs, *quoted_cols[econ_index + 1 :]
    )


def pack_indicators(df: DataFrame, after: str) -> DataFrame:
    """Pack the alias columns into `econ` after the given column, reversing `expand_indicators`."""
    aliases = ", ".join(filter(_ALIAS_PATTERN.fullmatch, df.columns))
    select_exprs = [
        f"`{name}`" for name in df.columns if not _ALIAS_PATTERN.fullmatch(name)
    ]
    select_exprs.insert(
        select_exprs.index(f"`{after}`") + 1,
        f"cast(array({aliases}) as array<double>) as econ",
    )
    return df.selectExpr(select_exprs)


def _build_alias_lookup(names: DataFrame) -> Lookup:
    """Build a lookup of `position` and `alias` for any number of distinct indicator names."""
    local_names = sorted(
        name for (name,) in names.take(_SMALL_NAME_COUNT_THRESHOLD + 1)
    )
    if len(local_names) > _SMALL_NAME_COUNT_THRESHOLD:
        return Lookup(_add_aliases(names), ["indicator_name"], _NAME_WIDTH)
    rows = zip(local_names, range(len(local_names)), get_indicator_aliases(local_names))
    lookup_df = create_small_dataframe(
        names.sparkSession, rows, "indicator_name string, position int, alias string"
    )
    return Lookup(lookup_df, ["indicator_name"], _NAME_WIDTH, len(local_names))


def _add_aliases(names: DataFrame) -> DataFrame:
    alias_cols = {
        "position": F.col("rank").cast("int"),
        "alias": F.format_string("econ_%d", "rank"),
    }
    return add_global_rank(names, "indicator_name").withColumns(alias_cols).drop("rank")
