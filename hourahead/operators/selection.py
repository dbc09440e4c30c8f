"""Helpers for row filtering, column selection and null handling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.functions.clock import timestamp_ntz_literal


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. In Spark, NaN propagates through means and sorts above all numbers."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.replace(float("nan"), None, [f"`{name}`" for name in float_cols])
        if float_cols
        else df
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def filter_since(df: DataFrame, start: datetime, time_col: str = "ts") -> DataFrame:
    """Keep rows with a timestamp at or after `start`."""
    return df.filter(F.col(time_col) >= timestamp_ntz_literal(start))


def filter_before(df: DataFrame, end: datetime, time_col: str = "ts") -> DataFrame:
    """Keep rows with a timestamp before `end`."""
    return df.filter(F.col(time_col) < timestamp_ntz_literal(end))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp."""
    return df.filter("ts is not null")


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which all of the columns are null."""
    return df.dropna(how="all", subset=list(columns))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of the columns is null."""
    return df.dropna(how="any", subset=list(columns))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst may inline a regular column's expression wherever it is referenced, even inside the
    lambda of a higher-order array function. It never inlines the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
