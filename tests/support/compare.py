"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL with the tables in `data_dir` and `extra_tables` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any row order, with a float tolerance of 1e-9."""
    actual, expected = (_sort_rows(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
            assert actual_col.is_null().equals(expected_col.is_null()), name
        else:
            assert actual_col.equals(expected_col), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_cols = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    exact_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = {
        str(index): column for index, column in enumerate(exact_cols + rounded_cols)
    }
    return table.take(
        pc.sort_indices(pa.table(sort_keys), [(key, "ascending") for key in sort_keys])
    )
