"""Helpers for building small DataFrames and Parquet tables from Python values."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourahead.sources.tables import get_table_schemas

SCHEMAS = get_table_schemas()
START = datetime(2023, 12, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "long": pa.int64(),
    "array<int>": pa.list_(pa.int32()),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(hours: float) -> datetime:
    """Return `START` offset by the given number of hours."""
    return START + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build a table from tuples or dicts (omitted keys are null). `schema` is DDL or a table name."""
    fields = [field_ddl.split() for field_ddl in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from a schema and rows as accepted by `create_arrow_table`."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def create_demand_df(
    spark: SparkSession, values: Iterable[float | None], grid_id: int = 1
) -> DataFrame:
    """Create an hourly demand series for one grid, beginning at `START`."""
    rows = [(grid_id, timestamp_at(hour), value) for hour, value in enumerate(values)]
    return create_df(spark, "grid_id bigint, ts timestamp_ntz, demand_mw double", rows)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[dict], schema: str | None = None
) -> None:
    """Append one Parquet file to a table, simulating an upstream feed."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(schema or table_name, rows),
        table_dir / f"part-{part_number}.parquet",
    )


def collect_column(
    df: DataFrame, column: str, order_by: str | Sequence[str] = "ts"
) -> list:
    """Collect one column as a list, sorted by `order_by`."""
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    column_names = list(columns) or df.columns
    return [
        tuple(row) for row in df.select(column_names).orderBy(column_names).collect()
    ]


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet part files under a directory."""
    return set(Path(directory).rglob("part-*.parquet"))
