"""Write a job's tables to its output folder."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourahead.session import run_concurrently
from hourahead.storage import files

SUCCESS_MARKER = "_SUCCESS"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at `path` with `df` and write a `_SUCCESS` marker."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the write to `path` completed, based on its `_SUCCESS` marker."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as model statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


@dataclass(frozen=True)
class OutputFolder:
    """An output folder with one named subfolder per table. Other contents are left untouched.

    With `resume`, tables completed by an earlier run are read instead of rebuilt.
    """

    spark: SparkSession
    path: str
    resume: bool = False

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build and write a table, then read it back from storage."""
        path = f"{self.path}/{name}"
        if self.resume and is_write_complete(self.spark, path):
            return self.spark.read.parquet(path)
        df = build()
        write_table(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""
        writes = [partial(self.table, name, build) for name, build in builders.items()]
        return dict(zip(builders, run_concurrently(self.spark, writes)))
