"""Incremental, exactly-once ingestion of delivered files into typed tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.functions.clock import timestamp_ntz_literal
from hourahead.operators.skew import allow_skew_split
from hourahead.session import run_concurrently
from hourahead.sources.deliveries import DeliveryKind
from hourahead.storage import files
from hourahead.storage.output import is_write_complete, write_table
from hourahead.storage.scratch import cached

_ID_BUCKETS = 8_192


@dataclass(frozen=True)
class LoadedFiles:
    """The ingested tables for one delivery kind, stored under `path`.

    Each load adds a `load=<number>` partition to three tables: `rows`, `quarantine` and finally
    `ledger`, which tracks all processed files. A load is committed only once its ledger write
    completes. If a load is interrupted, the next one reuses its number and overwrites its output.
    """

    spark: SparkSession
    kind: DeliveryKind
    path: str

    def load(self, deliveries: DataFrame) -> None:
        """Decode the files that are not yet in the ledger and write them as a new load."""
        load_id = self.count_loads()
        if load_id:
            deliveries = self._unseen(deliveries)
            if deliveries is None:
                return
        with cached(self.kind.decode(deliveries)) as decoded:
            for table, df in (
                ("rows", self.kind.accepted_rows(decoded)),
                ("quarantine", self.kind.rejected_files(decoded).hint("rebalance")),
                ("ledger", self.kind.verdicts(decoded)),
            ):
                write_table(df, f"{self.path}/{table}/load={load_id}")

    def count_loads(self) -> int:
        """Return the number of committed loads. Loads are numbered from 0."""
        last_id = files.count_matches(self.spark, f"{self.path}/ledger/load=*") - 1
        if last_id < 0 or is_write_complete(
            self.spark, f"{self.path}/ledger/load={last_id}"
        ):
            return last_id + 1
        return last_id

    def rows(self, load: int | None = None) -> DataFrame:
        """Return the typed rows from accepted files, for one load or all committed loads."""
        return self._read("rows", load)

    def quarantine(self, load: int | None = None) -> DataFrame:
        """Return the rejected files with their payloads and rejection reasons."""
        return self._read("quarantine", load)

    def ledger(self, load: int | None = None) -> DataFrame:
        """Return every processed file with its status."""
        return self._read("ledger", load)

    def _unseen(self, deliveries: DataFrame) -> DataFrame | None:
        """Return the files that are not in the ledger, or None if there are none.

        New files are first identified without reading payloads. Their earliest arrival time and
        ID buckets then form a predicate that Spark pushes down before opening files, so few
        previously loaded payloads are read again.
        """
        ledger = self.ledger()
        bucket_expr = f"pmod(file_id, {_ID_BUCKETS})"
        received_at = F.col("received_at")
        new_files = deliveries.join(ledger, "file_id", "anti")
        earliest, buckets = new_files.agg(
            F.min(received_at), F.collect_set(F.expr(bucket_expr))
        ).first()
        if not buckets:
            return None
        is_recent = received_at.isNull() | (
            received_at >= timestamp_ntz_literal(earliest or datetime.max)
        )
        candidates = deliveries.filter(is_recent).filter(
            f"{bucket_expr} in ({', '.join(map(str, buckets))})"
        )
        return candidates.join(ledger, "file_id", "anti")

    def _read(self, table: str, load: int | None) -> DataFrame:
        if load is not None:
            return self.spark.read.parquet(f"{self.path}/{table}/load={load}")
        all_loads = self.spark.read.parquet(f"{self.path}/{table}")
        return all_loads.filter(F.col("load") < self.count_loads()).drop("load")


def ingest(deliveries: DataFrame, kind: DeliveryKind, output: str) -> LoadedFiles:
    """Incrementally load new deliveries into `output`, quarantining invalid files."""
    loaded_files = LoadedFiles(deliveries.sparkSession, kind, output)
    loaded_files.load(deliveries)
    return loaded_files


def ingest_each(
    deliveries: Mapping[DeliveryKind, DataFrame], output: str
) -> list[LoadedFiles]:
    """Run `ingest` concurrently for each delivery kind, writing to `<output>/<kind.table>`."""
    spark = next(iter(deliveries.values())).sparkSession
    load_jobs = (
        partial(ingest, files_df, kind, f"{output}/{kind.table}")
        for kind, files_df in deliveries.items()
    )
    return run_concurrently(spark, load_jobs)


def audit_deliveries(deliveries: Mapping[DeliveryKind, DataFrame]) -> DataFrame:
    """Report each file's status, row count and the first file it duplicates, without ingesting it.

    `same_as` is the lowest `file_id` of the same kind with the same SHA-256 digest, or null if that
    is the file itself. Duplicate detection shuffles only digests, after map-side aggregation.
    """
    status_dfs, digest_dfs = [], []
    for kind, files_df in deliveries.items():
        with_digest = files_df.withColumns(
            {"source_name": F.lit(kind.table), "digest": F.sha2("payload", 256)}
        )
        digest_dfs.append(with_digest.select("source_name", "digest", "file_id"))
        status_dfs.append(
            kind.decode(with_digest).select(*digest_dfs[-1].columns, "status", "n_rows")
        )
    content_keys = ["source_name", "digest"]
    by_content = reduce(DataFrame.union, digest_dfs).groupBy(content_keys)
    duplicates = by_content.agg(
        F.min("file_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    statuses = reduce(DataFrame.union, status_dfs).distinct()
    return statuses.join(allow_skew_split(duplicates), content_keys, "left").selectExpr(
        "source_name",
        "file_id",
        "status",
        "n_rows",
        "nullif(first, file_id) as same_as",
    )
