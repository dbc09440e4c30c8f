"""Streaming ingestion of delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourahead.plans.ingest import ingest
from hourahead.sources.deliveries import DeliveryKind
from hourahead.streaming.sinks import start_batches


def start_ingest(
    deliveries_df: DataFrame,
    kind: DeliveryKind,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream files into the `LoadedFiles` at `output_path`. Its ledger makes replays idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(batch_df, kind, output_path)

    return start_batches(
        deliveries_df, output_path, kind.table, process_batch, interval
    )
