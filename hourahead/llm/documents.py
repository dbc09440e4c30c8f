"""Shared helpers for document operators: reading text columns and applying per-row decisions."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.kernels.arrays import slice_by_size, value_lengths
from hourahead.operators.skew import Lookup

# Approximate bytes of text or token ids per kernel call, which bounds the kernel's memory use.
KERNEL_INPUT_SIZE = 4 << 20

Kernel = Callable[[pa.Array], pa.Array]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def apply_kernel(
    start: Callable[[], Kernel], values: Column, result_type: str
) -> Column:
    """Apply a kernel as an Arrow UDF. Each task calls `start` once and reuses the returned kernel.

    When a kernel's only input is another kernel's output, Spark runs both in the same Python
    worker, so the intermediate result never passes through the JVM.
    """
    target_bytes = KERNEL_INPUT_SIZE

    @F.arrow_udf(result_type)
    def kernel_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = start()
        for batch in batches:
            item_bytes = (
                batch.type.value_type.byte_width if pa.types.is_list(batch.type) else 1
            )
            for row_slice in slice_by_size(
                value_lengths(batch), target_bytes // item_bytes
            ):
                yield kernel(batch[row_slice])
        # The worker outlives the task, so release the memory before it goes idle.
        kernel = batch = None
        pa.default_memory_pool().release_unused()

    return kernel_results(values)


def wrap_rows(docs: DataFrame, **helper_cols: Column) -> DataFrame:
    """Pack each row into a `row` struct and add helper columns, avoiding name collisions."""
    aliased = (column.alias(name) for name, column in helper_cols.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def unwrap_rows(wrapped: DataFrame, **outputs: Column) -> DataFrame:
    """Unpack the `row` struct and append `outputs`, replacing any columns with the same names."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in outputs.items()),
    )


def document_key() -> Column:
    """Build a composite key of `doc_id` and text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Wrap the documents and left join `decisions` on the `document` key.

    Texts are only shuffled if `decisions` is too large to broadcast. In that case, only heavily
    duplicated rows create a hot key, which adaptive query execution splits.
    """
    lookup = Lookup(decisions, ["document"], width=2 * len(decisions.columns))
    right_side = (
        F.broadcast(lookup.rows) if lookup.is_small else lookup.rows.hint("rebalance")
    )
    return wrap_rows(docs, document=document_key()).join(right_side, "document", "left")


def deduplicate_by_group(wrapped: DataFrame, group: str, priority: Column) -> DataFrame:
    """Keep the highest-priority document per group, plus all documents whose `group` is null.

    Null priorities rank lowest, and ties are broken by a hash of the whole row. Ungrouped documents
    are not shuffled, and partial aggregation means each task shuffles only one document per group.
    """
    rank = F.struct(priority, F.xxhash64(F.to_json("row")))
    grouped = wrapped.filter(F.isnotnull(group)).groupBy(group)
    deduped = grouped.agg(F.max_by("row", rank).alias("row")).select("row")
    return unwrap_rows(wrapped.filter(F.isnull(group)).select("row").union(deduped))
