"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are sorted by descending size, and each is assigned to the
currently least-loaded shard. The maximum shard size is at most 4/3 of the optimum.

The heap needs only a histogram of group sizes, not the groups themselves. For a total size T there
are fewer than sqrt(2T) distinct sizes: under 15 million for 100 TB, and far fewer in practice.
"""

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.documents import unwrap_rows, text_or_empty, wrap_rows
from hourahead.llm.groups import SaltedGroups
from hourahead.operators.ordering import add_global_rank
from hourahead.operators.skew import Lookup
from hourahead.storage.output import create_small_dataframe

# The schedule is split into runs of at most this many groups so tasks can expand it in parallel.
MAX_RUN = 100_000


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column | None = None
) -> DataFrame:
    """Return every row with `text` dropped and `size`, `shard` and `slot` added.

    `size` is the text's UTF-8 byte length plus one for a separator. Rows with the same `group` key,
    including null, share a shard; the default key is the text. Ties go to the lowest shard id, and
    shards stay empty if there are too few groups. `slot` is the zero-based position within a shard,
    in a deterministic pseudorandom order. The text is never shuffled or persisted.
    """
    rows = _with_size_and_group(docs, group)
    groups = SaltedGroups(
        rows.withColumn("row", F.col("row").dropFields("text")), "group"
    )
    assigned = groups.attach(
        _with_shards(groups.summarise(F.sum("size").alias("load")), n_shards)
    )
    ranked = add_global_rank(assigned, *_slot_order(), "place")
    shard_offsets = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return unwrap_rows(
        ranked.join(F.broadcast(shard_offsets), "shard"),
        size=F.col("size"),
        shard=F.col("shard"),
        slot=F.col("rank") - F.col("first"),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group: Column | None = None
) -> None:
    """Write full rows to the new directory `path`, using the same assignment as `assign_shards`.

    Each shard is a partition directory whose files, read in name order, contain its rows in slot
    order. Multiple tasks can write one shard, so shard size is not limited.
    """
    rows = _with_size_and_group(docs, group)
    assignments = _with_shards(
        rows.groupBy("group").agg(F.sum("size").alias("load")), n_shards
    )
    sorted_rows = (
        Lookup(assignments, ["group"], width=4).join(rows).sort(*_slot_order())
    )
    unwrap_rows(sorted_rows, shard=F.col("shard")).write.partitionBy("shard").parquet(
        path
    )


def schedule_groups(
    counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, int]]:
    """Yield (shard, group count) assignments for (size, group count) pairs, given largest first."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_groups in counts:
        if n_groups > n_shards:
            allocations = _fill_evenly([load for load, _ in heap], size, n_groups)
            yield from (
                (shard, count) for (_, shard), count in zip(heap, allocations) if count
            )
            heap = sorted(
                (load + n * size, shard) for (load, shard), n in zip(heap, allocations)
            )
            n_groups -= sum(allocations)
        for _ in range(n_groups):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            yield shard, 1


def _fill_evenly(loads: list[int], size: int, n_groups: int) -> list[int]:
    """Return the group count per shard that raises all shards to the highest reachable load.

    This matches the heap's greedy assignment and leaves fewer groups than shards unassigned, so a
    billion equal-sized groups cost little more than a few.
    """

    def allocate(target: int) -> list[int]:
        return [max(0, -((load - target) // size)) for load in loads]

    targets = range(min(loads), min(loads) + size * n_groups + 1)
    return allocate(
        targets[
            bisect_right(targets, n_groups, key=lambda target: sum(allocate(target)))
            - 1
        ]
    )


def _with_size_and_group(docs: DataFrame, group: Column | None) -> DataFrame:
    """Wrap rows with `size` and a hashed `group` key. Colliding groups just share a shard."""
    group_key = text_or_empty() if group is None else F.to_json(F.array(group))
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return wrap_rows(docs, group=F.unhex(F.md5(group_key)), size=size)


def _slot_order() -> list[Column]:
    return [F.col("shard"), F.xxhash64("row.doc_id", "group")]


def _with_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Replace each group's `load` with its assigned `shard`."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ranked = add_global_rank(groups, F.desc("load"), "group")
    return ranked.join(_map_ranks_to_shards(ranked, n_shards), "rank").drop(
        "rank", "load"
    )


def _map_ranks_to_shards(ranked: DataFrame, n_shards: int) -> DataFrame:
    counts = ranked.groupBy("load").count().toArrow().sort_by([("load", "descending")])
    runs, rank = [], 0
    for shard, n_groups in schedule_groups(zip(*counts.to_pydict().values()), n_shards):
        end = rank + n_groups
        runs += [
            (start, min(start + MAX_RUN, end), shard)
            for start in range(rank, end, MAX_RUN)
        ]
        rank = end
    runs_df = create_small_dataframe(
        ranked.sparkSession, runs, "first long, end long, shard int"
    )
    ranks = F.explode(F.sequence("first", F.col("end") - 1)).alias("rank")
    n_partitions = rank // MAX_RUN + 1
    return (
        runs_df.repartition(n_partitions, "first").select(ranks, "shard").hint("merge")
    )
