"""Near-duplicate detection with SimHash, using anchor codewords as blocking keys.

The anchors form a covering code of radius 1: the 64-bit words whose set-bit positions XOR to zero,
i.e. the Hamming code of length 63 with bit 0 unconstrained. That XOR is the syndrome. Flipping the
bit it indexes, if it is nonzero, maps any fingerprint to its primary anchor (the `home` column).

If two fingerprints are within Hamming distance d, each is within 1 + d of the other's primary
anchor. Each fingerprint is therefore replicated to all anchors within 1 + d bits and compared with
the fingerprints that have that primary anchor. At most 64 distinct fingerprints share a primary
anchor, so there are no hot keys, however similar the texts are.
"""

from functools import partial, reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourahead.llm.bloom import BloomFilter
from hourahead.llm.components import connected_components
from hourahead.llm.documents import (
    apply_kernel,
    document_key,
    deduplicate_by_group,
    unwrap_rows,
    text_or_empty,
    join_decisions,
    wrap_rows,
)
from hourahead.llm.groups import SaltedGroups
from hourahead.llm.kernels.simhash import compute_fingerprints
from hourahead.operators.skew import join_lookup
from hourahead.storage.output import create_small_dataframe
from hourahead.storage.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_COVERING_RADIUS = 1
# Fan-out is about 1, 33, 684 and 10,600 anchors per fingerprint at these distances; 130,000 at 4.
_SUPPORTED_DISTANCES = range(4)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each time.
    A text with too few words is a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_kernel(
        lambda: partial(compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def flag_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint`, `component_id` and `component_size` to every row, and drop `text`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, so all texts
    with no words are linked too. Each connected component is identified by its smallest `doc_id`,
    which is null only if all of its ids are null.
    """
    rows = wrap_rows(docs, fingerprint=fingerprint(text_or_empty(), shingle_words))
    clustered = _with_components(
        rows.withColumn("row", F.col("row").dropFields("text")), max_distance
    )
    return unwrap_rows(
        clustered,
        fingerprint=F.col("fingerprint"),
        component_id=F.col("component.first_id"),
        component_size=F.col("component.size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` per component, or one such row if ids tie.

    A row with a null id is kept only if its component has no non-null ids.
    """
    rows = docs.select(
        document_key().alias("row"),
        fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    duplicates = _with_components(rows, max_distance).filter("component.size > 1")
    labels = duplicates.select(
        F.col("row").alias("document"), "component.label"
    ).distinct()
    return deduplicate_by_group(
        join_decisions(docs, labels), "label", F.bitwise_not("row.doc_id")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair (`a`, `b`) of distinct `fingerprint` values within `max_distance` once.

    `fingerprints` is read several times, so it should be cached or checkpointed.
    """
    if max_distance not in _SUPPORTED_DISTANCES:
        raise ValueError(f"the distance must be 0 to {_SUPPORTED_DISTANCES[-1]} bits")
    simhash = F.col("fingerprint")
    primary_anchor = F.col("home")
    anchor = F.col("anchor")
    correction = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("syndrome"))
    anchored = fingerprints.select(
        simhash, _syndrome(simhash).alias("syndrome")
    ).withColumn(
        "home",
        F.when(F.col("syndrome") == 0, simhash).otherwise(
            simhash.bitwiseXOR(correction)
        ),
    )
    anchor_index = anchored.select(simhash.alias("a"), primary_anchor.alias("anchor"))

    masks = _anchor_masks_by_syndrome(
        fingerprints.sparkSession, _COVERING_RADIUS + max_distance
    )
    probes = (
        anchored.join(F.broadcast(masks), "syndrome")
        .select(simhash.alias("b"), primary_anchor, F.explode("steps").alias("step"))
        .withColumn("anchor", F.col("b").bitwiseXOR(F.col("step")))
    )
    # A pair matches at both primary anchors, so probe only the lower. Skip anchors with no entries.
    pruned_probes = probes.filter(anchor <= primary_anchor).select(
        "b", anchor, (anchor < primary_anchor).alias("is_guest")
    )
    candidates = BloomFilter(anchor_index, "anchor", fingerprints.count()).filter(
        pruned_probes
    )
    return (
        anchor_index.join(candidates, "anchor")
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .filter("is_guest or a < b")
        .select("a", "b")
    )


def _with_components(rows: DataFrame, max_distance: int) -> DataFrame:
    """Add the `component` struct. Only distinct fingerprints are compared and linked."""
    groups = SaltedGroups(rows, "fingerprint")
    fingerprints = checkpoint(
        groups.summarise(
            F.min("row.doc_id").alias("first_id"), F.count("*").alias("size")
        )
    )
    labels = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    linked = checkpoint(fingerprints.drop("salts").join(labels, "fingerprint"))
    totals = linked.groupBy("label").agg(
        F.min("first_id").alias("first_id"), F.sum("size").alias("size")
    )
    components = join_lookup(
        linked.select("fingerprint", "label"), totals, ["label"]
    ).select("fingerprint", F.struct("label", "first_id", "size").alias("component"))
    singleton = F.struct(F.col("fingerprint").alias("label"), "first_id", "size")
    summaries = fingerprints.join(components, "fingerprint", "left").select(
        "fingerprint", "salts", F.coalesce("component", singleton).alias("component")
    )
    return groups.attach(summaries)


def _syndrome(simhash: Column) -> Column:
    """Compute the XOR of the set-bit positions, using one parity check per output bit."""

    def compute_parity(weight: int) -> Column:
        parity_mask = _bit_mask(
            position for position in range(_BITS) if position & weight
        )
        return F.bit_count(simhash.bitwiseAND(parity_mask)) % 2

    return sum(weight * compute_parity(weight) for weight in (1, 2, 4, 8, 16, 32))


def _anchor_masks_by_syndrome(spark: SparkSession, radius: int) -> DataFrame:
    """Return, for each syndrome, all XOR masks of at most `radius` bits that yield an anchor."""
    masks = [[] for _ in range(_BITS)]
    for n_flips in range(radius + 1):
        for positions in combinations(range(_BITS), n_flips):
            masks[reduce(xor, positions, 0)].append(_bit_mask(positions))
    return create_small_dataframe(
        spark, enumerate(masks), "syndrome int, steps array<long>"
    )


def _bit_mask(positions) -> int:
    """Return a signed 64-bit integer with only the given bit positions set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in positions)
