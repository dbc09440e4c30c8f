"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourahead.operators.skew import Lookup, join_lookup
from hourahead.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in columns `a` and `b` a `label` that uniquely identifies its component.

    Uses randomized graph contraction. Each iteration labels every node with the minimum of itself
    and its neighbours under a new pseudo-random ordering, then merges nodes that share a label.
    This shrinks the graph by a constant factor, even for a long chain. No iteration collects a
    whole component or adjacency list, and each one is checkpointed to shared storage.
    """
    label_mappings = []
    for iteration in count():
        edges = checkpoint(edges)
        labels = Lookup(_min_neighbour_labels(edges, iteration), ["node"])
        if not labels.n_rows:
            break
        label_mappings.append(labels.rows)
        edges = _contract_edges(edges, labels)

    result_df = label_mappings.pop() if label_mappings else labels.rows
    for mapping_df in reversed(label_mappings):
        joined_df = join_lookup(
            mapping_df, result_df.toDF("label", "later"), ["label"], "left"
        )
        result_df = joined_df.select(
            "node", F.coalesce("later", "label").alias("label")
        )
    return result_df


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str):
        return F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("turn"),
            F.col(endpoint).alias("label"),
        )

    min_endpoint = F.least(sort_key("a"), sort_key("b")).alias("first")
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("first.label", "first.turn").alias("label")
    )


def _contract_edges(edges: DataFrame, labels: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        labelled_df = labels.join(edges.withColumnRenamed(endpoint, "node"))
        edges = labelled_df.drop("node").withColumnRenamed("label", endpoint)
    canonical_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_df.filter("a != b").distinct()
