"""Graph algorithms over DataFrames of nodes (`node`) and edges (`src`, `dst`).

No step collects a node's adjacency list, so high-degree nodes need no special handling.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted, materialize_with


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node, where `component` is an arbitrary numeric id.

    Edges are undirected, and those with an unknown endpoint are ignored. Each pass contracts every
    node into its lowest-hash neighbour, which shrinks even a long chain by a constant factor
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    initial_labels = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("label"))
    )
    mappings = [initial_labels]
    edges, edge_count = materialize_counted(_contract_edges(edges, initial_labels))
    while edge_count:
        salt = F.lit(len(mappings))
        src_if_lower = F.when(
            F.xxhash64("src", salt) < F.xxhash64("dst", salt), F.col("src")
        )
        labels = materialize(
            symmetrize_edges(edges)
            .withColumn("label", src_if_lower.otherwise(F.col("dst")))
            .groupBy(F.col("src").alias("node"))
            .agg(F.min_by("label", F.xxhash64("label", salt)).alias("label"))
        )
        mappings.append(labels)
        edges, edge_count = materialize_counted(_contract_edges(edges, labels))
    return reduce(_compose_labels, reversed(mappings)).withColumnRenamed(
        "label", "component"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, dropping self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint, "inner"
        )
    label_cols = ("src_label", "dst_label")
    return (
        edges.select(
            F.least(*label_cols).alias("src"), F.greatest(*label_cols).alias("dst")
        )
        .where("src != dst")
        .distinct()
    )


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve an earlier pass's labels through the smaller mapping from later passes."""
    joined_df = lookup(earlier, later.toDF("label", "final"), "label")
    return joined_df.select("node", F.coalesce("final", "label").alias("label"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return (node, score). Scores sum to 1.

    Edges must be distinct, with both endpoints in `nodes`. Rank from teleportation and dangling
    nodes is distributed uniformly. That term is a scalar, so only edge contributions are stored
    per node.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    weighted_edges = materialize(lookup(edges, out_weights, "src", "inner"))
    contribs = nodes.select("node", F.lit(0.0).alias("flow")).limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        edge_contrib = (F.zeroifnull("flow") + base_score) * F.col("share")
        next_contribs = (
            lookup(weighted_edges, contribs.toDF("src", "flow"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(edge_contrib).alias("flow"))
        )
        contribs, total_contrib = materialize_with(next_contribs, F.sum("flow"))
        base_score = (1 - (total_contrib or 0)) / node_count
    score = F.zeroifnull("flow") + base_score
    return nodes.join(contribs, "node", "left").select("node", score.alias("score"))


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return each cycle a -> b -> c -> a once, with its minimum `weight`. Edges must be distinct.

    Each cycle is enumerated only from its lowest-degree node. This avoids pairing up a hub's
    neighbours and limits candidate paths to O(edges ^ 1.5) for any degree distribution.
    """
    degrees = symmetrize_edges(edges).groupBy("src").count()
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint, "inner"
        )
    is_ascending = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    edges = materialize(
        edges.select("src", "dst", "weight", is_ascending.alias("uphill"))
    )
    out_edges = edges.where("uphill").drop("uphill").toDF("a", "b", "ab")
    in_edges = edges.where("NOT uphill").drop("uphill").toDF("c", "a", "ca")
    paths = out_edges.join(in_edges, "a")
    cycles = lookup(
        paths, edges.drop("uphill").toDF("b", "c", "bc"), ["b", "c"], "inner"
    )
    return cycles.select("a", "b", "c", F.least("ab", "bc", "ca").alias("weight"))
