"""Traverse parent-child hierarchies of any depth in a logarithmic number of passes.

Inputs have one row per `node`, with its `parent` or null for a root. They may contain cycles and
dangling parent references. Traversal uses pointer jumping: each pass follows every pointer several
hops and stores the result as the new pointer, so the distance it spans grows geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted, materialize_with

HOPS_PER_PASS = 8


def root_distances(links: DataFrame) -> DataFrame:
    """Return (node, distance) for every node with a path to a root."""
    pointers = links.selectExpr("node", "parent", "int(parent IS NOT NULL) AS distance")
    span = 1
    while True:
        next_hops = pointers.toDF("parent", "next_parent", "next_distance")
        for _ in range(HOPS_PER_PASS - 1):
            # A dangling parent reference makes the distance null, which propagates to later hops.
            pointers = lookup(pointers, next_hops, "parent").selectExpr(
                "node",
                "next_parent AS parent",
                "distance + IF(parent IS NULL, 0, next_distance) AS distance",
            )
        root_distance = F.when(F.isnull("parent"), F.col("distance"))
        pointers, max_depth = materialize_with(pointers, F.max(root_distance))
        span *= HOPS_PER_PASS
        # Unless a root was reached on the final hop, all unresolved pointers lead into cycles.
        if max_depth != span - 1:
            return pointers.where("parent IS NULL AND distance IS NOT NULL").drop(
                "parent"
            )


def products_to_roots(links: DataFrame) -> DataFrame:
    """Return (node, factor), with the product of `factor` along each node's path to its root.

    `links` must be acyclic. A null factor or a dangling parent reference makes the product null.
    """
    while True:
        next_hops = links.selectExpr(
            "node AS parent", "parent AS next_parent", "factor AS above"
        )
        for _ in range(HOPS_PER_PASS - 1):
            links = lookup(links, next_hops, "parent").selectExpr(
                "node",
                "next_parent AS parent",
                "factor * IF(parent IS NULL, 1, above) AS factor",
            )
        links, unresolved_count = materialize_with(links, F.count("parent"))
        if not unresolved_count:
            return links.drop("parent")


def find_ancestors(links: DataFrame, start_node: str) -> DataFrame:
    """Return one (node, distance) row for `start_node` and for each of its ancestors."""
    ancestors = links.where(F.col("node") == start_node).selectExpr(
        "node", "0 AS distance"
    )
    span = 1
    while True:
        paths = links.selectExpr("node", "parent", "array(node) AS trail")
        next_hops = links.selectExpr("node AS parent", "parent AS next_parent")
        for _ in range(HOPS_PER_PASS - 1):
            paths = lookup(paths, next_hops, "parent").selectExpr(
                "node", "next_parent AS parent", "concat(trail, array(parent)) AS trail"
            )
        ancestors, ancestor_count = materialize_counted(
            ancestors.join(paths, "node")
            .selectExpr("distance", "posexplode(trail) AS (hops, node)")
            .join(links, "node", "left_semi")
            .groupBy("node")
            .agg(F.min(F.col("distance") + F.col("hops") * span).alias("distance"))
        )
        span *= HOPS_PER_PASS
        if ancestor_count < span:
            return ancestors
        links = materialize(paths.drop("trail"))
