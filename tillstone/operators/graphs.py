"""Graph traversals as iterative joins. Each iteration is materialized to truncate lineage and survive failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import skew_join
from tillstone.sources.scratch import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id (``node``) to the smaller (``neighbour``), dropping self-loops and duplicates."""
    endpoints = [
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    ]
    return edges.filter("node != neighbour").select(endpoints).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("least"))
        .toDF("neighbour", "least")
    )
    joined = skew_join(edges, min_neighbours, "neighbour", "left")
    return joined.select("node", F.coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    source = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        skew_join(edges, min_neighbours, "node")
        .select(source, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with a single edge to a centre."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbour", "node")).alias("is_greater_end", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater_end").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.filter("points_down = 1 AND links > 1").isEmpty()


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``neighbour``), which has no row of its own.

    ``edges`` has the columns ``node`` and ``neighbour`` and is treated as undirected. This implements the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never increases, and a path of n nodes converges in about log n iterations.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` (the smallest node id in it) and the component ``size``."""
    edges = contract_to_stars(edges)
    sizes = (
        edges.groupBy("neighbour")
        .agg((F.count("*") + 1).alias("size"))
        .toDF("component", "size")
    )
    labelled = nodes.join(edges, "node", "left").select(
        "node", F.coalesce("neighbour", "node").alias("component")
    )
    with_sizes = skew_join(labelled, sizes, "component", "left")
    return with_sizes.select(
        "node", "component", F.coalesce("size", F.lit(1)).alias("size")
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return every ``ancestor`` of each ``node``, including itself, given the columns ``node`` and ``parent``.

    Traversal stops at a null or missing parent, and cycles are traversed once. Pointer jumping doubles the depth
    on each iteration: ``is_frontier`` marks the ancestor at exactly that depth, which is expanded next.
    """
    parents = nodes.join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
    self_pairs = nodes.selectExpr("node", "node AS ancestor", "false AS is_frontier")
    closure = materialize(
        self_pairs.union(parents.select("node", "parent", F.lit(True)))
    )
    pair_count = None
    while True:
        frontier = closure.filter("is_frontier").selectExpr(
            "node AS origin", "ancestor AS node"
        )
        next_ancestors = skew_join(frontier, closure, "node").select(
            "origin", "ancestor", "is_frontier"
        )
        expanded = closure.withColumn("is_frontier", F.lit(False)).union(next_ancestors)
        closure = materialize(
            expanded.groupBy("node", "ancestor").agg(
                F.max("is_frontier").alias("is_frontier")
            )
        )
        prev_count, (pair_count, frontier_size) = (
            pair_count,
            closure.agg(F.count("*"), F.count_if("is_frontier")).first(),
        )
        if frontier_size == 0 or pair_count == prev_count:
            return closure.drop("is_frontier")
