"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each round joins forward and reverse edges to the vectors, groups
them by neighbourhood (the ``circle`` column) and compares the members pairwise. Each node then keeps its nearest
candidates. Neighbourhood size and memberships per node are capped, so the cost per node is bounded even for hubs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import vectors
from tillstone.llm.tasks import map_batches
from tillstone.operators.joins import union_all
from tillstone.operators.ranking import first_per_group, top_per_group
from tillstone.parallel import repartition_for_parallelism
from tillstone.sources.scratch import materialize, materialize_step

# Maximum number of nearest candidates generated for each member of a neighbourhood.
_CANDIDATES_PER_NEIGHBOURHOOD = 3


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph over the indexed ``rows``. ``nodes`` holds each distinct vector and its ``links``; ``size`` is the node count."""

    rows: DataFrame
    nodes: DataFrame
    size: int
    dims: int


def _build_neighbourhoods(edges: DataFrame, max_size: int) -> DataFrame:
    """Return each node's top ``max_size`` forward and reverse neighbours by rank, keyed by that node as ``circle``."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (circle, node)", "rank", "is_new"
    )
    # Prune hubs before the shuffle to limit skew. The limit is doubled because mutual edges appear twice.
    pruned_edges = top_per_group(
        bidirectional_edges, ["circle"], ["rank", "node"], 2 * max_size, "place"
    )
    deduplicated_edges = pruned_edges.groupBy("circle", "node").agg(
        F.min("rank").alias("rank"), F.max("is_new").alias("is_new")
    )
    return top_per_group(
        deduplicated_edges, ["circle"], ["rank", "node"], max_size, "place"
    ).drop("place")


def _rebatch_by_neighbourhood(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no neighbourhood spans two batches. The input must be sorted by ``circle``."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        last_group_start = np.searchsorted(
            batch["circle"].to_numpy(), batch["circle"][-1].as_py()
        )
        yield batch[:last_group_start]
        remainder = [batch[last_group_start:]]
    yield from remainder


def _local_join(memberships: pa.RecordBatch, dims: int) -> pa.RecordBatch:
    """Find each member's nearest candidates within its ``radius``, skipping pairs of old members as already compared."""
    points = vectors.unpack_vectors(memberships["vector"], dims)
    nodes = memberships["node"].to_numpy()
    is_old = ~memberships["is_new"].to_numpy(zero_copy_only=False)
    candidate_indices = np.zeros((len(memberships), _CANDIDATES_PER_NEIGHBOURHOOD), int)
    sq_distances = np.full(candidate_indices.shape, np.inf)
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(memberships["circle"])) + 1, len(memberships)]
    ):
        # Centre on one member to avoid losing floating-point precision in tight clusters.
        centred = points[start:end] - points[start]
        dot_products = centred @ centred.T
        pairwise_sq_distances = (
            dot_products.diagonal()[:, None]
            + dot_products.diagonal()
            - 2 * dot_products
        )
        pairwise_sq_distances[
            np.eye(end - start, dtype=bool)
            | is_old[start:end, None] & is_old[start:end]
        ] = np.inf
        row_indices = np.arange(end - start)
        for rank in range(_CANDIDATES_PER_NEIGHBOURHOOD):
            nearest = pairwise_sq_distances.argmin(axis=1)
            candidate_indices[start:end, rank], sq_distances[start:end, rank] = (
                start + nearest,
                pairwise_sq_distances[row_indices, nearest],
            )
            pairwise_sq_distances[row_indices, nearest] = np.inf
    member, rank = np.nonzero(sq_distances < memberships["radius"].to_numpy()[:, None])
    columns = [
        nodes[member],
        nodes[candidate_indices[member, rank]],
        sq_distances[member, rank],
    ]
    return pa.record_batch(columns, ["node", "neighbour", "square"])


def _run_descent_round(
    nodes: DataFrame, edges: DataFrame, memberships: DataFrame, degree: int, dims: int
) -> DataFrame:
    """Run one round and return edges with ``square`` (squared distance), ``rank`` and ``is_new`` (found this round)."""
    radii = edges.filter(F.col("rank") == degree).selectExpr("node", "square AS radius")
    members = memberships.select("circle", "node", "is_new").join(
        nodes.join(radii, "node", "left"), "node"
    )
    sorted_members = repartition_for_parallelism(
        members.fillna({"radius": math.inf}), ["circle"]
    ).sortWithinPartitions("circle", "node")
    candidate_edges = map_batches(
        sorted_members,
        lambda batches: (
            _local_join(batch, dims)
            for batch in _rebatch_by_neighbourhood(filter(len, batches))
            if len(batch)
        ),
        "node bigint, neighbour bigint, square double",
    )
    all_edges = (
        edges.drop("rank")
        .unionByName(candidate_edges.withColumn("is_new", F.lit(True)))
        .repartition("node")
    )
    deduplicated_edges = all_edges.groupBy("node", "neighbour").agg(
        F.min("square").alias("square"), F.min("is_new").alias("is_new")
    )
    return top_per_group(deduplicated_edges, ["node"], ["square", "neighbour"], degree)


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    min_update_rate: float = 0.3,
    max_rounds: int = 12,
) -> NeighbourGraph:
    """Build a neighbour graph over (``vec_id``, ``embedding``) rows, starting from random neighbourhoods.

    Each node keeps ``degree`` neighbours. Iteration stops once the fraction of new edges is below ``min_update_rate``.

    Rows with a null id are excluded, as are vectors that are null, zero, contain a null or non-finite component, or
    do not have the most common dimension. Identical vectors are deduplicated into one node. Other columns are ignored,
    and empty input gives an empty graph.
    """
    dims = vectors.infer_dimension(embeddings)
    neighbourhood_size = degree * 3 // 2
    rows = materialize(vectors.pack_embeddings(embeddings, dims))
    nodes = materialize(first_per_group(rows, ["node"], ["vec_id"]).drop("vec_id"))
    num_nodes = nodes.count()

    edges = nodes.limit(0).selectExpr(
        "node", "node AS neighbour", "0D AS square", "true AS is_new", "0 AS rank"
    )
    draws = nodes.select(
        "node",
        F.explode(
            F.sequence(F.lit(0), F.lit(degree // _CANDIDATES_PER_NEIGHBOURHOOD))
        ).alias("draw"),
    )
    random_neighbourhood = F.xxhash64(
        "draw",
        F.pmod(F.xxhash64("node", "draw"), F.lit(num_nodes // neighbourhood_size + 1)),
    )
    memberships = draws.withColumns(
        {"circle": random_neighbourhood, "is_new": F.lit(True)}
    )
    # Keep earlier rounds' best edges as progressively shorter shortcuts that route distant searches into tight clusters.
    shortcut_edges = []
    for _ in range(max_rounds):
        shortcut_edges.append(edges.filter("rank = 1"))
        edges = materialize_step(
            _run_descent_round(
                nodes,
                edges.withColumn("is_new", F.lit(False)),
                memberships,
                degree,
                dims,
            )
        )
        if (
            edges.select(F.avg(F.col("is_new").cast("int"))).first()[0] or 0
        ) < min_update_rate:
            break
        memberships = top_per_group(
            _build_neighbourhoods(edges, neighbourhood_size),
            ["node"],
            ["rank", "circle"],
            4 * neighbourhood_size,
            "seat",
        )

    neighbourhoods = _build_neighbourhoods(
        union_all([edges, *shortcut_edges]), 2 * degree
    )
    adjacency_lists = (
        neighbourhoods.groupBy("circle")
        .agg(F.collect_list("node"))
        .toDF("node", "links")
    )
    return NeighbourGraph(
        rows,
        materialize_step(nodes.join(adjacency_lists, "node", "left")),
        num_nodes,
        dims,
    )
