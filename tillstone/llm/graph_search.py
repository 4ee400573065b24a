"""Find approximate nearest neighbours using greedy beam search on a neighbour graph.

Each query keeps a candidate pool of the nearest nodes found so far. Each iteration joins the unexplored candidates to
their neighbours, and those to their vectors. All queries advance together, and the cost per query depends on the pool
size rather than the graph size.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import vectors
from tillstone.llm.nn_descent import NeighbourGraph
from tillstone.llm.tasks import map_batches
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import first_per_group, top_per_group
from tillstone.sources.scratch import materialize, materialize_step

logger = logging.getLogger("tillstone")

# Number of queries sampled to estimate recall against a brute-force search.
RECALL_QUERIES = 200
MAX_BEAM_WIDTH = 4_096


def _expand_beam(
    graph: NeighbourGraph,
    targets: DataFrame,
    walks: DataFrame,
    discovered: DataFrame,
    beam: int,
) -> DataFrame:
    """Merge the ``nodes`` discovered by each ``walk`` into its ``pool`` and select its next ``frontier``.

    A walk terminates once the nearest ``beam // 2`` nodes in its pool have been explored.
    """
    candidates = discovered.select(
        "walk", F.explode(F.array_distinct("nodes")).alias("node")
    )
    pairs = skew_join(candidates, graph.nodes.drop("links"), "node").join(
        targets, "walk"
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "node"))), 1, beam
    ).alias("found")
    top_candidates = (
        vectors.with_distance(pairs, graph.dims).groupBy("walk").agg(nearest)
    )
    pool = F.slice(
        F.sort_array(F.array_union("pool", F.coalesce("found", F.array()))), 1, beam
    )
    is_active = (
        F.size(F.array_except(F.slice("pool.node", 1, beam // 2), "explored")) > 0
    )
    frontier = F.slice(
        F.array_except("pool.node", "explored"),
        1,
        F.when(is_active, beam // 2).otherwise(0),
    )
    pools = walks.join(top_candidates, "walk", "left").select(
        "walk", pool.alias("pool"), "explored"
    )
    return materialize_step(pools.withColumn("frontier", frontier))


def _beam_search(graph: NeighbourGraph, targets: DataFrame, beam: int) -> DataFrame:
    """Return the final candidate pools. Walks start at ``beam`` fixed entry points, plus the target if it is a node."""
    entry_points = (
        graph.nodes.select("node")
        .orderBy("node")
        .limit(beam)
        .select(F.collect_list("node"))
        .scalar()
    )
    empty_arrays = [
        "CAST(array() AS array<struct<distance: double, node: bigint>>)",
        "CAST(array() AS array<bigint>)",
    ]
    walks = targets.selectExpr("walk", *empty_arrays).toDF("walk", "pool", "explored")
    discovered = targets.select(
        "walk", F.array_append(entry_points, F.col("walk")).alias("nodes")
    )
    while True:
        walks = _expand_beam(graph, targets, walks, discovered, beam)
        frontier = walks.select("walk", F.explode("frontier").alias("node"))
        if not frontier.count():
            return walks
        frontier_links = skew_join(frontier, graph.nodes.drop("vector"), "node")
        discovered = frontier_links.groupBy("walk").agg(
            F.flatten(F.collect_list("links")).alias("nodes")
        )
        walks = walks.withColumn("explored", F.concat("explored", "frontier"))


def _find_exact_neighbours(
    graph: NeighbourGraph, sample: pa.RecordBatch, k: int
) -> DataFrame:
    """Find the ``k`` nearest nodes and their ``distance`` by brute force for a small sample, excluding self-matches."""
    walk_ids = sample["walk"].to_numpy()
    dims = graph.dims

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = vectors.unpack_vectors(sample["target"], dims)
        for batch in filter(len, batches):
            points = vectors.unpack_vectors(batch["vector"], dims) - targets[0]
            sort_keys = (
                np.square(points).sum(axis=1) - 2 * (targets - targets[0]) @ points.T
            )
            nearest = np.argsort(sort_keys, axis=1)[:, : k + 1]
            distances = np.linalg.norm(
                points[nearest] + targets[0] - targets[:, None], axis=2
            )
            columns = [
                walk_ids.repeat(nearest.shape[1]),
                batch["node"].take(nearest.ravel()),
                distances.ravel(),
            ]
            yield pa.record_batch(columns, ["walk", "node", "distance"])

    candidates = map_batches(
        graph.nodes.drop("links"),
        scan_batches,
        "walk bigint, node bigint, distance double",
    )
    return top_per_group(candidates.filter("node != walk"), ["walk"], ["distance"], k)


def _estimate_recall(
    graph: NeighbourGraph, targets: DataFrame, walks: DataFrame, k: int
) -> float:
    """Estimate recall@k of the candidate pools on a bounded sample. Nodes tied on distance also count as hits."""
    sample = (
        targets.orderBy(F.desc("walk")).limit(RECALL_QUERIES).toArrow().combine_chunks()
    )
    if not len(sample):
        return 1.0
    ground_truth = _find_exact_neighbours(graph, sample.to_batches()[0], k)
    radii = ground_truth.groupBy("walk").agg(
        F.max("distance").alias("radius"), F.count("*").alias("wanted")
    )
    hits = "least(wanted, size(filter(pool, seen -> seen.node != walk AND seen.distance <= radius * (1 + 1e-9))))"
    return (
        radii.join(walks, "walk")
        .selectExpr(f"coalesce(sum({hits}) / sum(wanted), 1D)")
        .first()[0]
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = 192,
    min_recall: float = 0.93,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``).

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. ``beam`` is the candidate pool size. While the recall measured on ``RECALL_QUERIES`` queries is below
    ``min_recall``, the beam width is doubled; if that would exceed ``MAX_BEAM_WIDTH``, a warning is logged instead.

    Ties are broken by ascending id, and a query never matches its own id. Queries that could not be indexed return no
    rows. Duplicate ids on either side are deduplicated, keeping the smallest distance. Other columns are ignored.
    """
    packed_queries = materialize(
        vectors.pack_embeddings(queries, graph.dims).toDF("query_id", "target", "walk")
    )
    targets = materialize(
        first_per_group(packed_queries, ["walk"], ["query_id"]).drop("query_id")
    )
    beam = max(beam, 2 * k + 2)
    while True:
        walks = _beam_search(graph, targets, beam)
        recall = _estimate_recall(graph, targets, walks, k)
        if recall >= min_recall or 2 * beam > MAX_BEAM_WIDTH:
            break
        beam *= 2
    logger.log(
        logging.INFO if recall >= min_recall else logging.WARNING,
        "Recall %.3f with a beam of %d",
        recall,
        beam,
    )

    # Only the smallest ids of duplicate vectors can be returned, so prune hot keys before the shuffle.
    members = top_per_group(graph.rows, ["node"], ["vec_id"], k + 1).drop("rank")
    candidates = skew_join(
        walks.select("walk", F.explode("pool.node").alias("node")), members, "node"
    )
    scored = vectors.with_distance(candidates.join(targets, "walk"), graph.dims)
    query_candidates = skew_join(
        packed_queries.drop("target"),
        _select_nearest_ids(scored, "walk", k + 1),
        "walk",
    )
    nearest = _select_nearest_ids(
        query_candidates.filter("vec_id != query_id"), "query_id", k
    )
    return nearest.selectExpr("query_id", "rank", "vec_id", "distance AS score")


def _select_nearest_ids(scored: DataFrame, group_key: str, k: int) -> DataFrame:
    deduplicated = (
        scored.repartition(group_key)
        .groupBy(group_key, "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    return top_per_group(deduplicated, [group_key], ["distance", "vec_id"], k)
