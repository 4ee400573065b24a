"""Tests for nearest neighbour search, checked against brute-force results."""

import logging
import math

import numpy as np

from tests.support import assert_rows_equal, collect_sorted_rows, create_df_from_columns
from tillstone.llm.graph_search import search
from tillstone.llm.nn_descent import build_graph


def test_beam_widens_to_meet_recall_with_dense_cluster_and_duplicate_vectors(
    spark, caplog
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 32))
    vectors[:400], vectors[400:1_400] = vectors[0] + vectors[:400] / 100, vectors[400]
    embeddings_df = create_df_from_columns(
        spark, vec_id=range(6_000), embedding=list(vectors)
    )
    with caplog.at_level(logging.INFO, "tillstone"):
        neighbours = collect_sorted_rows(
            search(
                build_graph(embeddings_df, degree=12),
                embeddings_df.filter("vec_id % 50 = 0"),
                beam=40,
                min_recall=0.95,
            )
        )
    assert "with a beam of 80" in caplog.text

    hits = 0
    for query_id in range(0, 6_000, 50):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert np.allclose(scores, distances[list(ids)], rtol=1e-14)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / len(neighbours) >= 0.95


def test_search_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (3, [9.0, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        *valid_rows,
        (None, [1.0, 0.5]),
        (5, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS shard", "1 AS vector", "1 AS rank"
    )
    graph = build_graph(embeddings_df)
    neighbours_df = search(graph, embeddings_df.filter("vec_id NOT IN (2, 3, 4)"))
    assert_rows_equal(neighbours_df, [(1, 1, 4, 0.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)])
    assert search(graph, embeddings_df.limit(0)).isEmpty()
    assert search(build_graph(embeddings_df.limit(0)), embeddings_df).isEmpty()
