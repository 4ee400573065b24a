"""Tests for content-based recommendations against a brute-force pairwise similarity baseline."""

import logging
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from tests.support import assert_rows_equal, create_table_df, scalable_writes
from tillstone.operators.content_similarity import find_similar_by_content
from tillstone.plans.recommendation.jobs import content_similar_products


def compute_similarity_matrix(products: list[dict]) -> np.ndarray:
    texts = (
        f"{row.get('name') or ''} {row.get('description') or ''}".lower()
        for row in products
    )
    token_sets = [set(regex.findall(r"[\p{L}\p{Nd}]+", text)) for text in texts]
    doc_term_matrix = np.array(
        [
            [token in tokens for tokens in token_sets]
            for token in set().union(*token_sets)
        ]
    ).T
    weights = doc_term_matrix * np.log(len(products) / doc_term_matrix.sum(axis=0))
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )
    return unit_vectors @ unit_vectors.T * ~np.eye(len(products), dtype=bool)


def validate_and_score_recommendations(
    recommendations_df, products: list[dict]
) -> float:
    """Validate each list's length, order and scores, and return the fraction reaching 90% of the exact top-5 score sum."""
    index_by_id = {row["id"]: index for index, row in enumerate(products)}
    rows_by_index = defaultdict(list)
    meets_threshold = []
    for row in recommendations_df.orderBy("rank").collect():
        rows_by_index[index_by_id[row.product_id]].append(row)
    for index, exact_scores in enumerate(compute_similarity_matrix(products)):
        rows, scores = rows_by_index[index], [
            row.similarity for row in rows_by_index[index]
        ]
        assert [row.rank for row in rows] == list(
            range(1, min(5, np.count_nonzero(exact_scores)) + 1)
        )
        assert len({row.recommended_product_id for row in rows}) == len(rows)
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [exact_scores[index_by_id[row.recommended_product_id]] for row in rows],
            rel=1e-9,
        )
        meets_threshold += (
            [sum(scores) >= 0.9 * np.sort(exact_scores)[-5:].sum()] if rows else []
        )
    return np.mean(meets_threshold)


def test_sample_catalogue_recommendations_are_near_optimal(spark, samples):
    with scalable_writes():
        recommendations_df = content_similar_products(spark, str(samples / "sf0.1"))
    assert (
        validate_and_score_recommendations(
            recommendations_df,
            pq.read_table(samples / "sf0.1/products.parquet").to_pylist(),
        )
        >= 0.95
    )


def test_small_window_needs_more_rounds_and_warns_at_round_limit(spark, caplog):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(60)}" for _ in range(rng.randint(3, 12)))
        for _ in range(600)
    ]
    long_text = " ".join(f"x{n}" for n in range(5_000))
    texts += ["w1 w2 copy"] * 300 + [
        None,
        "",
        "?!",
        "alone",
        "Água",
        "água",
        "agua",
        long_text,
        f"{long_text} w3",
    ]
    products = [
        {"id": product_id, "name": "item", "description": text}
        for product_id, text in enumerate(texts)
    ]
    products_df = create_table_df(spark, "products", products)
    with caplog.at_level(logging.WARNING, "tillstone"):
        assert (
            validate_and_score_recommendations(
                find_similar_by_content(products_df, window=32), products
            )
            >= 0.95
        )
        assert not caplog.records
        assert (
            validate_and_score_recommendations(
                find_similar_by_content(products_df, max_rounds=0), products
            )
            < 0.95
        )
        assert "after 0 rounds" in caplog.text


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, "red"),
        (1, "red"),
        (1, "oar"),
        (2, "red oar"),
        (None, "red oar"),
        (3, "mast"),
    ]
    products_df = create_table_df(
        spark,
        "products",
        [{"id": product_id, "name": name} for product_id, name in rows],
    )
    assert_rows_equal(
        find_similar_by_content(products_df), [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    )
    assert find_similar_by_content(products_df.limit(0)).isEmpty()


def test_model_numbers_and_short_texts_need_no_extra_rounds_in_large_catalogue(spark):
    rng, products = random.Random(0), []
    for product_id in range(3_000):
        name = (
            f"line{rng.randrange(12)} {rng.randrange(3_000)}"
            if product_id % 40
            else None
        )
        tokens = [
            f"kind{rng.randrange(10)}",
            *(f"trait{rng.randrange(12)}" for _ in range(3)),
        ]
        products.append(
            {"id": product_id, "name": name, "description": " ".join(tokens)}
        )
    recommendations_df = find_similar_by_content(
        create_table_df(spark, "products", products), window=64, max_rounds=1
    )
    assert validate_and_score_recommendations(recommendations_df, products) >= 0.985
