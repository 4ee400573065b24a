"""Test similarity and basket operators against brute force, with thresholds low enough to cover every skew path."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows_equal, collect_sorted_rows, create_df_from_columns
from tillstone.errors import MissingColumnsError, ProductLookupError
from tillstone.operators import (
    baskets,
    groups,
    mask_search,
    matrix,
    neighbour_scores,
    similarity,
    sparse,
    tiles,
)
from tillstone.operators.recommendations import (
    recommend_for_customers,
    with_product_names,
)
from tillstone.operators.strong_pairs import find_strong_pairs


def generate_random_groups() -> dict[int, set[int]]:
    """Generate 13 large groups (more than the bitmask holds) and many small ones over 80 products."""
    rng = random.Random(0)
    sizes = [200, 150, 90] + [24] * 10 + [rng.randrange(1, 6) for _ in range(90)]
    sampled = {
        n: set(rng.choices(range(80), [1 / (1 + p) for p in range(80)], k=size))
        for n, size in enumerate(sizes)
    }
    return {**sampled, 500: {-1}, 501: {90, 91}}


GROUPS = generate_random_groups()
GROUPS_BY_PRODUCT = {
    product: {n for n in GROUPS if product in GROUPS[n]}
    for product in sorted(set().union(*GROUPS.values()))
}


def score(a: int, b: int) -> tuple[int, float]:
    shared_count = len(GROUPS_BY_PRODUCT[a] & GROUPS_BY_PRODUCT[b])
    return shared_count, shared_count / math.sqrt(
        len(GROUPS_BY_PRODUCT[a]) * len(GROUPS_BY_PRODUCT[b])
    )


def squared_cosine_similarity(a: int, b: int) -> Fraction:
    return Fraction(
        score(a, b)[0] ** 2, len(GROUPS_BY_PRODUCT[a]) * len(GROUPS_BY_PRODUCT[b])
    )


def compute_expected_neighbours(products, top_k: int, fill: bool) -> list[tuple]:
    def rank_neighbours(a):
        return sorted(
            (
                b
                for b in GROUPS_BY_PRODUCT
                if b != a and (fill or squared_cosine_similarity(a, b))
            ),
            key=lambda b: (-squared_cosine_similarity(a, b), b),
        )

    return [
        (a, rank, b, *score(a, b))
        for a in products
        for rank, b in enumerate(rank_neighbours(a)[:top_k], 1)
    ]


@pytest.fixture(params=["giants", "slices only"])
def purchases(spark, request, monkeypatch):
    monkeypatch.setattr(groups, "MASK_BITS", 11)
    monkeypatch.setattr(mask_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(groups, "SLICE_SIZE", 7)
    monkeypatch.setattr(groups, "GIANT_SIZE", 10 if request.param == "giants" else 1000)
    monkeypatch.setattr(groups, "LISTS_PER_TASK", 12)
    monkeypatch.setattr(tiles, "BLOCK_PURCHASES", 100)
    monkeypatch.setattr(sparse, "TERMS_AT_ONCE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    customers, products = zip(*((n, product) for n in GROUPS for product in GROUPS[n]))
    return create_df_from_columns(session, customer_id=customers, product_id=products)


def test_every_pair_is_counted_once(purchases):
    expected = [
        (a, b, *score(a, b))
        for a in GROUPS_BY_PRODUCT
        for b in GROUPS_BY_PRODUCT
        if a <= b and squared_cosine_similarity(a, b)
    ]
    assert_rows_equal(similarity.compute_product_similarity(purchases), expected)


@pytest.mark.parametrize("fill", [False, True])
def test_nearest_neighbours_match_brute_force(purchases, fill):
    assert_rows_equal(
        similarity.find_nearest_neighbours(purchases, 4, fill=fill),
        compute_expected_neighbours(GROUPS_BY_PRODUCT, 4, fill),
    )


def test_neighbours_for_target_subset_match_full_result(spark, purchases):
    targets_df = create_df_from_columns(spark, product_id=[-1, 0, 0, 40, 90, 999])
    assert_rows_equal(
        similarity.find_nearest_neighbours(purchases, 5, targets_df, fill=True),
        compute_expected_neighbours([-1, 0, 40, 90], 5, True),
    )
    assert_rows_equal(
        similarity.find_similar_products(purchases, 90, 5),
        [(*row[1:3], row[4]) for row in compute_expected_neighbours([90], 5, True)],
    )


def test_recommends_top_unpurchased_products_when_customers_span_blocks(
    purchases, monkeypatch
):
    monkeypatch.setattr(neighbour_scores, "CUSTOMER_PURCHASES", 15)
    neighbours = compute_expected_neighbours(GROUPS_BY_PRODUCT, 6, False)
    expected = []
    for customer, purchased in GROUPS.items():
        scores = Counter()
        for product, _, neighbour, _, cosine in neighbours:
            if product in purchased and neighbour not in purchased:
                scores[neighbour] += cosine
        top_products = sorted(
            scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0])
        )[:3]
        expected += [
            (customer, rank, *entry) for rank, entry in enumerate(top_products, 1)
        ]
    assert_rows_equal(recommend_for_customers(purchases, 3, 6), expected)


@pytest.mark.parametrize(("least", "shared"), [("0.3", 2), ("0.5", 1)])
def test_strong_pairs_include_all_pairs_meeting_thresholds(purchases, least, shared):
    pairs = [
        pair
        for pair in combinations(GROUPS_BY_PRODUCT, 2)
        if squared_cosine_similarity(*pair) >= Fraction(least) ** 2
    ]
    expected = [(*pair, *score(*pair)) for pair in pairs if score(*pair)[0] >= shared]
    assert_rows_equal(find_strong_pairs(purchases, float(least), shared), expected)


def test_frequent_itemsets_fully_count_oversized_orders(purchases):
    counts = Counter(
        ids
        for basket in GROUPS.values()
        for size in (2, 3, 4)
        for ids in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), count)
        for ids, count in counts.items()
        if count >= 4
    ]
    assert_rows_equal(
        baskets.find_frequent_itemsets(purchases.toDF("order_id", "product_id"), 4, 4),
        expected,
    )


def test_association_rules_fully_count_oversized_orders(purchases):
    total = len(GROUPS)
    expected = [
        (
            a,
            b,
            n,
            n / total,
            n / len(GROUPS_BY_PRODUCT[a]),
            n * total / len(GROUPS_BY_PRODUCT[a]) / len(GROUPS_BY_PRODUCT[b]),
        )
        for a in GROUPS_BY_PRODUCT
        for b in GROUPS_BY_PRODUCT
        if a != b and (n := score(a, b)[0]) >= 3
    ]
    assert_rows_equal(
        baskets.compute_association_rules(purchases.toDF("order_id", "product_id")),
        expected,
    )


def test_exact_similarity_ties_are_broken_by_lowest_id(spark):
    buyers = defaultdict(list, {0: [1, 2, 3]})
    for product, overlap in enumerate([3, 1, 2, 3, 1], start=1):
        buyers[product] = [
            *range(1, overlap + 1),
            *range(100 * product, 100 * product + 2 * overlap**2 - overlap),
        ]
    purchases_df = spark.createDataFrame(
        [(n, p) for p in buyers for n in buyers[p]], "customer_id long, product_id long"
    )
    assert collect_sorted_rows(
        similarity.find_similar_products(purchases_df, 0, 5), "rank", "product_id"
    ) == [(n, n) for n in range(1, 6)]
    with pytest.raises(ProductLookupError):
        similarity.find_similar_products(purchases_df, 6, 5)


@pytest.mark.parametrize("scale", [1, 0.5, 10**15 + 1])
def test_weighted_similarity_matches_dense_cosine(spark, scale):
    dense = np.random.default_rng(0).integers(-2, 3, size=(6, 9))
    dense[:, 7], dense[:, 8] = 3 * dense[:, 0], 0
    customers, products = np.indices(dense.shape)
    cells_df = create_df_from_columns(
        spark,
        customer_id=customers.ravel(),
        product_id=products.ravel(),
        units=dense.ravel() * scale,
    )
    dot_products = (dense.T @ dense).tolist()
    pairs = [(a, b) for a, b in combinations(range(9), 2) if dot_products[a][b]]
    expected = [
        (a, b, dot_products[a][b] / math.sqrt(dot_products[a][a] * dot_products[b][b]))
        for a, b in pairs
    ]
    assert (0, 7, 1.0) in expected
    assert_rows_equal(
        similarity.compute_weighted_similarity(cells_df, "units"), expected
    )


def test_identical_buyers_give_similarity_one_with_string_ids(spark):
    purchases_df = create_df_from_columns(
        spark, customer_id=["x", "x", "y", "y"], product_id=["b", "a", "a", "b"]
    )
    assert_rows_equal(
        similarity.find_nearest_neighbours(purchases_df, 1),
        [("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0)],
    )


def test_rank_from_scores_excludes_target_product(spark):
    scores_df = create_df_from_columns(
        spark,
        product_id=[5, 4, 5, 4],
        other_product_id=[5, 5, 6, 7],
        similarity=[1.0, 0.3, 0.9, 0.5],
    )
    names_df = create_df_from_columns(spark, id=[4, 6], name=["Oar", "Pump"])
    products_df = create_df_from_columns(spark, product_id=[4, 5, 6, 7])
    ranking_df = similarity.rank_from_scores(
        scores_df, products_df, create_df_from_columns(spark, product_id=[5]), 9
    )
    named_df = with_product_names(
        ranking_df.drop("product_id"), names_df, "other_product_id", "product_name"
    )
    assert_rows_equal(
        named_df, [(1, 6, "Pump", 0.9), (2, 4, "Oar", 0.3), (3, 7, None, 0.0)]
    )


def test_neighbours_are_exact_when_oversized_groups_exceed_bitmask_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "GIANT_SIZE", 10)
    interactions = np.random.default_rng(0).random((70, 900)) < 0.03
    customers, products = np.nonzero(interactions)
    cooccurrence = interactions.T.astype(int) @ interactions
    scores = (
        cooccurrence**2 / np.maximum(cooccurrence.diagonal(), 1) * (1 - np.eye(900))
    )
    top_neighbours = np.argsort(-scores, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (a, rank, b)
        for a in range(900)
        for rank, b in enumerate(top_neighbours[a], 1)
        if scores[a, b]
    ]
    neighbours_df = similarity.find_nearest_neighbours(
        create_df_from_columns(spark, customer_id=customers, product_id=products), 3
    )
    assert_rows_equal(
        neighbours_df.select("product_id", "rank", "other_product_id"), expected
    )


def test_purchase_matrix_is_binary_and_zero_filled(spark):
    df = create_df_from_columns(
        spark,
        customer_id=[7, 7, 7, 8, None],
        product_id=[3, 3, 4, 4, 5],
        purchased=[1] * 5,
    )
    pivot_columns = ("customer_id", "product_id", "purchased")
    wide_df = matrix.pivot_block(
        matrix.get_top_left_block(matrix.build_matrix_cells(df), *pivot_columns),
        *pivot_columns,
    )
    assert wide_df.columns == ["customer_id", "3", "4"]
    assert_rows_equal(wide_df, [(7, 1, 1), (8, 0, 1)])
    with pytest.raises(MissingColumnsError, match="customer_id, purchased"):
        matrix.build_matrix_cells(df.select("product_id"))


def test_catalog_keeps_min_name_per_product(spark):
    df = create_df_from_columns(
        spark, product_id=[1, 1, 2], product_name=["b", "a", None]
    )
    assert_rows_equal(matrix.build_product_catalog(df), [(1, "a"), (2, None)])
