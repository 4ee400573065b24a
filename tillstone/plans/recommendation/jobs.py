"""Recommendation jobs based on customer-product interactions.

A customer *purchased* a product if one of its variants is on one of their valid orders. Product similarity is
the cosine similarity of the buyer sets: shared buyers / sqrt(buyers of A * buyers of B).
"""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.defaults import (
    DEFAULT_TOP_K,
    RECOMMENDATION_PRODUCT,
    TEST_END,
    TEST_START,
    VALID_STATUSES,
)
from tillstone.operators import (
    baskets,
    lines,
    matrix,
    products,
    recommendations,
    similarity,
)
from tillstone.operators.checks import validate_sales, require_values
from tillstone.operators.content_similarity import find_similar_by_content
from tillstone.operators.demand import Holdout
from tillstone.operators.groups import symmetrize_pairs
from tillstone.operators.lines import Statuses
from tillstone.operators.strong_pairs import find_strong_pairs
from tillstone.plans.recommendation import saved, stored
from tillstone.plans.report import log_matching_rows
from tillstone.sources.layouts import PURCHASE_COLUMNS
from tillstone.sources.scratch import materialize
from tillstone.sources.store import Replace, TableStore
from tillstone.sources.tables import SalesTables, read_sales, read_table


def _materialize_purchases(sales: SalesTables, statuses: Statuses) -> DataFrame:
    return materialize(lines.get_purchases(sales, statuses))


def _save_as_csv(
    spark: SparkSession, location: str, output: str | None, statuses: Statuses
) -> TableStore:
    store = TableStore(spark, output)
    sales = validate_sales(read_sales(spark, location), PURCHASE_COLUMNS)
    store.commit(
        {saved.INTERACTIONS: saved.build_full_refresh(sales, statuses, "csv")},
        saved.build_commit_metadata(statuses),
    )
    return store


def interactions_dataset(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Build the customer-product interactions dataset, save it as CSV, and return the saved rows.

    ``<output>/interactions`` always resolves to the current files. Also publishes ``interaction_stats``.
    """
    store = _save_as_csv(spark, location, output, statuses)
    store.commit(
        {
            "interaction_stats": Replace(
                matrix.compute_matrix_stats(store.read(saved.INTERACTIONS))
            )
        }
    )
    log_matching_rows(store, "interaction_stats")
    return store.read(saved.INTERACTIONS)


def stored_recommendations(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    count: int = DEFAULT_TOP_K,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Save interactions as CSV, precompute similarities from that CSV alone, and recommend for every product name.

    Use ``store_similarities`` and ``recommend_from_store`` to run the last two steps separately.
    """
    store = _save_as_csv(spark, location, output, statuses)
    stored.publish_product_similarities(store, (store.root / saved.INTERACTIONS).path)
    return stored.get_recommendations(
        store, read_table(spark, location, "products").select("name"), count
    )


def interaction_stats(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return the size and density of the customer-product matrix."""
    return matrix.compute_matrix_stats(
        lines.get_purchases(read_sales(spark, location), statuses)
    )


def user_product_matrix(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return the nonzero cells of the binary customer-product matrix."""
    order_lines = lines.get_order_lines(
        read_sales(spark, location), statuses, order=["customer_id"]
    )
    return matrix.build_matrix_cells(order_lines.withColumn("purchased", F.lit(1)))


def product_catalog(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return the recommender's catalog: all products with at least one buyer."""
    sales = read_sales(spark, location)
    return matrix.build_product_catalog(
        matrix.interactions(lines.get_purchases(sales, statuses), sales.products)
    )


def product_vectors(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return each purchased product as a sparse vector of sorted buyer ids."""
    sales = read_sales(spark, location)
    return matrix.build_product_vectors(
        lines.get_purchases(sales, statuses), sales.products
    )


def product_vector_blocks(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return ``product_vectors`` in blocks of bounded size, for best sellers with too many buyers for one row."""
    return matrix.build_vector_blocks(
        lines.get_purchases(read_sales(spark, location), statuses)
    )


def matrix_preview(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    size: int = matrix.PREVIEW_SIZE,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Return the top-left block of the purchase matrix in long format, and publish it pivoted by product."""
    cells = materialize(user_product_matrix(spark, location, statuses=statuses))
    require_values(cells, "purchased", [0, 1])
    matrix_columns = ("customer_id", "product_id", "purchased")
    block = materialize(matrix.get_top_left_block(cells, *matrix_columns, size))
    TableStore(spark, output).commit(
        {"matrix_preview": Replace(matrix.pivot_block(block, *matrix_columns))}
    )
    return block


def product_similarity(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Compute the cosine similarity of every pair of products that share a buyer."""
    return similarity.compute_product_similarity(
        _materialize_purchases(read_sales(spark, location), statuses)
    )


def similarity_preview(
    spark: SparkSession,
    location: str,
    *,
    size: int = 10,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Return the top-left block of the product similarity matrix, with each score computed over all buyers."""
    purchases = _materialize_purchases(read_sales(spark, location), statuses)
    preview_purchases = purchases.join(
        matrix.get_first_labels(purchases, "product_id", size, "place"),
        "product_id",
        "left_semi",
    )
    cells = materialize(
        symmetrize_pairs(
            similarity.compute_product_similarity(preview_purchases)
        ).distinct()
    )
    return matrix.get_top_left_block(
        cells, "product_id", "other_product_id", "similarity", size
    )


def weighted_product_similarity(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Compute pairwise product similarity, weighting each customer by net units purchased."""
    cells = materialize(lines.sum_units_bought(read_sales(spark, location), statuses))
    return similarity.compute_weighted_similarity(cells, "units")


def approx_similar_pairs(
    spark: SparkSession,
    location: str,
    *,
    min_similarity: float = 0.3,
    min_shared_buyers: int = 2,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Find highly similar product pairs without scoring every pair. Pruning causes no false negatives."""
    return find_strong_pairs(
        _materialize_purchases(read_sales(spark, location), statuses),
        min_similarity,
        min_shared_buyers,
    )


def similar_products(
    spark: SparkSession,
    location: str,
    *,
    product_name: str = RECOMMENDATION_PRODUCT,
    count: int = DEFAULT_TOP_K,
    interactions: str | None = None,
    refresh: bool = False,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Rank the products most similar to the purchased product with the given name.

    Purchases are read from the store at ``interactions``. They are built and saved there first if missing, if saved
    for different statuses, or if ``refresh`` is set. A ``location`` ending in ``.csv`` is read as an interactions
    file, in which case no sales tables are needed. Fails if the name is unknown or ambiguous.
    """
    if location.endswith(".csv"):
        purchases, catalogue = stored.read_interactions(spark, location)
    else:
        store = TableStore(spark, interactions)
        sales = read_sales(spark, location)
        purchases = saved.reuse_or_build(store, sales, statuses, refresh)
        catalogue = sales.products
    target = products.resolve_product(catalogue, product_name, among=purchases)
    ranking = similarity.find_similar_products(purchases, target, count)
    return recommendations.with_product_names(
        ranking, catalogue, "product_id", "product_name"
    ).orderBy("rank")


def catalogue_recommendations(
    spark: SparkSession,
    location: str,
    *,
    count: int = DEFAULT_TOP_K,
    product_ids: Sequence[int] | None = None,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Rank the most similar products for every purchased product, or only for those in ``product_ids``."""
    sales = validate_sales(read_sales(spark, location), PURCHASE_COLUMNS)
    catalogue = products.get_product_names(sales.products)
    targets = (
        None
        if product_ids is None
        else catalogue.filter(F.col("product_id").isin(list(product_ids)))
    )
    return recommendations.recommend_for_products(
        _materialize_purchases(sales, statuses), sales.products, count, targets
    )


def customer_recommendations(
    spark: SparkSession,
    location: str,
    *,
    count: int = DEFAULT_TOP_K,
    neighbours: int = recommendations.NEIGHBOURS_PER_PRODUCT,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Recommend products similar to each customer's purchases, excluding those they already purchased."""
    return recommendations.recommend_for_customers(
        _materialize_purchases(read_sales(spark, location), statuses), count, neighbours
    )


def content_similar_products(
    spark: SparkSession, location: str, *, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find products with a similar name and description for every product, including unsold ones."""
    return find_similar_by_content(read_table(spark, location, "products"), count)


def cold_start_recommendations(
    spark: SparkSession,
    location: str,
    *,
    count: int = DEFAULT_TOP_K,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Recommend category best sellers as a fallback for unsold products, which have no similarity scores."""
    sales = read_sales(spark, location)
    return recommendations.recommend_for_unsold_products(
        lines.get_purchases(sales, statuses), sales.products, count
    )


def recommender_holdout(
    spark: SparkSession,
    location: str,
    *,
    count: int = DEFAULT_TOP_K,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compute the holdout hit rate per rank: how often a product's buyers later purchased its recommendation."""
    first_purchases = materialize(
        lines.get_first_purchases(read_sales(spark, location), statuses)
    )
    return recommendations.compute_holdout_hit_rates(
        first_purchases, Holdout(test_start, test_end), count
    )


def product_families(
    spark: SparkSession,
    location: str,
    *,
    count: int = DEFAULT_TOP_K,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Group products into families: the connected components of the mutual recommendation graph."""
    return recommendations.find_product_families(
        _materialize_purchases(read_sales(spark, location), statuses), count
    )


def purchase_graph_rank(
    spark: SparkSession,
    location: str,
    *,
    product_name: str = RECOMMENDATION_PRODUCT,
    steps: int = 10,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Score every purchased product by personalized PageRank from the named product, even with no shared buyers."""
    sales = read_sales(spark, location)
    seeds = products.get_product_names(
        products.filter_by_name(sales.products, product_name)
    )
    return recommendations.compute_personalized_pagerank(
        _materialize_purchases(sales, statuses), seeds, steps
    )


def basket_pair_rules(
    spark: SparkSession,
    location: str,
    *,
    min_orders: int = baskets.MIN_ORDERS,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compute association rules for product pairs in the same order, with support, confidence and lift."""
    return baskets.compute_association_rules(
        materialize(lines.get_baskets(read_sales(spark, location), statuses)),
        min_orders,
    )


def frequent_product_sets(
    spark: SparkSession,
    location: str,
    *,
    max_size: int = 4,
    min_orders: int = baskets.MIN_ORDERS,
    min_share: float = 0.0001,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Find bundle candidates: frequent itemsets in at least ``min_orders`` orders and ``min_share`` of all orders."""
    order_baskets = materialize(
        lines.get_baskets(read_sales(spark, location), statuses)
    )
    min_support_count = max(
        min_orders,
        math.ceil(Fraction(str(min_share)) * baskets.count_baskets(order_baskets)),
    )
    return baskets.find_frequent_itemsets(order_baskets, min_support_count, max_size)
