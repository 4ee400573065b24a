"""Recommendations based on product similarity. See ``similarity`` for the definition of ``purchases``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K
from tillstone.functions.amounts import zero_if_null
from tillstone.operators.demand import Holdout
from tillstone.operators.graphs import label_components
from tillstone.operators.joins import skew_join
from tillstone.operators.neighbour_scores import SCORE_DECIMALS, score_top_candidates
from tillstone.operators.ranking import top_per_group, top_rows
from tillstone.operators.similarity import count_buyers, find_nearest_neighbours
from tillstone.sources.scratch import materialize

NEIGHBOURS_PER_PRODUCT = 20

# Materialize the PageRank scores at this interval to truncate the query plan.
_ITERATIONS_PER_CHECKPOINT = 5


def with_product_names(
    ranking: DataFrame, products: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the product name after ``id_column``. The name is null for ids missing from ``products``."""
    names = products.select(
        F.col("id").alias(id_column), F.col("name").alias(name_column)
    )
    columns = ranking.columns
    columns.insert(columns.index(id_column) + 1, name_column)
    return skew_join(ranking, names, id_column, "left").select(columns)


def recommend_for_products(
    purchases: DataFrame,
    products: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Return similar products with names, padded to ``top_k``, for each purchased product or those in ``targets``."""
    recommendations = find_nearest_neighbours(
        purchases, top_k, targets, fill=True
    ).selectExpr(
        "product_id", "rank", "other_product_id AS recommended_product_id", "similarity"
    )
    return with_product_names(
        recommendations, products, "recommended_product_id", "recommended_name"
    )


def recommend_for_customers(
    purchases: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    neighbour_count: int = NEIGHBOURS_PER_PRODUCT,
) -> DataFrame:
    """Recommend products each customer has not bought, scored by summed similarity to their purchases.

    Scores are compared at nine decimals so that floating-point summation order cannot affect tie-breaking.
    """
    neighbours = find_nearest_neighbours(purchases, neighbour_count).select(
        "product_id", "other_product_id", "similarity"
    )
    scores = score_top_candidates(purchases, neighbours, top_k)
    ranked = top_per_group(
        scores,
        ["customer_id"],
        [F.round("score", SCORE_DECIMALS).desc(), "product_id"],
        top_k,
    )
    return ranked.select("customer_id", "rank", "product_id", "score")


def recommend_for_unsold_products(
    purchases: DataFrame, products: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend the most popular products in each unsold product's category, falling back to overall popularity."""
    catalogue = materialize(
        products.selectExpr("id AS product_id", "category_id").join(
            count_buyers(purchases), "product_id", "left"
        )
    )
    sold = catalogue.filter("buyers IS NOT NULL")
    popularity_order = [F.desc("buyers"), "product_id"]
    entry = F.struct(
        "rank",
        F.col("product_id").alias("recommended_product_id"),
        F.col("buyers").alias("buyer_count"),
    )
    overall_top = top_rows(sold, popularity_order, top_k).select(F.collect_list(entry))
    category_top = top_per_group(sold, ["category_id"], popularity_order, top_k)
    by_category = category_top.groupBy("category_id").agg(
        F.collect_list(entry).alias("entries")
    )
    unsold = skew_join(
        catalogue.filter("buyers IS NULL"), by_category, "category_id", "left"
    ).select(
        "product_id",
        F.coalesce("entries", overall_top.scalar()).alias("list"),
        F.when(F.isnull("entries"), "overall").otherwise("category").alias("source"),
    )
    return unsold.select("product_id", F.inline("list"), "source")


def compute_holdout_hit_rates(
    first_purchases: DataFrame, holdout: Holdout, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute, per rank, how often a product's earlier buyers bought the recommended product in the test months.

    Recommendations use only the training months. Buyers who already had the recommended product are excluded.
    """
    training = first_purchases.filter(holdout.follows()).select(
        "customer_id", "product_id"
    )
    recommendations = find_nearest_neighbours(training, top_k).select(
        "product_id", "rank", "other_product_id"
    )
    outcomes = skew_join(training, recommendations, "product_id").join(
        first_purchases.withColumnRenamed("product_id", "other_product_id"),
        ["customer_id", "other_product_id"],
        "left",
    )
    per_recommendation = outcomes.groupBy("rank", "product_id").agg(
        (F.count("*") - F.count_if(holdout.follows())).alias("offered"),
        F.count_if(holdout.covers()).alias("taken"),
    )
    return per_recommendation.groupBy("rank").agg(
        F.count("*").alias("list_count"),
        F.sum("offered").alias("offers"),
        F.sum("taken").alias("hits"),
        F.try_divide(F.sum("taken"), F.sum("offered")).alias("hit_rate"),
    )


def find_product_families(
    purchases: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Group purchased products into connected components of the mutual nearest-neighbour graph."""
    edge_exprs = [
        "least(product_id, other_product_id) AS node",
        "greatest(product_id, other_product_id) AS neighbour",
    ]
    grouped_edges = (
        find_nearest_neighbours(purchases, top_k)
        .selectExpr(edge_exprs)
        .groupBy("node", "neighbour")
    )
    mutual_edges = grouped_edges.count().filter("count = 2")
    families = label_components(
        purchases.selectExpr("product_id AS node").distinct(), mutual_edges
    )
    return families.toDF("product_id", "family_id", "family_size")


def compute_personalized_pagerank(
    purchases: DataFrame,
    seeds: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute personalized PageRank for every purchased product, starting from the purchased products in ``seeds``.

    Each iteration distributes scores evenly from products to their buyers and on to those buyers' products, with
    a ``restart_prob`` share returning to the seeds. Scores propagate over the bipartite purchase graph, so product
    pairs are never generated. The result is empty if no seed was purchased.
    """
    products = count_buyers(purchases)
    purchased_seeds = materialize(
        products.join(seeds.select("product_id"), "product_id", "left_semi")
    )
    seed_count = purchased_seeds.count()
    initial_scores = purchased_seeds.select(
        "product_id", F.lit(1 / max(seed_count, 1)).alias("score")
    )
    if not seed_count:
        return initial_scores
    customers = purchases.groupBy("customer_id").agg(F.count("*").alias("bought"))
    edges = materialize(
        skew_join(
            skew_join(purchases, products, "product_id"), customers, "customer_id"
        )
    )
    restart_scores = initial_scores.withColumn("score", F.col("score") * restart_prob)

    scores = initial_scores
    for iteration in range(1, iterations + 1):
        by_customer = skew_join(edges, scores, "product_id").groupBy("customer_id")
        customer_scores = by_customer.agg(
            F.sum(F.col("score") / F.col("buyers")).alias("score")
        )
        contributions = skew_join(edges, customer_scores, "customer_id").select(
            "product_id",
            (F.col("score") * (1 - restart_prob) / F.col("bought")).alias("score"),
        )
        scores = (
            contributions.union(restart_scores)
            .groupBy("product_id")
            .agg(F.sum("score").alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return products.join(scores, "product_id", "left").select(
        "product_id", zero_if_null("score").alias("score")
    )
