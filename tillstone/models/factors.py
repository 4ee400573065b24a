"""Matrix factorization recommender, trained on binary purchases with implicit-feedback ALS."""

from collections.abc import Mapping

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K
from tillstone.operators.joins import skew_join, union_all
from tillstone.operators.ranking import number_rows, top_per_group
from tillstone.operators.similarity import count_buyers
from tillstone.sources.scratch import get_checkpoint_folder, materialize

DEFAULT_RANK = 8

# Weight of the popularity bias (the share of customers who bought a product) in its scores.
_BIAS_WEIGHT = 1.0

_MIN_ALS_BLOCKS = 4
_PURCHASES_PER_ALS_BLOCK = 2_000_000


def _build_id_mapping(history: DataFrame, key: str) -> DataFrame | None:
    """Map a column's ids to the 32-bit integers that ALS requires, or return None if they already fit."""
    if history.filter(F.col(key).try_cast("int").isNull()).isEmpty():
        return None
    return materialize(number_rows(history.select(key).distinct(), [], [key], "id"))


def fit_factors(
    history: DataFrame, rank: int = DEFAULT_RANK, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Fit a ``vector`` of ``rank`` latent factors for each ``customer_id`` and each ``product_id``.

    Factors are non-negative, so each represents one preference. The last is a popularity bias (the share of
    customers who bought the product), which acts as a fallback for customers with sparse history.
    """
    purchase_count, customer_count = history.agg(
        F.count("*"), F.count_distinct("customer_id")
    ).first()
    if not purchase_count:
        vector = F.array_repeat(F.lit(0.0), rank).alias("vector")
        return history.select("customer_id", vector), history.select(
            "product_id", vector
        )

    id_maps = {
        key: _build_id_mapping(history, key) for key in ("customer_id", "product_id")
    }
    ratings = history.withColumn("rating", F.lit(1.0))
    for key, id_map in id_maps.items():
        if id_map is not None:
            ratings = (
                skew_join(ratings, id_map, key).drop(key).withColumnRenamed("id", key)
            )

    get_checkpoint_folder(history.sparkSession)
    num_blocks = max(_MIN_ALS_BLOCKS, purchase_count // _PURCHASES_PER_ALS_BLOCK)
    model = ALS(
        rank=rank - 1,
        maxIter=6,
        regParam=0.5,
        alpha=4.0,
        implicitPrefs=True,
        nonnegative=True,
        userCol="customer_id",
        itemCol="product_id",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings)

    def restore_ids(key: str, factors: DataFrame) -> DataFrame:
        with_ids = (
            factors.withColumnRenamed("id", key)
            if id_maps[key] is None
            else factors.join(id_maps[key], "id")
        )
        return with_ids.select(
            F.col(key).cast(history.schema[key].dataType),
            F.col("features").cast("array<double>"),
        )

    customers = restore_ids("customer_id", model.userFactors)
    customers = customers.select(
        "customer_id", F.array_append("features", _BIAS_WEIGHT)
    )
    products = restore_ids("product_id", model.itemFactors).join(
        count_buyers(history), "product_id"
    )
    products = products.select(
        "product_id", F.array_append("features", F.col("buyers") / customer_count)
    )
    return materialize(customers.toDF("customer_id", "vector")), materialize(
        products.toDF("product_id", "vector")
    )


def recommend_popular_products(
    history: DataFrame, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the popularity baseline: the ``count`` most popular products that each customer has not bought.

    For a customer who has bought n products, only the overall top n + ``count`` need to be considered.
    """
    popularity = number_rows(
        count_buyers(history), [], [F.desc("buyers"), "product_id"], "place"
    )
    rank_limits = history.groupBy("customer_id").agg(
        (F.count("*") + count).alias("depth")
    )
    candidates = rank_limits.select(
        "customer_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place")
    )
    unpurchased = skew_join(candidates, popularity, "place").join(
        history, ["customer_id", "product_id"], "left_anti"
    )
    return top_per_group(unpurchased, ["customer_id"], ["place"], count).select(
        "customer_id", "rank", "product_id"
    )


def compute_hit_rates(
    recommendations: Mapping[str, DataFrame], history: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute each method's hit rate: the share of customers in ``test_df`` who bought a recommended product.

    Cold-start customers and products (those absent from ``history``) are excluded.
    """
    eligible_purchases = test_df
    for key in ("customer_id", "product_id"):
        eligible_purchases = skew_join(
            eligible_purchases, history.select(key).distinct(), key, "left_semi"
        )

    def evaluate_method(method: str, recommended: DataFrame) -> DataFrame:
        outcomes = eligible_purchases.join(
            recommended, ["customer_id", "product_id"], "left"
        )
        customer_hits = outcomes.groupBy("customer_id").agg(
            (F.count("rank") > 0).alias("is_hit")
        )
        return customer_hits.select(
            F.lit(method).alias("method"),
            F.count("*").alias("testable_customers"),
            F.count_if("is_hit").alias("hits"),
            F.try_divide(F.count_if("is_hit"), F.count("*")).alias("hit_rate"),
        )

    return union_all(
        evaluate_method(method, recommended)
        for method, recommended in recommendations.items()
    )
