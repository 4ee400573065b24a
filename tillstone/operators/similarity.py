"""Item-item cosine similarity over the sparse customer-product purchase matrix.

``purchases`` must be unique on ``customer_id`` and ``product_id``. It is scanned several times, so it should be
materialized. The similarity of two products is shared buyers / sqrt(buyers * other buyers). Products with no
buyer in common score 0 and are never paired. All results are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tillstone.errors import ProductLookupError
from tillstone.functions.amounts import integer_divide
from tillstone.operators.groups import (
    MASK_BITS,
    Giants,
    with_other_prefix,
    symmetrize_pairs,
)
from tillstone.operators.joins import skew_join, union_all
from tillstone.operators.mask_search import find_top_candidates_by_mask
from tillstone.operators.ranking import top_per_group, top_rows
from tillstone.operators.shortlists import build_shortlists
from tillstone.operators.tiles import shared_buyers
from tillstone.sources.scratch import materialize

_CUSTOMER_KEY = ["customer_id"]
_PAIR_ID_COLUMNS = ["product_id", "other_product_id"]
PRODUCT_PAIR_COLUMNS = ["product_id", "buyers", "other_product_id", "other_buyers"]

# Target sets up to this size are broadcast, so stored scores can be filtered without a shuffle.
SMALL_TARGET_SET_SIZE = 1_000


def cosine_similarity() -> Column:
    """Compute a pair's ``similarity`` from its ``shared_buyers``, ``buyers`` and ``other_buyers``."""
    norm_product = F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    return (F.col("shared_buyers") / norm_product).alias("similarity")


def stable_cosine_similarity() -> Column:
    """Compute ``cosine_similarity`` so that mathematically equal values are bit-identical, for storage and sorting."""
    shared_squared = F.col("shared_buyers").cast("double") * F.col("shared_buyers")
    return F.sqrt(
        shared_squared / (F.col("buyers").cast("double") * F.col("other_buyers"))
    ).alias("similarity")


def order_by_similarity_desc() -> list[Column]:
    """Return sort keys for one product's partners: descending similarity, with exact ties broken by id.

    Square roots would introduce rounding differences between equal similarities. The squared ratio sorts the same
    way, and computing it from an integer quotient and a remainder gives identical values for equal ratios.
    """
    shared_squared = F.col("shared_buyers") * F.col("shared_buyers")
    other_buyers = F.col("other_buyers")
    return [
        (
            integer_divide(shared_squared, other_buyers)
            + shared_squared % other_buyers / other_buyers
        ).desc(),
        F.asc("other_product_id"),
    ]


def count_buyers(purchases: DataFrame) -> DataFrame:
    """Count the ``buyers`` of each purchased product."""
    return purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))


def canonicalize_pair_ids() -> list[Column]:
    """Return a pair's ``product_id`` and ``other_product_id`` with the lower id first."""
    id_columns = ["product_id", "other_product_id"]
    return [
        F.least(*id_columns).alias("product_id"),
        F.greatest(*id_columns).alias("other_product_id"),
    ]


def compute_product_similarity(
    purchases: DataFrame, score: Column | None = None
) -> DataFrame:
    """Score every pair with a shared buyer, lower id first, including self-pairs."""
    products = Giants("customer_id").summarize_products(purchases, "buyers")
    enriched_purchases = skew_join(
        purchases.select("customer_id", "product_id"), products, "product_id"
    )
    pairs = shared_buyers(enriched_purchases, purchases.count(), once=True)
    self_pairs = products.selectExpr("product_id", "product_id", "buyers", "1D")
    return pairs.select(
        *_PAIR_ID_COLUMNS,
        "shared_buyers",
        cosine_similarity() if score is None else score,
    ).union(self_pairs)


def compute_weighted_similarity(
    interactions: DataFrame, weight_column: str
) -> DataFrame:
    """Compute signed cosine similarity for pairs of distinct products with a nonzero dot product, lower id first.

    ``interactions`` has one numeric ``weight_column`` value per customer and product. Decimals are scaled to
    integers so that terms that cancel out sum to exactly 0. Scaling does not affect the cosine.
    """
    weight_type = interactions.schema[weight_column].dataType
    if isinstance(weight_type, DecimalType | IntegralType):
        weight = (F.col(weight_column) * 10 ** getattr(weight_type, "scale", 0)).cast(
            "bigint"
        )
    else:
        weight = F.col(weight_column).cast("double")
    entries = interactions.select(
        "customer_id", "product_id", weight.alias("weight")
    ).filter("weight != 0")
    products = entries.groupBy("product_id").agg(
        F.count("*").alias("buyers"),
        F.lit(0).alias("giants"),
        F.sum(F.col("weight") ** 2).alias("square"),
    )
    enriched_entries = skew_join(entries, products, "product_id")
    pairs = shared_buyers(enriched_entries, entries.count(), once=True)
    raw_cosine = F.col("dot") / F.sqrt(F.col("square") * F.col("other_square"))
    similarity = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_cosine))
    return pairs.filter("dot != 0").select(
        *_PAIR_ID_COLUMNS, similarity.alias("similarity")
    )


def find_similar_products(purchases: DataFrame, product_id, count: int) -> DataFrame:
    """Return the ``count`` products most similar to ``product_id``, ranked from 1. May include zero scores."""
    target_buyers = purchases.filter(F.col("product_id") == product_id).select(
        "customer_id"
    )
    buyer_count = target_buyers.count()
    if not buyer_count:
        raise ProductLookupError(f"Nobody has bought product {product_id}")
    other_purchases = with_other_prefix(
        purchases.select("customer_id", "product_id"), keep=_CUSTOMER_KEY
    )
    flagged = skew_join(
        other_purchases,
        target_buyers.withColumn("is_shared", F.lit(True)),
        "customer_id",
        "left",
    )
    overlap_counts = (
        flagged.filter(F.col("other_product_id") != product_id)
        .groupBy("other_product_id")
        .agg(
            F.count("is_shared").alias("shared_buyers"),
            F.count("*").alias("other_buyers"),
        )
    )
    top_products = top_rows(
        overlap_counts, order_by_similarity_desc(), count
    ).withColumn("buyers", F.lit(buyer_count))
    return top_products.select(
        "rank", F.col("other_product_id").alias("product_id"), cosine_similarity()
    )


def rank_from_scores(
    scores: DataFrame, products: DataFrame, targets: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` other products by stored ``similarity`` for each ``product_id`` in ``targets``.

    ``scores`` may hold a pair in either direction. Any of the ``products`` with no stored score for a target
    scores 0 and can pad the results. Ties are broken by ascending id.
    """
    targets = targets.select("product_id").distinct()
    not_self_pair = "product_id != other_product_id"
    pairs = scores.filter(not_self_pair).select(*_PAIR_ID_COLUMNS, "similarity")
    if targets.count() <= SMALL_TARGET_SET_SIZE:
        pairs = symmetrize_pairs(pairs).join(
            F.broadcast(targets), "product_id", "left_semi"
        )
    else:
        pairs = skew_join(
            build_shortlists(pairs, count), targets, "product_id", "left_semi"
        )
    zero_score_pairs = _get_zero_score_candidates(
        targets, products.select("product_id"), count
    ).withColumn("similarity", F.lit(0.0))
    sort_keys = [F.desc("similarity"), "other_product_id"]
    top_stored_pairs = top_per_group(pairs, ["product_id"], sort_keys, count)
    candidates = top_stored_pairs.drop("rank").unionByName(
        zero_score_pairs.filter(not_self_pair)
    )
    grouped = candidates.repartition("product_id").groupBy(
        "product_id", "other_product_id"
    )
    ranked = top_per_group(
        grouped.agg(F.max("similarity").alias("similarity")),
        ["product_id"],
        sort_keys,
        count,
    )
    return ranked.select("product_id", "rank", "other_product_id", "similarity")


def find_nearest_neighbours(
    purchases: DataFrame,
    count: int,
    targets: DataFrame | None = None,
    fill: bool = False,
) -> DataFrame:
    """Return each product's ``count`` nearest neighbours by cosine similarity, ranked from 1.

    ``targets`` restricts the results to its ``product_id`` values, and pair generation to their buyers. With
    ``fill``, short results are padded with products that share no buyer, at similarity 0.

    Hot customers are excluded from pair generation. A product's nearest neighbours either share a regular customer
    with it, or are among the few that ``_find_partners_via_hot_customers`` finds for its set of hot customers.
    """
    hot_customers = Giants.find(purchases, "customer_id", MASK_BITS)
    products = hot_customers.summarize_products(purchases, "buyers")
    if targets is not None:
        target_flags = targets.selectExpr("product_id", "true AS is_target").distinct()
        products = products.join(target_flags, "product_id", "left")
    products = materialize(products)
    regular_purchases = hot_customers.removed_from(
        purchases.select("customer_id", "product_id")
    )
    if targets is not None:
        target_buyers = skew_join(
            regular_purchases, products.filter("is_target"), "product_id", "left_semi"
        ).select(_CUSTOMER_KEY)
        regular_purchases = materialize(
            skew_join(
                regular_purchases, target_buyers.distinct(), _CUSTOMER_KEY, "left_semi"
            )
        )
    enriched_purchases = skew_join(
        regular_purchases, products, "product_id"
    ).withColumnRenamed("is_target", "asks")
    target_products = products if targets is None else products.filter("is_target")
    pairs = shared_buyers(enriched_purchases, regular_purchases.count(), best=count)
    neighbours = top_per_group(pairs, ["product_id"], order_by_similarity_desc(), count)

    extra_candidates = (
        [
            _find_partners_via_hot_customers(
                target_products, products, hot_customers, count
            )
        ]
        if hot_customers.ids
        else []
    )
    if fill:
        buyer_counts = (
            df.select("product_id", "buyers") for df in (target_products, products)
        )
        extra_candidates.append(
            _get_zero_score_candidates(*buyer_counts, count).withColumn(
                "shared_buyers", F.lit(0)
            )
        )
    if extra_candidates:
        candidates = union_all(
            df.select(*PRODUCT_PAIR_COLUMNS, "shared_buyers")
            for df in [neighbours, *extra_candidates]
        )
        deduplicated = (
            candidates.filter("product_id != other_product_id")
            .repartition("product_id")
            .groupBy(*PRODUCT_PAIR_COLUMNS)
            .agg(F.max("shared_buyers").alias("shared_buyers"))
        )
        neighbours = top_per_group(
            deduplicated, ["product_id"], order_by_similarity_desc(), count
        )
    return neighbours.select(
        "product_id", "rank", "other_product_id", "shared_buyers", cosine_similarity()
    )


def _find_partners_via_hot_customers(
    targets: DataFrame, products: DataFrame, hot_customers: Giants, count: int
) -> DataFrame:
    """Return each target product's top partners, counting only hot customers as shared buyers.

    The ranking depends only on a product's bitmask, and among products with the same mask those with the fewest
    buyers score highest. One candidate list per mask is therefore enough, with an extra entry for the self-pair.
    """
    products_with_hot_buyers = products.filter("giants != 0")
    top_per_mask = top_per_group(
        products_with_hot_buyers, ["giants"], ["buyers", "product_id"], count + 1
    ).drop("rank")
    masks = targets.filter("giants != 0").select("giants").distinct()
    max_masks = min(2 ** len(hot_customers.ids), hot_customers.rows)
    candidates = find_top_candidates_by_mask(
        masks,
        with_other_prefix(top_per_mask),
        count + 1,
        max_masks,
        min(max_masks * (count + 1), hot_customers.rows),
    )
    return skew_join(
        targets,
        top_per_group(candidates, ["giants"], order_by_similarity_desc(), count + 1),
        "giants",
    )


def _get_zero_score_candidates(
    targets: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Pair every target with the lowest-id products, since ties at score 0 are broken by ascending id."""
    lowest_id_products = with_other_prefix(
        products.orderBy("product_id").limit(count + 1)
    )
    candidates = lowest_id_products.select(
        F.collect_list(F.struct(*lowest_id_products.columns))
    ).scalar()
    return targets.withColumn("fillers", candidates).select(
        *targets.columns, F.inline("fillers")
    )
