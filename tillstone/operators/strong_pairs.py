"""Find all product pairs above a similarity threshold without scoring every pair.

Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). The product with
fewer buyers in a pair must share a known minimum number of them. One fewer than that minimum can be deferred
without missing a pair, so each product defers its buyers with the most purchases. Deferred buyers are skipped in
candidate generation and are checked only for pairs that could still reach the threshold with them.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import zero_if_null
from tillstone.operators import groups
from tillstone.operators.groups import (
    Giants,
    with_other_prefix,
    count_shared_hot_groups,
)
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import top_per_group
from tillstone.operators.similarity import (
    PRODUCT_PAIR_COLUMNS,
    cosine_similarity,
    canonicalize_pair_ids,
)
from tillstone.operators.tiles import shared_buyers
from tillstone.parallel import repartition_for_parallelism
from tillstone.sources.scratch import materialize

# Maximum deferred buyers per product. The remaining buyers generate candidates, so the cap loses no pairs.
_MAX_DEFERRED = 100

_PAIR_ORDER_CONDITION = (
    "buyers < other_buyers OR (buyers = other_buyers AND product_id < other_product_id)"
)


@dataclass(frozen=True)
class _Threshold:
    """Minimum similarity and shared buyer count for a pair, compared using exact integer arithmetic."""

    similarity: Fraction
    shared: int

    def is_met(self, shared_count: Column) -> Column:
        scaled_square = (
            shared_count.cast("decimal(12,0)")
            * shared_count
            * self.similarity.denominator**2
        )
        lower_bound = (
            F.col("buyers").cast("decimal(12,0)")
            * F.col("other_buyers")
            * self.similarity.numerator**2
        )
        return (shared_count >= self.shared) & (scaled_square >= lower_bound)

    def is_out_of_reach(self, shared_count: Column) -> Column:
        """Check whether ``shared_count`` falls short of the threshold for all partners with at least as many buyers."""
        below_min_similarity = (
            shared_count * self.similarity.denominator
            < F.col("buyers") * self.similarity.numerator
        )
        return (shared_count < self.shared) | below_min_similarity


def _get_deferred_purchases(
    enriched_purchases: DataFrame, purchases: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Return the purchases that candidate generation can skip. A product's hot customers count as already deferred."""
    heavy_buyers = (
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") > groups.SLICE_SIZE)
    )
    sort_keys = [F.desc("count"), "customer_id"]
    ranked = top_per_group(
        skew_join(enriched_purchases, heavy_buyers, "customer_id"),
        ["product_id"],
        sort_keys,
        _MAX_DEFERRED,
    )
    deferred = ranked.filter(
        threshold.is_out_of_reach(F.col("rank") + F.bit_count("giants"))
    )
    return deferred.select("customer_id", "product_id")


def _find_pairs_via_regular_customers(
    purchases: DataFrame, products: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Find pairs that meet the threshold and share a buyer in ``purchases``, which must exclude hot customers."""
    deferred = materialize(
        _get_deferred_purchases(
            skew_join(purchases, products, "product_id"), purchases, threshold
        )
    )
    deferred_by_product = deferred.groupBy("product_id").agg(
        F.collect_list("customer_id").alias("deferred")
    )
    enriched_purchases = skew_join(
        purchases,
        products.join(deferred_by_product, "product_id", "left"),
        "product_id",
    ).select(
        "customer_id",
        *products.columns,
        zero_if_null(F.array_size("deferred")).alias("uncounted"),
        F.expr("array_contains(deferred, customer_id) IS NOT TRUE AS asks"),
    )
    filter_options = {
        "once": True,
        "min_shared": threshold.shared,
        "min_cosine": float(threshold.similarity),
    }
    partial_counts = shared_buyers(
        enriched_purchases,
        purchases.count(),
        ["buyers", "product_id"],
        **filter_options,
    )
    candidates = partial_counts.filter(
        threshold.is_met(F.col("shared_buyers") + F.col("uncounted"))
    )
    exploded_candidates = skew_join(
        candidates, deferred_by_product, "product_id", "left"
    ).select(
        *PRODUCT_PAIR_COLUMNS,
        F.col("shared_buyers").alias("certain"),
        F.explode_outer("deferred").alias("customer_id"),
    )
    partner_purchases = purchases.selectExpr(
        "customer_id", "product_id AS other_product_id", "true AS bought_both"
    )
    return (
        skew_join(
            exploded_candidates,
            partner_purchases,
            ["customer_id", "other_product_id"],
            "left",
        )
        .groupBy(*PRODUCT_PAIR_COLUMNS)
        .agg((F.max("certain") + F.count("bought_both")).alias("shared_buyers"))
        .filter(threshold.is_met(F.col("shared_buyers")))
    )


def _find_pairs_via_hot_customers(
    products: DataFrame, threshold: _Threshold
) -> DataFrame:
    """Find pairs that meet the threshold through shared hot customers alone.

    This depends only on the two bitmasks and buyer counts, and only counts up to a few dozen can qualify. Products
    are therefore matched to a bounded number of (mask, buyer count) classes, and every joined row meets the threshold.
    """
    hot_buyer_count = F.bit_count("giants")
    eligible = products.filter(
        (hot_buyer_count >= threshold.shared)
        & (
            F.col("buyers") * threshold.similarity.numerator**2
            <= hot_buyer_count * threshold.similarity.denominator**2
        )
    )
    class_keys = ["other_giants", "other_buyers"]
    classes = (
        with_other_prefix(eligible)
        .groupBy(class_keys)
        .agg(F.ceil(F.count("*") / groups.SLICE_SIZE).alias("slices"))
    )
    salted_partners = skew_join(
        with_other_prefix(eligible), classes, class_keys
    ).select(
        *class_keys,
        "other_product_id",
        F.pmod(F.hash("other_product_id"), "slices").alias("slice"),
    )
    replicated_products = (
        eligible.withColumn(
            "classes",
            classes.select(F.collect_list(F.struct(*class_keys, "slices"))).scalar(),
        )
        .select("product_id", "buyers", "giants", F.inline("classes"))
        .withColumn("shared_buyers", count_shared_hot_groups("giants", "other_giants"))
        .filter(
            (F.col("buyers") <= F.col("other_buyers"))
            & threshold.is_met(F.col("shared_buyers"))
        )
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    join_keys = [*class_keys, "slice"]
    pairs = repartition_for_parallelism(replicated_products, join_keys).join(
        repartition_for_parallelism(salted_partners, join_keys), join_keys
    )
    return pairs.filter(_PAIR_ORDER_CONDITION).select(
        *PRODUCT_PAIR_COLUMNS, "shared_buyers"
    )


def find_strong_pairs(
    purchases: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return all pairs that meet both thresholds, lower id first, with exact shared buyer counts and similarity."""
    if min_similarity <= 0 or min_shared < 1:
        raise ValueError("Both minimums must be positive")
    threshold = _Threshold(Fraction(str(min_similarity)), min_shared)
    hot_customers = Giants.find(purchases, "customer_id")
    products = materialize(hot_customers.summarize_products(purchases, "buyers"))
    pairs = _find_pairs_via_regular_customers(
        hot_customers.removed_from(purchases), products, threshold
    )
    if len(hot_customers.ids) >= min_shared:
        pairs = materialize(pairs)
        pairs = pairs.unionByName(
            _find_pairs_via_hot_customers(products, threshold).join(
                pairs, PRODUCT_PAIR_COLUMNS, "left_anti"
            )
        )
    return pairs.select(*canonicalize_pair_ids(), "shared_buyers", cosine_similarity())
