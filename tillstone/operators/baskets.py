"""Market basket analysis. ``baskets`` has one row per ``order_id`` and ``product_id``.

Itemsets are extended one product at a time, and only frequent itemsets are extended further (Zaki's Eclat, run
level by level). An itemset is stored as a prefix and a last product, in ascending order of product frequency,
which keeps the groups that share a prefix small.

An itemset that occurs in n orders occurs in at least one order outside the n - 1 largest. Oversized orders are
therefore excluded from candidate generation; their contribution to each count comes from per-product bitmasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.groups import (
    Giants,
    symmetrize_pairs,
    count_shared_groups,
    with_partners,
)
from tillstone.operators.joins import skew_join, union_all
from tillstone.operators.partner_counts import PartnerFilter
from tillstone.sources.scratch import materialize

MIN_ORDERS = 3

_SET_COLUMNS = ("product_ids", "set_size", "order_count")


def count_baskets(baskets: DataFrame) -> int:
    """Return the number of distinct orders in ``baskets``."""
    return baskets.select("order_id").distinct().count()


def _find_frequent_products(baskets: DataFrame, min_orders: int) -> DataFrame:
    """Return the basket rows of frequent products with ``orders`` and the ``giants`` mask, except oversized orders."""
    oversized_orders = Giants.find(baskets, "order_id", limit=min_orders - 1)
    products = oversized_orders.summarize_products(baskets, "orders")
    return skew_join(
        oversized_orders.removed_from(baskets),
        products.filter(F.col("orders") >= min_orders),
        "product_id",
    )


def _find_frequent_extensions(df: DataFrame, min_orders: int) -> DataFrame:
    """Extend each itemset with a more frequent product, keeping those with at least ``min_orders`` shared orders."""
    pairs = count_shared_groups(
        df, "order_id", PartnerFilter("orders", once=True, min_shared=min_orders)
    )
    return pairs.filter(F.col("shared") >= min_orders)


def compute_association_rules(
    baskets: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Compute support, confidence and lift for each ordered product pair found in at least ``min_orders`` orders."""
    candidates = with_partners(
        _find_frequent_products(baskets, min_orders), ["order_id"], ["orders"], baskets
    )
    pairs = _find_frequent_extensions(candidates, min_orders).withColumnRenamed(
        "shared", "pair_orders"
    )
    basket_count = count_baskets(baskets)
    confidence = F.col("pair_orders") / F.col("orders")
    return symmetrize_pairs(pairs).select(
        "product_id",
        "other_product_id",
        "pair_orders",
        (F.col("pair_orders") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("other_orders")).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` products that occur in at least ``min_orders`` orders."""
    if max_size < 2:
        raise ValueError("A set has at least two products")
    occurrences = _find_frequent_products(baskets, min_orders)
    prefix = []
    levels = []
    for size in range(2, max_size + 1):
        candidates = with_partners(
            materialize(occurrences), ["order_id", *prefix], ["orders"]
        )
        frequent = materialize(_find_frequent_extensions(candidates, min_orders))
        product_ids = F.sort_array(
            F.array(*prefix, "product_id", "other_product_id")
        ).cast("array<string>")
        levels.append(
            frequent.select(F.array_join(product_ids, ","), F.lit(size), "shared").toDF(
                *_SET_COLUMNS
            )
        )

        # Match only the frequent extensions back to their orders to build the input for the next level.
        extensions = skew_join(
            candidates, frequent.drop("orders", "giants"), [*prefix, "product_id"]
        )
        occurrences = extensions.filter(
            "array_contains(partners.product_id, other_product_id)"
        ).selectExpr(
            "order_id",
            *prefix,
            f"product_id AS product_{size - 1}",
            "other_product_id AS product_id",
            "other_orders AS orders",
            "giants & other_giants AS giants",
        )
        prefix = [*prefix, f"product_{size - 1}"]
    return union_all(levels)
