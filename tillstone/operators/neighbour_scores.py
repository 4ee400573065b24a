"""Sum neighbour similarities over each customer's purchases, without creating a row per purchase and neighbour.

Customers are hash-partitioned into blocks, and a product's neighbour list is sent once to each block that contains
a purchase of it. The task that scores a block emits only each customer's top candidates.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import skew_join
from tillstone.operators.sparse import (
    factorize_columns,
    top_k_indices,
    iter_matmul_terms,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target average number of purchases per customer block.
BLOCK_PURCHASES = 500_000

# A customer with more purchases than this is spread over all blocks.
CUSTOMER_PURCHASES = 20_000

# Scores are rounded to this many decimal places for comparison.
SCORE_DECIMALS = 9


def _score_block(purchases: pa.Table, neighbours: pa.Table, count: int) -> pa.Table:
    """Return each customer's top ``count`` unpurchased products.

    Customers flagged ``is_split`` keep all their candidates, because their scores are only partial sums.
    """
    purchases = purchases.sort_by("customer_id")
    (customer_codes,), is_split = (
        factorize_columns(purchases["customer_id"]),
        purchases["is_split"].to_numpy(),
    )
    neighbour_ids = pc.list_flatten(neighbours["neighbours"])
    similarities = pc.list_flatten(neighbours["similarities"]).to_numpy()
    purchased_codes, source_codes, neighbour_codes = factorize_columns(
        purchases["product_id"], neighbours["product_id"], neighbour_ids
    )
    num_products = (
        max(purchased_codes.max(initial=0), neighbour_codes.max(initial=0)) + 1
    )
    lengths = pc.list_value_length(neighbours["neighbours"])
    list_starts, list_ends = np.zeros((2, num_products), np.int64)
    list_ends[source_codes] = np.cumsum(lengths.to_numpy())
    list_starts[source_codes] = list_ends[source_codes] - lengths.to_numpy()
    purchased_keys = np.sort(customer_codes * num_products + purchased_codes)

    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for left_idx, right_idx, offsets in iter_matmul_terms(
        customer_codes,
        list_starts[purchased_codes],
        list_ends[purchased_codes],
        neighbour_codes,
    ):
        purchase_idx = left_idx[offsets]
        neighbour_idx = right_idx[offsets]
        scores = np.add.reduceat(similarities[right_idx], offsets)
        candidate_keys = (
            customer_codes[purchase_idx] * num_products + neighbour_codes[neighbour_idx]
        )
        is_new = (
            purchased_keys.take(
                np.searchsorted(purchased_keys, candidate_keys), mode="clip"
            )
            != candidate_keys
        )
        purchase_idx = purchase_idx[is_new]
        neighbour_idx = neighbour_idx[is_new]
        scores = scores[is_new]
        keep_mask = is_split[purchase_idx]
        keep_mask[
            top_k_indices(
                customer_codes[purchase_idx],
                neighbour_codes[neighbour_idx],
                np.floor(scores * 10**SCORE_DECIMALS + 0.5),
                count,
            )
        ] = True
        results.append(
            (purchase_idx[keep_mask], neighbour_idx[keep_mask], scores[keep_mask])
        )
    purchase_idx, neighbour_idx, scores = map(np.concatenate, zip(*results))
    columns = [
        purchases["customer_id"].take(purchase_idx),
        neighbour_ids.take(neighbour_idx),
        scores,
    ]
    return pa.table(columns, ["customer_id", "product_id", "score"])


def score_top_candidates(
    purchases: DataFrame, similarities: DataFrame, count: int
) -> DataFrame:
    """Return a superset of each customer's top ``count`` unpurchased products by ``score``.

    ``similarities`` holds a short neighbour list per ``product_id``, as rows of ``other_product_id`` and
    ``similarity``. A candidate's score is the sum of its similarities across the lists of the customer's purchases.
    """
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(purchases.count() / BLOCK_PURCHASES), parallelism)
    hot_customers = (
        purchases.groupBy("customer_id")
        .count()
        .filter(F.col("count") > CUSTOMER_PURCHASES)
    )
    is_split = F.col("count").isNotNull()
    block_id = F.pmod(
        F.hash("customer_id", F.when(is_split, F.col("product_id"))), F.lit(num_blocks)
    )
    block_purchases = skew_join(purchases, hot_customers, "customer_id", "left").select(
        "customer_id", "product_id", is_split.alias("is_split"), block_id.alias("block")
    )
    neighbours = similarities.groupBy("product_id").agg(
        F.collect_list(F.struct("other_product_id", "similarity")).alias("list")
    )
    block_products = (
        block_purchases.repartition(num_blocks, "product_id", "block")
        .select("product_id", "block")
        .distinct()
    )
    block_neighbours = block_products.join(neighbours, "product_id").selectExpr(
        "block",
        "product_id",
        "list.other_product_id AS neighbours",
        "list.similarity AS similarities",
    )
    # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
    purchase_groups, neighbour_groups = (
        df.toDF(*df.columns).repartitionById(num_blocks, "block").groupBy("block")
        for df in (block_purchases, block_neighbours)
    )
    schema = purchases.selectExpr(
        "customer_id", "product_id", "0D AS score"
    ).schema.toNullable()
    block_scores = purchase_groups.cogroup(neighbour_groups).applyInArrow(
        lambda left, right: _score_block(left, right, count), schema
    )
    scores = block_scores.groupBy("customer_id", "product_id").agg(
        F.sum("score").alias("score")
    )
    return scores.join(
        block_purchases.filter("is_split"), ["customer_id", "product_id"], "left_anti"
    )
