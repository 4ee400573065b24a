"""Find each customer's exact top-k products without scoring every customer-product pair.

Products are split into clusters of nearby vectors, as in a k-d tree. A cluster's bounding box gives an upper bound
on its scores, so the cluster is pruned for customers whose top k it cannot improve (Ram and Gray, "Maximum
Inner-Product Search Using Cone Trees", 2012). Customer blocks are paired with product blocks, so a customer's vector
is shuffled once per block rather than once per product.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K
from tillstone.operators.ranking import top_per_group
from tillstone.parallel import in_tiles

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUSTOMERS_PER_TASK = 100_000
PRODUCTS_PER_TASK = 1_000_000

_MAX_SCORES_PER_BATCH = 2**22


def _cluster_product_vectors(products: np.ndarray) -> list[np.ndarray]:
    """Split row indices into about sqrt(n) clusters of nearby vectors, sorted by descending maximum norm."""
    pending, clusters = [np.arange(len(products))], []
    while pending:
        rows = pending.pop()
        if len(rows) <= math.isqrt(len(products)):
            clusters.append(rows)
            continue
        values = products[rows, np.ptp(products[rows], axis=0).argmax()]
        above_mean = values > values.mean()
        pending += (
            [rows[above_mean], rows[~above_mean]]
            if 0 < above_mean.sum() < len(rows)
            else np.array_split(rows, 2)
        )
    return sorted(
        clusters, key=lambda rows: -np.square(products[rows]).sum(axis=1).max()
    )


def search_block(
    customers: np.ndarray, products: np.ndarray, excluded: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each customer's top ``count`` product indices, their scores, and the number of pairs scored.

    ``excluded`` holds the (customer index, product index) pairs to skip. Short results are padded with -inf scores.
    """
    top_idx = np.zeros((len(customers), count), int)
    top_scores = np.full((len(customers), count), -np.inf)
    clusters, cluster_ids, offsets, num_scored = (
        _cluster_product_vectors(products),
        *np.zeros((2, len(products)), int),
        0,
    )
    for cluster_id, rows in enumerate(clusters):
        cluster_ids[rows], offsets[rows] = cluster_id, np.arange(len(rows))
    excluded = excluded[np.lexsort((excluded[:, 0], cluster_ids[excluded[:, 1]]))]
    excluded_by_cluster = np.split(
        excluded,
        np.searchsorted(cluster_ids[excluded[:, 1]], np.arange(1, len(clusters))),
    )
    positive = np.maximum(customers, 0)
    negative = np.minimum(customers, 0)

    for rows, cluster_excluded in zip(clusters, excluded_by_cluster, strict=True):
        upper_bounds = positive @ products[rows].max(axis=0) + negative @ products[
            rows
        ].min(axis=0)
        active_idx, batch_size = np.flatnonzero(
            upper_bounds > top_scores[:, -1]
        ), _MAX_SCORES_PER_BATCH // len(rows)
        for batch in (
            active_idx[start : start + batch_size]
            for start in range(0, len(active_idx), batch_size)
        ):
            scores = np.hstack([top_scores[batch], customers[batch] @ products[rows].T])
            customer_idx, product_idx = cluster_excluded[
                np.isin(cluster_excluded[:, 0], batch)
            ].T
            scores[
                np.searchsorted(batch, customer_idx), count + offsets[product_idx]
            ] = -np.inf
            candidates = np.hstack(
                [top_idx[batch], np.broadcast_to(rows, (len(batch), len(rows)))]
            )
            top_cols = np.argsort(-scores, axis=1)[:, :count]
            top_idx[batch], top_scores[batch] = (
                np.take_along_axis(arr, top_cols, axis=1)
                for arr in (candidates, scores)
            )
        num_scored += len(active_idx) * len(rows)
    return top_idx, top_scores, num_scored


def _search_tile(customers: pa.Table, products: pa.Table, count: int) -> pa.Table:
    if not len(customers) or not len(products):
        return pa.table({})
    products, purchased = (
        products.sort_by("product_id"),
        customers["owned"].combine_chunks(),
    )
    pairs = np.column_stack(
        [
            pc.list_parent_indices(purchased),
            pc.index_in(purchased.flatten(), products["product_id"]),
        ]
    )
    vectors = (np.stack(table["vector"].to_numpy()) for table in (customers, products))
    top_idx, scores, _ = search_block(
        *vectors, pairs[~np.isnan(pairs[:, 1])].astype(int), count
    )
    rows, ranks = np.nonzero(scores > -np.inf)
    columns = [
        customers["customer_id"].take(rows),
        products["product_id"].take(top_idx[rows, ranks]),
        scores[rows, ranks],
    ]
    return pa.table(columns, ["customer_id", "product_id", "score"])


def recommend_top_products(
    customers: DataFrame,
    products: DataFrame,
    history: DataFrame,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each customer's top ``count`` products by dot product, excluding those in their purchase history."""
    parallelism = customers.sparkSession.sparkContext.defaultParallelism
    num_blocks = (
        max(customers.count() // CUSTOMERS_PER_TASK + 1, parallelism),
        products.count() // PRODUCTS_PER_TASK + 1,
    )
    left_block, right_block = (
        F.pmod(F.hash(key), F.lit(n))
        for key, n in zip(["customer_id", "product_id"], num_blocks)
    )
    grouped_history = history.groupBy("customer_id", right_block.alias("right_block"))
    replicated_customers = customers.withColumn(
        "right_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks[1] - 1)))
    ).join(
        grouped_history.agg(F.collect_list("product_id").alias("owned")),
        ["customer_id", "right_block"],
        "left",
    )
    scores = in_tiles(
        replicated_customers.withColumn("left_block", left_block),
        products.withColumn("right_block", right_block),
        num_blocks,
        lambda left, right: _search_tile(left, right, count),
        history.selectExpr(
            "customer_id", "product_id", "0D AS score"
        ).schema.toNullable(),
    )
    ranked = top_per_group(
        scores, ["customer_id"], [F.desc("score"), "product_id"], count
    )
    return ranked.select("customer_id", "rank", "product_id", "score")
