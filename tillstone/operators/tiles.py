"""Count shared buyers per product pair using tiled sparse matrix multiplication.

Products are hash-partitioned into blocks, and each pair of blocks (a tile) is processed by one task. A purchase is
therefore shuffled once per block, regardless of how many other purchases its customer made. Each product pair is
fully aggregated within one task, so partial counts are never shuffled and the caller's filters apply in that task.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators import groups
from tillstone.operators.partner_counts import (
    PartnerFilter,
    passes_partner_filter,
    assign_run_ids,
)
from tillstone.operators.sparse import factorize_columns, iter_matmul_terms

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target average number of purchases per product block. Each task holds two blocks.
BLOCK_PURCHASES = 4_000_000

_PURCHASE_FIELDS = ("customer_id", "weight", "asks")


def _compute_dot_products(
    weights: np.ndarray, other: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each segment. Integers are summed exactly, as Python ints if int64 could overflow."""
    if (
        weights.dtype.kind != "f"
        and np.add.reduceat(np.abs(weights.astype(float) * other), segment_starts).max()
        >= 2**62
    ):
        weights = weights.astype(object)
        other = other.astype(object)
    return np.add.reduceat(weights * other, segment_starts).astype(float)


def _generate_tile_pairs(
    vectors: pa.Table, partner_filter: PartnerFilter, order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the filtered pairs with one product from each of a tile's two blocks, which may be the same block."""
    vectors = vectors.sort_by([(name, "ascending") for name in order])
    purchase_arrays = {
        name: pc.list_flatten(vectors[name])
        for name in _PURCHASE_FIELDS
        if name in vectors.column_names
    }
    product_arrays = {
        name: vectors[name].combine_chunks()
        for name in vectors.column_names
        if name not in purchase_arrays
    }
    block_ids, other_block_ids, _ = (
        product_arrays.pop(name).to_numpy() for name in ("block", "visited", "tile")
    )
    vector_idx = np.repeat(
        np.arange(len(vectors), dtype=np.int32),
        pc.list_value_length(vectors["customer_id"]),
    )
    product_codes = assign_run_ids([product_arrays["product_id"]])[vector_idx]
    composite_keys = (
        factorize_columns(purchase_arrays["customer_id"])[0] * len(vectors)
        + product_codes
    )
    is_probe = (
        purchase_arrays["asks"].fill_null(False).to_numpy()
        if "asks" in purchase_arrays
        else True
    )
    weights = (
        purchase_arrays["weight"].to_numpy() if "weight" in purchase_arrays else None
    )

    for left_block, right_block in {
        (block_ids[0], other_block_ids[0]),
        (other_block_ids[0], block_ids[0]),
    }:
        left_entries = np.flatnonzero((block_ids == left_block)[vector_idx] & is_probe)
        right_entries = np.flatnonzero((block_ids == right_block)[vector_idx])
        right_entries = right_entries[np.argsort(composite_keys[right_entries])]
        customer_start = composite_keys[left_entries] - product_codes[left_entries]
        first = np.searchsorted(
            composite_keys[right_entries],
            composite_keys[left_entries] + 1 if partner_filter.once else customer_start,
        )
        stop = np.searchsorted(
            composite_keys[right_entries], customer_start + len(vectors)
        )
        for left_idx, right_idx, pair_starts in iter_matmul_terms(
            product_codes[left_entries], first, stop, product_codes[right_entries]
        ):
            probe_idx = left_entries[left_idx[pair_starts]]
            partner_idx = right_entries[right_idx[pair_starts]]
            not_self_pair = product_codes[probe_idx] != product_codes[partner_idx]
            rows_by_prefix = {
                "": vector_idx[probe_idx[not_self_pair]],
                "other_": vector_idx[partner_idx[not_self_pair]],
            }
            pairs = {
                prefix + name: product_arrays[name].take(rows)
                for prefix, rows in rows_by_prefix.items()
                for name in product_arrays
            }
            pairs["shared"] = pa.array(
                np.diff(pair_starts, append=len(left_idx))[not_self_pair]
            )
            if weights is not None:
                pairs["dot"] = pa.array(
                    _compute_dot_products(
                        weights[left_entries[left_idx]],
                        weights[right_entries[right_idx]],
                        pair_starts,
                    )[not_self_pair]
                )
            yield pa.record_batch(pairs).filter(
                passes_partner_filter(
                    pairs, product_codes[probe_idx[not_self_pair]], partner_filter
                )
            )


def shared_buyers(
    purchases: DataFrame,
    size: int,
    order: Sequence[str] = ("product_id",),
    **filter_options,
) -> DataFrame:
    """Count ``shared_buyers`` for each product pair. The partner's columns are prefixed with ``other_``.

    ``purchases`` has about ``size`` rows, each with its product's ``buyers`` and hot-customer bitmask ``giants``.
    Additional columns are product attributes, except for two optional ones: ``weight`` adds a ``dot`` product to each
    pair, and ``asks`` marks probe rows. Where ``asks`` is false or null, the purchase counts only on the partner side.

    Counts are exact and include hot customers. ``filter_options`` are passed to ``PartnerFilter``; here, ``once`` emits
    each pair only from the product that sorts first by ``order``. Pairs just below ``min_cosine`` may also be returned.
    """
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(size / BLOCK_PURCHASES), math.ceil(math.sqrt(2 * parallelism))
    )
    num_tiles = num_blocks * (num_blocks + 1) // 2
    purchase_columns = [name for name in purchases.columns if name in _PURCHASE_FIELDS]
    product_columns = [
        name for name in purchases.columns if name not in purchase_columns
    ]
    vectors = (
        purchases.withColumn(
            "piece",
            F.pmod(
                F.hash("customer_id"), F.ceil(F.col("buyers") / groups.LISTS_PER_TASK)
            ),
        )
        .repartition(num_tiles, "product_id", "piece")
        .groupBy(*product_columns, "piece")
        .agg(F.collect_list(F.struct(*purchase_columns)).alias("entries"))
        .select(
            *product_columns,
            *(F.col("entries")[name].alias(name) for name in purchase_columns),
        )
    )
    min_block = F.least("block", "visited")
    max_block = F.greatest("block", "visited")
    tiled_vectors = (
        vectors.withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(num_blocks)))
        .withColumn("visited", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("tile", (max_block * (max_block + 1) / 2 + min_block).cast("int"))
    )
    metric_exprs = [
        "0L AS shared",
        *(["0D AS dot"] if "weight" in purchase_columns else []),
    ]
    schema = purchases.selectExpr(
        *product_columns,
        *(f"{name} AS other_{name}" for name in product_columns),
        *metric_exprs,
    ).schema.toNullable()
    partner_filter = PartnerFilter("buyers", **filter_options)

    def multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _generate_tile_pairs(
            pa.Table.from_batches(batches), partner_filter, order
        ):
            yield pairs.select(schema.names)

    pair_counts = (
        tiled_vectors.repartitionById(num_tiles, "tile")
        .groupBy("tile")
        .applyInArrow(multiply_tile, schema)
    )
    total_shared = F.col("shared") + groups.count_shared_hot_groups(
        "giants", "other_giants"
    )
    return pair_counts.withColumn("shared_buyers", total_shared).drop("shared")
