"""Prune stored similarities to top-k candidates within each partition, before any Spark sort or shuffle."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillstone.operators.sparse import (
    factorize_columns,
    coalesce_batches,
    top_k_indices,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of pairs per input chunk, and the flush threshold for a task's buffered results.
PAIRS_AT_ONCE = 1_000_000


def _accumulate_top_partners(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for pairs in coalesce_batches(batches, PAIRS_AT_ONCE):
        directed_pairs = [
            pa.table(pairs.select(column_order).columns, pairs.column_names)
            for column_order in ([0, 1, 2], [1, 0, 2])
        ]
        candidates = pa.Table.from_batches(
            buffer + pa.concat_tables(directed_pairs).to_batches()
        )
        # Match Spark's descending sort order: NaN first, nulls last.
        scores = np.nan_to_num(
            candidates["similarity"].cast(pa.float64()).fill_null(-np.inf).to_numpy(),
            nan=np.inf,
        )
        top_indices = top_k_indices(
            *factorize_columns(
                candidates["product_id"], candidates["other_product_id"]
            ),
            scores,
            count,
        )
        buffer = candidates.take(top_indices).to_batches()
        if len(top_indices) > PAIRS_AT_ONCE:
            yield from buffer
            buffer = []
    yield from buffer


def build_shortlists(pairs: DataFrame, count: int) -> DataFrame:
    """Return a superset of the top ``count`` partners per ``product_id``, by ``similarity`` then ``other_product_id``.

    Each pair is considered in both directions. Product ids must not be null.
    """
    pairs = pairs.select("product_id", "other_product_id", "similarity")
    return pairs.mapInArrow(
        lambda batches: _accumulate_top_partners(batches, count),
        pairs.schema.toNullable(),
    )
