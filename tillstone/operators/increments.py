"""Incrementally merge a small batch with a large stored table.

The stored table is only filtered by the batch's keys. Their ranges are pushed down to the scan, so Parquet skips
the row groups and pages outside them. As long as the batch is small enough for Spark to broadcast, the stored
table is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import skew_join
from tillstone.sources.scratch import materialize

# Ids are bucketed into ranges of 2**20. Beyond _MAX_RANGES ranges, keys are too scattered for data skipping to help.
_RANGE_BITS = 20
_MAX_RANGES = 64


def _prune_by_key_range(
    existing: DataFrame, batch: DataFrame, key_col: str
) -> DataFrame:
    """Prune existing rows to the batch's key ranges where possible. Rows with no match in the batch may remain."""
    if {dict(df.dtypes)[key_col] for df in (existing, batch)} != {"bigint"}:
        return existing
    buckets = batch.dropna(subset=key_col).groupBy(F.shiftright(key_col, _RANGE_BITS))
    ranges = buckets.agg(F.min(key_col), F.max(key_col)).take(_MAX_RANGES + 1)
    if len(ranges) > _MAX_RANGES:
        return existing
    conditions = (
        f"{key_col} >= {low}L AND {key_col} <= {high}L" for _, low, high in ranges
    )
    return existing.filter(" OR ".join(conditions) or "false")


def get_matching_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key appears in the batch."""
    return skew_join(
        _prune_by_key_range(existing, batch, keys[0]),
        batch.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def get_new_rows(
    batch: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the existing table."""
    if existing is None:
        return batch
    batch = materialize(batch)
    return batch.join(get_matching_rows(existing, batch, keys), list(keys), "left_anti")


def negate_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate all non-key columns, producing deltas that subtract these rows from a total."""
    return df.withColumns(
        {name: -F.col(name) for name in df.columns if name not in keys}
    )


def apply_deltas(
    existing: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the existing measures and return the totals for the keys in ``deltas``."""
    combined = (
        deltas
        if existing is None
        else deltas.unionByName(get_matching_rows(existing, deltas, keys))
    )
    measures = (field for field in deltas.schema if field.name not in keys)
    return combined.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )
