"""Task-local step of a sparse matrix multiplication: aggregate each product's partner lists into pair counts."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tillstone.operators.sparse import top_k_indices

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PartnerFilter:
    """The caller's filter criteria, pushed down so that tasks can prune partners early.

    ``size`` names the column holding a product's group count. ``once`` emits each pair only from the less frequent
    product, breaking ties by lower id. ``best`` is the top-k limit, ranked by cosine similarity and then by id.
    """

    size: str
    once: bool = False
    min_shared: int = 1
    min_cosine: float = 0.0
    best: int | None = None


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def assign_run_ids(columns: Sequence[pa.Array]) -> np.ndarray:
    """Assign a zero-based id to each run of consecutive equal rows."""
    is_boundary = np.any(
        [_to_numpy(pc.not_equal(column[1:], column[:-1])) for column in columns], axis=0
    )
    return np.concatenate([[0], np.cumsum(is_boundary)])


def passes_partner_filter(
    pairs: dict[str, pa.Array], run_ids: np.ndarray, criteria: PartnerFilter
) -> np.ndarray:
    """Return a mask of the pairs that meet ``criteria``. Assumes complete counts, sorted by run and id."""
    size = _to_numpy(pairs[criteria.size])
    other_size = _to_numpy(pairs[f"other_{criteria.size}"])
    shared = _to_numpy(pairs["shared"]) + np.bitwise_count(
        _to_numpy(pairs["giants"]) & _to_numpy(pairs["other_giants"])
    )
    upper_bound = (
        shared + _to_numpy(pairs["uncounted"]) if "uncounted" in pairs else shared
    )
    required_shared = np.floor(
        criteria.min_cosine * np.sqrt(size.astype(float) * other_size)
    )
    mask = upper_bound >= np.maximum(required_shared, criteria.min_shared)
    if criteria.best is not None:
        is_top_k = np.zeros(len(run_ids), bool)
        is_top_k[
            top_k_indices(
                run_ids,
                np.arange(len(run_ids)),
                shared * shared / other_size,
                criteria.best,
            )
        ] = True
        mask &= is_top_k
    return mask


def count_partners(
    batch: pa.RecordBatch, key_columns: Sequence[str], criteria: PartnerFilter
) -> pa.RecordBatch:
    """Count co-occurrences per key and partner in a batch sorted by ``key_columns``.

    The first and last keys may span batches, and a key flagged ``is_split`` may span tasks. Their counts are
    partial, so their pairs are emitted without pruning.
    """
    partner_lists = batch["partners"]
    run_ids = assign_run_ids([batch[name] for name in key_columns])
    partners = {
        field.name: partner_lists.field(field.name).flatten()
        for field in partner_lists.type
    }
    parent_rows = _to_numpy(pc.list_parent_indices(partner_lists.field("product_id")))

    ids = pa.concat_arrays(
        [batch["product_id"], partners["product_id"]]
    ).dictionary_encode()
    codes = _to_numpy(pc.rank(ids.dictionary)).astype(np.int64)[_to_numpy(ids.indices)]
    own_codes = codes[: len(batch)][parent_rows]
    other_codes = codes[len(batch) :]
    size_diff = (
        _to_numpy(partners[criteria.size])
        - _to_numpy(batch[criteria.size])[parent_rows]
    )
    entries = np.flatnonzero(
        (size_diff > 0) | ((size_diff == 0) & (other_codes > own_codes))
        if criteria.once
        else other_codes != own_codes
    )

    pair_keys = (
        run_ids[parent_rows[entries]] * (len(ids.dictionary) + 1) + other_codes[entries]
    )
    sort_order = np.argsort(pair_keys)
    entries = entries[sort_order]
    pair_starts = np.flatnonzero(np.diff(pair_keys[sort_order], prepend=-1))
    first_entry = entries[pair_starts]
    first_row = parent_rows[entries[pair_starts]]
    pairs = {name: batch[name].take(first_row) for name in key_columns}
    pairs |= {
        f"other_{name}": values.take(first_entry) for name, values in partners.items()
    }
    pairs["shared"] = pa.array(np.diff(pair_starts, append=len(entries)))

    is_partial = (
        _to_numpy(batch["is_split"]) | (run_ids == 0) | (run_ids == run_ids[-1])
    )[first_row]
    return pa.record_batch(pairs).filter(
        is_partial | passes_partner_filter(pairs, run_ids[first_row], criteria)
    )
