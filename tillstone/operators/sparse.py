"""NumPy and Arrow helpers for multiplying sparse matrix blocks and selecting the top k per row within a task."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of matrix product terms held in memory at a time.
TERMS_AT_ONCE = 200_000


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def factorize_columns(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode columns of the same type as shared zero-based integer codes, in ascending order of value."""
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode("encode")
    codes = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )
    return np.split(codes, np.cumsum([len(column) for column in columns])[:-1])


def iter_matmul_terms(
    rows: np.ndarray, first: np.ndarray, stop: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the terms of a matrix product in chunks of complete rows, sorted by row and column.

    Left entries must be sorted by ``rows``, ascending. Each is paired with the right entries in ``[first, stop)``.
    Each chunk holds the left and right entry indices of every term, and the start offset of each output cell.
    """
    term_counts = stop - first
    num_columns = columns.max(initial=0) + 1
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    chunk_ids = (np.cumsum(term_counts) - term_counts)[row_starts] // TERMS_AT_ONCE
    for start, end in pairwise(
        [*row_starts[np.diff(chunk_ids, prepend=-1) > 0], len(rows)]
    ):
        repeats = term_counts[start:end]
        left_idx = np.repeat(np.arange(start, end), repeats)
        right_idx = np.repeat(
            stop[start:end] - np.cumsum(repeats), repeats
        ) + np.arange(len(left_idx))
        cell_ids = rows[left_idx] * num_columns + columns[right_idx]
        if len(cell_ids):
            sort_idx = np.argsort(cell_ids)
            yield left_idx[sort_idx], right_idx[sort_idx], np.flatnonzero(
                np.diff(cell_ids[sort_idx], prepend=-1)
            )


def top_k_indices(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each row's ``count`` highest scores. Ties are broken by ascending column."""
    candidates = np.arange(len(rows))
    rows = rows - rows.min(initial=np.iinfo(np.int64).max)
    if 0 < (num_buckets := (rows.max(initial=0) + 1) * count) < len(rows):
        # Prune before sorting: the smallest maximum of a row's ``count`` buckets is a lower bound on its top scores.
        bucket_maxima = np.full(num_buckets, -np.inf)
        np.maximum.at(bucket_maxima, rows * count + candidates % count, scores)
        candidates = candidates[
            scores >= bucket_maxima.reshape(-1, count).min(axis=1)[rows]
        ]
    candidates = candidates[
        np.lexsort((columns[candidates], -scores[candidates], rows[candidates]))
    ]
    return candidates[
        np.arange(len(candidates)) - np.searchsorted(rows[candidates], rows[candidates])
        < count
    ]
