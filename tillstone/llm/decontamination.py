"""Detect benchmark contamination in documents.

Each document is scanned word by word with sliding windows sized to the benchmark items. An inverted index of the
items' rarest shingles returns every candidate item for a window. If a Hamming radius is given, the window's SimHash is
instead looked up in multi-index hash tables that return every item of that length within the radius. Each candidate
is then verified by its exact weighted-shingle similarity. Matching ignores case, punctuation and spacing.

A window is fingerprinted only if its total shingle weight is high enough for some item to pass verification. This
pruning eliminates nearly all of the work without affecting the results.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm import hamming
from tillstone.llm.features import Vocabulary, rolling_hashes, hash_words
from tillstone.llm.tasks import apply_row_udf
from tillstone.operators.joins import skew_join, union_all
from tillstone.sources.scratch import materialize

# Shingles per broadcast index. Larger benchmarks are sharded, and the corpus is scanned once per shard.
MAX_SHINGLES_PER_INDEX = 2_000_000

_WORD_BATCH_SIZE = 2**13
_WINDOW_BATCH_SIZE = 2**10
_FLOAT_TOLERANCE = 1e-9
_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double, distance: int, first_word: bigint, n_words: bigint>>"


@dataclass(frozen=True)
class MatchRules:
    """Criteria for reporting a window as a leak of a benchmark item.

    Their fingerprints must differ in at most ``max_distance`` bits, and their shared shingles must make up at least
    ``min_similarity`` of the item's weight. Shingles are IDF-weighted across items, so quoting a task's boilerplate
    does not count as a leak. By default any distance is accepted, since a smaller radius misses some partial quotes
    that meet the similarity threshold. ``blocks`` only affects the performance of radius searches.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = hamming.FINGERPRINT_BITS
    blocks: int = 6


class Leak(NamedTuple):
    """A document's best-matching window for a benchmark item. ``first_word`` is zero-based."""

    item_id: int | None
    similarity: float
    distance: int
    first_word: int
    n_words: int


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class HammingIndex:
    """Multi-index hash tables for Hamming radius search among fingerprints of items with the same size."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        sizes: np.ndarray,
        max_distance: int,
        n_segments: int,
    ):
        self._fingerprints = fingerprints
        self._sizes = sizes
        self._max_distance = max_distance
        self._tables = []
        for segment in hamming.build_segments(max_distance, n_segments):
            keys = self._keys(fingerprints, sizes, segment.mask)
            order = np.argsort(keys)
            bucket_keys = Vocabulary(keys)
            bounds = np.append(
                np.searchsorted(keys[order], bucket_keys.hashes), len(keys)
            )
            self._tables.append(
                (
                    segment.mask,
                    np.array(segment.flips, np.uint64),
                    bucket_keys,
                    bounds,
                    order,
                )
            )

    @staticmethod
    def _keys(fingerprints: np.ndarray, sizes: np.ndarray, mask: int) -> np.ndarray:
        values = (fingerprints & np.uint64(mask)) // np.uint64(mask & -mask)
        return rolling_hashes(
            np.column_stack([values, sizes.astype(np.uint64)]).ravel(), [2]
        )[0][::2].copy()

    def near(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (query position, index position, Hamming distance) for each same-size match within the radius."""
        matches = set()
        for mask, flips, bucket_keys, bounds, order in self._tables:
            probes = (fingerprints[:, None] ^ flips).ravel()
            hits, buckets = bucket_keys.find(
                self._keys(probes, np.repeat(sizes, len(flips)), mask)
            )
            lengths = bounds[buckets + 1] - bounds[buckets]
            query_idx = np.repeat(hits // len(flips), lengths)
            item_idx = order[_concat_ranges(bounds[buckets], lengths)]
            distances = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[item_idx]
            )
            is_match = (distances <= self._max_distance) & (
                sizes[query_idx] == self._sizes[item_idx]
            )
            matches.update(
                zip(
                    query_idx[is_match].tolist(),
                    item_idx[is_match].tolist(),
                    distances[is_match].tolist(),
                )
            )
        return matches


class RareShingleIndex:
    """Inverted index of each item's highest-weight shingles, enough that any match must contain at least one."""

    def __init__(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        min_similarity: float,
    ):
        sizes = np.diff(bounds)
        items = np.repeat(np.arange(len(sizes)), sizes)
        # Prefix filter: the top shingles' share of an item's weight is at least their share of its shingle count.
        prefix_lengths = np.minimum(
            (sizes * (1 - min_similarity + 2 * _FLOAT_TOLERANCE)).astype(int) + 1, sizes
        )
        rare_idx = np.lexsort((-weights, items))[
            _concat_ranges(bounds[:-1], prefix_lengths)
        ]
        rare_idx = rare_idx[np.argsort(shingles[rare_idx])]
        self._shingles = shingles[rare_idx]
        self._items = items[rare_idx]

    def items_with(self, shingles: np.ndarray) -> np.ndarray:
        """Return the positions of the items indexed under any of the given shingles."""
        starts, ends = (
            np.searchsorted(self._shingles, np.unique(shingles), side)
            for side in ("left", "right")
        )
        return np.unique(self._items[_concat_ranges(starts, ends - starts)])


class BenchmarkIndex:
    """Search index for one bounded benchmark shard, broadcast to executors."""

    def __init__(self, items: pa.Table, rules: MatchRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        shingles = items["shingles"].combine_chunks()
        hashes, weights = (field.to_numpy() for field in shingles.flatten().flatten())
        self._vocabulary = Vocabulary(hashes)
        self._bounds = shingles.offsets.to_numpy()
        self._item_shingles = self._vocabulary.find(hashes)[1]
        self._weights = np.zeros(len(self._vocabulary))
        self._weights[self._item_shingles] = weights
        self._item_weights = np.add.reduceat(weights, self._bounds[:-1])

        sizes = items["n_words"].to_numpy()
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._item_sizes = sizes
        self._fingerprints = fingerprints
        if rules.max_distance < hamming.FINGERPRINT_BITS:
            self._lookup = HammingIndex(
                fingerprints, sizes, rules.max_distance, rules.blocks
            )
        else:
            self._lookup = RareShingleIndex(
                self._item_shingles, weights, self._bounds, rules.min_similarity
            )
        self._sizes, size_idx = np.unique(sizes, return_inverse=True)
        self._least_weights = np.full(len(self._sizes), np.inf)
        np.minimum.at(
            self._least_weights,
            size_idx,
            self._item_weights * (rules.min_similarity - 2 * _FLOAT_TOLERANCE),
        )

    def leaks(self, text: str | None) -> list[Leak]:
        """Return the most similar window for each item found in the text. Ties resolve to the earliest window."""
        words, best_by_item = hash_words(text), {}
        for offset in range(0, len(words) if self._item_ids else 0, _WORD_BATCH_SIZE):
            chunk = words[offset : offset + _WORD_BATCH_SIZE + self._sizes[-1]]
            for item, leak in self._verified_windows(chunk, len(words)):
                if (
                    item not in best_by_item
                    or leak.similarity > best_by_item[item].similarity
                ):
                    best_by_item[item] = leak._replace(
                        first_word=offset + leak.first_word
                    )
        return list(best_by_item.values())

    def _verified_windows(
        self, words: np.ndarray, total_words: int
    ) -> Iterator[tuple[int, Leak]]:
        """Yield (item, leak) pairs in window order. A text shorter than an item is treated as a single window."""
        width = self._rules.shingle_words
        shingles = rolling_hashes(words, [width])[0]
        positions, shingle_ids = self._vocabulary.find(shingles)
        eligible_idx = np.flatnonzero(
            self._least_weights <= self._weights[shingle_ids].sum()
        )
        if not len(eligible_idx):
            return
        cumulative_weights = np.zeros(len(shingles) + 1)
        cumulative_weights[positions + 1] = self._weights[shingle_ids]
        cumulative_weights = np.cumsum(cumulative_weights)
        starts = []
        for size, min_weight in zip(
            self._sizes[eligible_idx], self._least_weights[eligible_idx]
        ):
            span = min(size, total_words) - width + 1
            starts.append(
                np.flatnonzero(
                    cumulative_weights[span:] - cumulative_weights[:-span] >= min_weight
                )
            )
        sizes = np.repeat(self._sizes[eligible_idx], list(map(len, starts)))
        starts = np.concatenate(starts)
        ends = starts + np.minimum(sizes, total_words)
        spans = np.searchsorted(positions, np.column_stack([starts, ends - width + 1]))

        for window, item, distance in self._candidates(
            words, starts, ends, sizes, shingle_ids, spans
        ):
            span_start, span_end = spans[window]
            similarity = self._similarity(shingle_ids[span_start:span_end], item)
            if similarity >= self._rules.min_similarity - _FLOAT_TOLERANCE:
                n_words = int(ends[window] - starts[window])
                yield item, Leak(
                    self._item_ids[item],
                    similarity,
                    distance,
                    int(starts[window]),
                    n_words,
                )

    def _candidates(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sizes: np.ndarray,
        shingle_ids: np.ndarray,
        spans: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window, item, Hamming distance) for each candidate pair of the same size.

        ``spans`` holds the start and end offsets of each window's shingles in ``shingle_ids``.
        """
        if not len(starts):
            return
        offset = starts.min()
        bits = hamming.unpack(words[offset : ends.max()])
        cumulative_counts = np.cumulative_sum(
            bits, axis=0, dtype=np.int32, include_initial=True
        )
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            bit_counts = (
                cumulative_counts[ends[batch] - offset]
                - cumulative_counts[starts[batch] - offset]
            )
            fingerprints = hamming.majority_vote(
                bit_counts, ends[batch] - starts[batch]
            )
            if isinstance(self._lookup, HammingIndex):
                candidates = self._lookup.near(fingerprints, sizes[batch])
            else:
                candidates = self._at_any_distance(
                    fingerprints, sizes[batch], shingle_ids, spans[batch]
                )
            for window, item, distance in sorted(candidates):
                yield batch_start + window, item, distance

    def _at_any_distance(
        self,
        fingerprints: np.ndarray,
        sizes: np.ndarray,
        shingle_ids: np.ndarray,
        spans: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (window, item, Hamming distance) for same-size pairs with enough weighted shingle overlap."""
        items = self._lookup.items_with(shingle_ids)
        for item in items[np.isin(self._item_sizes[items], sizes)].tolist():
            item_shingles = self._item_shingles[
                self._bounds[item] : self._bounds[item + 1]
            ]
            cumulative_weights = np.cumulative_sum(
                self._weights[shingle_ids] * np.isin(shingle_ids, item_shingles),
                include_initial=True,
            )
            overlap_ratios = (
                cumulative_weights[spans[:, 1]] - cumulative_weights[spans[:, 0]]
            ) / self._item_weights[item]
            is_candidate = (sizes == self._item_sizes[item]) & (
                overlap_ratios >= self._rules.min_similarity - 2 * _FLOAT_TOLERANCE
            )
            for window in np.flatnonzero(is_candidate).tolist():
                yield window, item, int(
                    fingerprints[window] ^ self._fingerprints[item]
                ).bit_count()

    def _similarity(self, window_shingles: np.ndarray, item: int) -> float:
        item_shingles = self._item_shingles[self._bounds[item] : self._bounds[item + 1]]
        shared = Counter(item_shingles.tolist()) & Counter(window_shingles.tolist())
        return math.fsum(self._weights[list(shared.elements())]) / math.fsum(
            self._weights[item_shingles]
        )


def _extract_item_features(
    text: str | None, shingle_words: int
) -> tuple[int, int, np.ndarray]:
    words = hash_words(text)
    fingerprint = hamming.majority_vote(
        hamming.unpack(words).sum(axis=0, dtype=np.int64), len(words)
    )
    return (
        len(words),
        fingerprint.view(np.int64).item(),
        rolling_hashes(words, [shingle_words])[0].view(np.int64),
    )


def _build_leak_columns(
    benchmark: DataFrame, rules: MatchRules, index_shingles: int
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing its leaks in ``text``. There is always at least one shard."""
    if rules.shingle_words < 1 or not 0 < rules.min_similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    schema = "struct<n_words: bigint, fingerprint: bigint, shingles: array<bigint>>"
    features = apply_row_udf(
        partial(_extract_item_features, shingle_words=rules.shingle_words),
        schema,
        "text",
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), features.alias("item")
    ).select("item_id", "item.*")
    items = (
        materialize(items.distinct())
        .filter("size(shingles) > 0")
        .withColumn("wording", F.xxhash64("shingles"))
    )
    n_distinct_texts, n_shingles = items.agg(
        F.count_distinct("wording"), F.sum(F.size("shingles"))
    ).first()
    n_shards = math.ceil((n_shingles or 1) / index_shingles)

    shingles = items.withColumn("shingle", F.explode("shingles")).drop("shingles")
    weights = shingles.groupBy("shingle").agg(
        F.log1p(n_distinct_texts / F.count_distinct("wording")).alias("weight")
    )
    weighted_items = materialize(
        skew_join(shingles, weights, "shingle")
        .groupBy("item_id", "wording", "n_words", "fingerprint")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
                "shingles"
            )
        )
    )
    for shard in range(n_shards):
        shard_items = weighted_items.filter(
            F.pmod(F.xxhash64("item_id", "wording"), F.lit(n_shards)) == shard
        )
        index = benchmark.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard_items.toArrow(), rules)
        )
        yield apply_row_udf(
            lambda text, index=index: index.value.leaks(text), _LEAKS_SCHEMA, "text"
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_shingles: int = MAX_SHINGLES_PER_INDEX,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Returns ``doc_id`` and the ``Leak`` fields for each matching document row and item.

    Document text is never shuffled. Documents and items shorter than one shingle, including null and empty ones,
    never match. Items are deduplicated, but documents are not. Null ids are passed through. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    leak_columns = _build_leak_columns(benchmark, rules, index_shingles)
    return union_all(
        documents.select("doc_id", F.inline(leaks)) for leaks in leak_columns
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_leaks`` and the maximum ``similarity``.

    Rows with the same id, including null, are treated as one document. Clean documents have a similarity of 0.
    """
    leaks = find_leaks(documents, benchmark, rules).select("doc_id", "similarity")
    return (
        leaks.unionByName(documents.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("similarity") > 0).alias("contaminated"),
            F.count("similarity").alias("n_leaks"),
            F.coalesce(F.max("similarity"), F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    index_shingles: int = MAX_SHINGLES_PER_INDEX,
) -> DataFrame:
    """Drop rows whose ``text`` contains a leak as defined by ``find_leaks``, leaving the other rows unchanged."""
    for shard, leaks in enumerate(
        _build_leak_columns(benchmark, rules, index_shingles)
    ):
        # Materialize the remaining rows between shards so that no task holds two indexes.
        documents = (materialize(documents) if shard else documents).filter(
            F.size(leaks) == 0
        )
    return documents
