"""Find products with similar names and descriptions without an all-pairs comparison.

Products are sorted by a weighted MinHash of their words, as in an LSH forest (Bawa, Condie and Ganesan, 2005), which
tends to place similar products close together, and are compared within bounded windows. More sort orders are generated
until the top-k lists of a sample are nearly as good as the exact ones. A sort's cost is independent of word frequency.

Each sort order shuffles the whole catalogue, so their number must not grow with catalogue size. Rare words therefore
come last in most sort keys, as they would place a product among unrelated ones. Each window is also compared with the
lowest-norm vectors of its surrounding block, which are the best match for many products but sort next to few of them.
"""

import logging
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import top_per_group
from tillstone.operators.sparse import coalesce_batches
from tillstone.sources.scratch import materialize, materialize_step

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger("tillstone")

# Sample size for exact top-k lists. The search stops once nearly all sampled lists approach their exact similarity sum.
SAMPLE_PRODUCTS = 1_000
TARGET_GOOD_LIST_RATIO = 0.985
MIN_SIMILARITY_SUM_RATIO = 0.9

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_SORT_ORDERS_PER_ROUND = 6
_WORDS_IN_SORT_KEY = 16
_VOCABULARY_CHUNK_SIZE = 2_048
_PRODUCTS_PER_TASK = 20_000
_WINDOWS_PER_BLOCK = 32
_RARE_WORD_WINDOW_FRACTION = 1 / 16
_PAIRS_SCHEMA = "product_id bigint, recommended_product_id bigint, similarity double"


def _build_word_vectors(
    products: DataFrame, num_products: int, num_partitions: int
) -> DataFrame:
    """Build IDF vectors for products that share a word: the L2 ``norm`` and shared ``words`` with squared weights."""
    text = F.lower(F.concat_ws(" ", "name", "description"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
    postings = products.select(
        F.col("id").alias("product_id"), F.explode(words).alias("word")
    )
    doc_freqs = postings.groupBy("word").count().filter(F.col("count") < num_products)
    weighted = skew_join(
        postings.dropna(),
        doc_freqs.withColumn("square", F.log(num_products / F.col("count")) ** 2),
        "word",
    )
    shared_words = F.collect_list(
        F.when(F.col("count") > 1, F.struct("word", "square"))
    )
    per_product = (
        weighted.repartition(num_partitions, "product_id")
        .distinct()
        .groupBy("product_id")
    )
    return per_product.agg(
        F.sqrt(F.sum("square")).alias("norm"), shared_words.alias("words")
    ).filter("size(words) > 0")


def _rank_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    by_pair = pairs.repartition("product_id").groupBy(
        "product_id", "recommended_product_id"
    )
    deduplicated = by_pair.agg(F.max("similarity").alias("similarity"))
    return top_per_group(
        deduplicated,
        ["product_id"],
        [F.desc("similarity"), "recommended_product_id"],
        top_k,
    )


def _generate_initial_candidates(
    vectors: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    """Seed each top-k list as fully as possible from the products where each word has the highest normalized weight."""
    postings = vectors.select("product_id", "norm", F.inline("words"))
    top_postings = top_per_group(postings, ["word"], ["norm", "product_id"], top_k + 1)
    posting = F.struct(
        F.col("product_id").alias("recommended_product_id"),
        F.expr("square / norm AS part"),
    )
    top_postings = top_postings.groupBy("word").agg(
        F.collect_list(posting).alias("heads")
    )
    joined = skew_join(
        postings.select("product_id", "word"), top_postings, "word"
    ).repartition(num_partitions, "product_id")
    candidates = joined.select("product_id", F.inline("heads")).filter(
        "product_id != recommended_product_id"
    )
    partial_scores = candidates.groupBy("product_id", "recommended_product_id").agg(
        F.sum("part").alias("part")
    )
    pairs = top_per_group(
        partial_scores,
        ["product_id"],
        [F.desc("part"), "recommended_product_id"],
        top_k,
    )
    candidate_vectors = vectors.toDF(
        "recommended_product_id", "other_norm", "other_words"
    )
    dot_product = F.aggregate(
        F.array_intersect("words", "other_words"),
        F.lit(0.0),
        lambda acc, word: acc + word.square,
    )
    return skew_join(
        pairs.join(vectors, "product_id"), candidate_vectors, "recommended_product_id"
    ).select(
        "product_id",
        "recommended_product_id",
        (dot_product / F.col("norm") / F.col("other_norm")).alias("similarity"),
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _iter_matrix_chunks(
    vectors: pa.RecordBatch, vocabulary: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the normalized product vectors over ``vocabulary`` as dense matrices, one chunk of columns at a time."""
    words, squared_weights = vectors["words"].flatten().flatten()
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors["words"]))
    weights = np.sqrt(squared_weights.to_numpy()) / vectors["norm"].to_numpy()[rows]
    columns = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    for start in range(0, len(vocabulary), _VOCABULARY_CHUNK_SIZE):
        matrix = np.zeros(
            (len(vectors), min(_VOCABULARY_CHUNK_SIZE, len(vocabulary) - start))
        )
        in_chunk = (start <= columns) & (columns < start + _VOCABULARY_CHUNK_SIZE)
        matrix[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        yield matrix


def _find_top_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, top_k: int, holders: int = 1
) -> pa.RecordBatch:
    """Return each query's most similar candidates, using only words that occur in at least ``holders`` candidates."""
    words, doc_freqs = pc.value_counts(
        candidates["words"].flatten().field("word")
    ).flatten()
    in_queries = pc.is_in(words, queries["words"].flatten().field("word"))
    vocabulary = words.filter(pc.and_(in_queries, pc.greater_equal(doc_freqs, holders)))
    scores = np.zeros((len(queries), len(candidates)))
    for left, right in zip(
        _iter_matrix_chunks(queries, vocabulary),
        _iter_matrix_chunks(candidates, vocabulary),
    ):
        scores += left @ right.T
    query_ids = queries["product_id"].to_numpy()
    candidate_ids = candidates["product_id"].to_numpy()
    scores[query_ids[:, None] == candidate_ids] = 0
    top_indices = np.argpartition(-scores, min(top_k, len(candidates)) - 1, axis=1)[
        :, :top_k
    ]
    rows, positions = np.nonzero(np.take_along_axis(scores, top_indices, axis=1))
    matches = [
        query_ids[rows],
        candidate_ids[top_indices[rows, positions]],
        scores[rows, top_indices[rows, positions]],
    ]
    return pa.record_batch(
        matches, ["product_id", "recommended_product_id", "similarity"]
    )


def _find_window_matches(
    batches: Iterable[pa.RecordBatch], window: int, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each product's top matches from its own window and the lowest-norm vectors in its block of windows."""
    for table in coalesce_batches(
        _slice_batches(batches, window), window * _WINDOWS_PER_BLOCK
    ):
        for block in table.combine_chunks().to_batches():
            ids = block["product_id"].to_numpy()
            low_norm_indices = np.argsort(block["norm"].to_numpy())[:window]
            for start in range(0, len(block), window):
                queries = block.slice(start, window)
                candidate_indices = np.concatenate(
                    [start + np.arange(len(queries)), low_norm_indices]
                )
                candidates = block.take(
                    candidate_indices[
                        np.unique(ids[candidate_indices], return_index=True)[1]
                    ]
                )
                # The candidates include the queries, so a word found in only one candidate cannot link two products.
                yield _find_top_matches(queries, candidates, top_k, holders=2)


def _find_sorted_neighbourhood_matches(
    vectors: DataFrame, num_products: int, first_seed: int, window: int, top_k: int
) -> DataFrame:
    """Return each product's top matches among its neighbours in each sort order of one round.

    In every third sort order, a word counts as rare only if the initial candidates covered all products containing it.
    """
    max_doc_freqs = top_k + 1, window * _RARE_WORD_WINDOW_FRACTION
    top_k_cutoff, window_cutoff = (
        math.log(max(num_products / (freq + 0.5), 1)) ** 2 for freq in max_doc_freqs
    )
    rare_word_cutoff = F.when(F.col("order") % 3 == 0, top_k_cutoff).otherwise(
        window_cutoff
    )

    def compute_weighted_hash(word: Column) -> Column:
        """Hash a word to an exponential variate that is equal across products and tends to fall as weight rises."""
        variate = (
            -F.log((F.pmod(F.xxhash64("order", word.word), F.lit(2**52)) + 1) / 2**52)
            / word.square
        )
        return (
            F.when(word.square > rare_word_cutoff, variate * 2**40)
            .otherwise(variate)
            .cast("float")
        )

    seeds = F.explode(
        F.sequence(F.lit(first_seed), F.lit(first_seed + _SORT_ORDERS_PER_ROUND - 1))
    )
    signature = F.slice(
        F.sort_array(F.transform("words", compute_weighted_hash)), 1, _WORDS_IN_SORT_KEY
    )
    keyed_vectors = vectors.withColumn("order", seeds).withColumn("arrivals", signature)
    sort_key = ["order", "arrivals", F.xxhash64("order", "product_id")]
    sorted_vectors = (
        keyed_vectors.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .select(vectors.columns)
    )
    return sorted_vectors.mapInArrow(
        lambda batches: _find_window_matches(batches, window, top_k), _PAIRS_SCHEMA
    )


def _sample_best_similarity_sums(
    vectors: DataFrame, window: int, top_k: int
) -> DataFrame:
    """Compute the exact top-k similarity sum, ``best``, for each product in a bounded sample."""
    sample = (
        vectors.orderBy(F.xxhash64("product_id"))
        .limit(SAMPLE_PRODUCTS)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    pairs = vectors.mapInArrow(
        lambda batches: (
            _find_top_matches(sample, batch, top_k)
            for batch in _slice_batches(batches, window)
        ),
        _PAIRS_SCHEMA,
    )
    exact_matches = top_per_group(pairs, ["product_id"], [F.desc("similarity")], top_k)
    return exact_matches.groupBy("product_id").agg(F.sum("similarity").alias("best"))


def _compute_good_list_ratio(matches: DataFrame, exact_sums: DataFrame) -> float:
    sums = (
        matches.join(exact_sums, "product_id")
        .groupBy("product_id", "best")
        .agg(F.sum("similarity").alias("found"))
    )
    return sums.select(
        F.avg((F.col("found") >= MIN_SIMILARITY_SUM_RATIO * F.col("best")).cast("int"))
    ).first()[0]


def find_similar_by_content(
    products: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    window: int = 1_024,
    max_rounds: int = 50,
) -> DataFrame:
    """For each product (``id``, ``name``, ``description``), find ``top_k`` that share words with it, or all if fewer.

    A word is a lowercased run of letters and digits. A word found in n of N rows has IDF weight ln(N / n), regardless
    of term frequency. ``similarity`` is the exact cosine similarity; only candidate selection is approximate, and may
    vary between runs. If the sample misses the quality target after ``max_rounds``, a warning logs the ratio reached.

    Null text is treated as empty. Rows with a null id only contribute to the weights, and rows with the same id are
    merged into one product with the union of their words. Empty input produces an empty result.
    """
    num_products = products.count()
    num_partitions = max(
        math.ceil(num_products / _PRODUCTS_PER_TASK),
        products.sparkSession.sparkContext.defaultParallelism,
    )
    vectors = materialize(_build_word_vectors(products, num_products, num_partitions))
    matches = materialize(
        _rank_pairs(_generate_initial_candidates(vectors, top_k, num_partitions), top_k)
    )
    if not matches.isEmpty():
        exact_sums = materialize(_sample_best_similarity_sums(vectors, window, top_k))
        rounds = 0
        while (
            good_ratio := _compute_good_list_ratio(matches, exact_sums)
        ) < TARGET_GOOD_LIST_RATIO and rounds < max_rounds:
            new_matches = _find_sorted_neighbourhood_matches(
                vectors, num_products, rounds * _SORT_ORDERS_PER_ROUND, window, top_k
            )
            matches = materialize_step(
                _rank_pairs(matches.drop("rank").unionByName(new_matches), top_k)
            )
            rounds = rounds + 1
        level = (
            logging.INFO if good_ratio >= TARGET_GOOD_LIST_RATIO else logging.WARNING
        )
        logger.log(
            level,
            "%.1f%% of the sampled lists are good after %d rounds",
            100 * good_ratio,
            rounds,
        )
    return matches.select("product_id", "rank", "recommended_product_id", "similarity")
