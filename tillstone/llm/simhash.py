"""Group near-duplicate documents using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Fingerprints are deduplicated before comparison, so exact duplicates add no comparison cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstone.llm import hamming
from tillstone.llm.features import iter_text_chunks
from tillstone.llm.tasks import apply_row_udf
from tillstone.operators.graphs import contract_to_stars
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import first_per_group
from tillstone.sources.scratch import materialize

SEED = 42

# Maximum number of fingerprints compared per probe. Larger buckets are connected without pairwise comparison.
BUCKET_SIZE = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bitwise majority of its shingles' XXH64 hashes, as a signed integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each time, and tied bits
    are 0. A text shorter than one shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles, words = np.zeros(hamming.FINGERPRINT_BITS, np.int64), 0, []
    for chunk in iter_text_chunks(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += hamming.unpack(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if words and not n_shingles:
        return _to_signed_int64(xxh64_intdigest(b" ".join(words), SEED))
    return _to_signed_int64(hamming.majority_vote(bit_counts, n_shingles).item())


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _long_array_literal(values: list[int]) -> Column:
    return F.from_json(
        F.lit(str([_to_signed_int64(value) for value in values])), "array<bigint>"
    )


def _find_dense_bucket_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Find edges that give the same connected components as all pairs within ``max_distance``, in linear time.

    Two fingerprints are within distance d if and only if the Hamming ball of radius floor(d / 2) around one intersects
    the ball of radius ceil(d / 2) around the other. Each node whose outer ball contains a point is therefore linked
    to the smallest node whose inner ball contains it.
    """
    flips = F.explode(
        _long_array_literal(
            hamming.hamming_ball(
                range(hamming.FINGERPRINT_BITS), max_distance - max_distance // 2
            )
        )
    ).alias("flip")
    outer_points = nodes.select("node", flips).withColumn(
        "point", F.col("node").bitwiseXOR(F.col("flip"))
    )
    inner_points = outer_points.filter(F.bit_count("flip") <= max_distance // 2)
    min_node_per_point = inner_points.groupBy("point").agg(
        F.min("node").alias("neighbour")
    )
    return (
        outer_points.join(min_node_per_point, "point")
        .filter("node != neighbour")
        .select("node", "neighbour")
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find edges (``node``, ``neighbour``) that connect all distinct ``node`` fingerprints within ``max_distance``.

    Each fingerprint is indexed by both of its 32-bit halves, which keeps buckets small even with billions of them.
    Each one then probes the small Hamming balls around its halves, and candidate pairs are verified on all 64 bits.
    """
    segments = hamming.build_segments(max_distance, 2)
    node = F.col("node")
    index = nodes.select(
        "node",
        F.explode(_long_array_literal([segment.mask for segment in segments])).alias(
            "mask"
        ),
    )
    index = index.select(
        node.alias("neighbour"), node.bitwiseAND(F.col("mask")).alias("bucket")
    )
    masks, flips = zip(
        *((segment.mask, flip) for segment in segments for flip in segment.flips)
    )
    probes = (
        nodes.select(
            "node",
            F.inline(
                F.arrays_zip(
                    _long_array_literal(masks).alias("mask"),
                    _long_array_literal(flips).alias("flip"),
                )
            ),
        )
        .withColumn("bucket", node.bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")))
        # Hamming distance is symmetric, so only probe buckets at or below the node's own.
        .filter(F.col("bucket") <= node.bitwiseAND(F.col("mask")))
        .select("node", "bucket")
    )
    dense_buckets = materialize(
        index.groupBy("bucket")
        .count()
        .filter(F.col("count") > bucket_size)
        .select("bucket")
    )
    candidates = skew_join(
        probes, skew_join(index, dense_buckets, "bucket", "left_anti"), "bucket"
    )
    distance = F.bit_count(node.bitwiseXOR(F.col("neighbour")))
    edges = candidates.filter(distance.between(1, max_distance)).select(
        "node", "neighbour"
    )
    if dense_buckets.isEmpty():
        return edges
    dense_nodes = materialize(
        skew_join(probes, dense_buckets, "bucket", "left_semi")
        .select("node")
        .distinct()
    )
    return edges.union(_find_dense_bucket_edges(dense_nodes, max_distance))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash``, ``fingerprint`` and group of each input row (``doc_id``, ``text``).

    A group is a connected component of the graph that links fingerprints at most ``max_distance`` bits apart.
    ``component`` is its minimum fingerprint and ``component_id`` its minimum ``doc_id``. The groups do not depend on
    ``bucket_size``.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. Rows with null or duplicate ids
    are included; ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty
    input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint", "text"
    )
    hashed_docs = materialize(
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), simhash.alias("node")
        )
    )
    nodes = materialize(
        hashed_docs.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    star_edges = contract_to_stars(find_hamming_edges(nodes, max_distance, bucket_size))
    members = nodes.join(star_edges, "node", "left").withColumn(
        "component", F.coalesce("neighbour", "node")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = skew_join(
        members.select("node", "component"), component_ids, "component"
    )
    return skew_join(hashed_docs, node_components, "node").select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        "component",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Null ids rank last, and ties are broken by hash.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    # Join on the id's hash because, unlike the id, it is never null.
    join_keys = ["id_hash", "text_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", id_hash, "text_hash"
    )
    keys_to_keep = (
        groups.groupBy("component")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
        .select(join_keys)
    )
    keyed_docs = documents.select(
        id_hash,
        F.xxhash64("text").alias("text_hash"),
        F.struct(documents["*"]).alias("row"),
    )
    # An inner join reuses the window's shuffle, so text is shuffled only once. A semi join would be pushed below it.
    deduplicated = first_per_group(
        keyed_docs,
        join_keys,
        [F.xxhash64(F.col("row").dropFields("text").cast("string"))],
    )
    return deduplicated.join(keys_to_keep, join_keys).select("row.*")
