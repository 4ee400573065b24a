"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute-force results."""

import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_sorted_rows, create_df_from_columns
from tillstone.llm import features, simhash

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("stretch_chars", [1, 7, 10_000])
def test_fingerprints_match_reference_implementation(monkeypatch, stretch_chars):
    monkeypatch.setattr(features, "STRETCH_CHARS", stretch_chars)
    for text in [*EDGE_CASE_TEXTS, "a b c", "a b c d", "a a a a b", prose(0, 300)]:
        assert simhash.fingerprint(text) & ALL_BITS == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 64), (1, 2), (2, 1_000), (2, 2), (3, 20)]
)
def test_hamming_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, bucket_size
):
    rng, nodes = random.Random(0), [0, -1]
    for _ in range(400):
        neighbour = rng.choice(nodes) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        nodes.append(
            rng.choice(
                [neighbour] * 6 + [rng.getrandbits(64), rng.getrandbits(12) << 52]
            )
        )
    nodes = list({(node + 2**63) % 2**64 - 2**63 for node in nodes})
    pairs = [
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    edges = collect_sorted_rows(
        simhash.find_hamming_edges(
            create_df_from_columns(spark, node=nodes), max_distance, bucket_size
        ).distinct()
    )
    assert set(edges) <= set(pairs)
    assert compute_expected_components(nodes, edges) == compute_expected_components(
        nodes, pairs
    )


def test_near_duplicate_groups_are_transitive(spark):
    words = prose(0, 1_500).split()
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 20)] * 300]
    for step in range(40):
        words[step * 30] = "changed"
        texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = compute_expected_components(range(len(fingerprints)), pairs)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in expected.items()
    )
    groups_df = simhash.find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected.items())


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c = (prose(seed, 30) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a.upper()),
        (5, b),
        (2, b),
        (None, c),
        (None, c),
        (9, None),
        (8, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df,
        collect_sorted_rows(documents(spark, [(5, a), (2, b), (None, c), (8, " ")])),
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
