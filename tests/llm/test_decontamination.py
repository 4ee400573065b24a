"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstone.llm import decontamination, hamming
from tillstone.llm.decontamination import HammingIndex, MatchRules
from tillstone.llm.features import hash_words

BOILERPLATE_TEXT = prose(99, 30)
BENCHMARK_ITEMS = [
    *(prose(n, 12 + 7 * n) for n in range(8)),
    *(f"{BOILERPLATE_TEXT} {prose(n, 6)}" for n in range(20, 26)),
]


def create_benchmark_df(spark, texts=BENCHMARK_ITEMS):
    return documents(spark, enumerate(texts), "item_id")


def count_shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(5))))


def fingerprint(words: list[str]) -> int:
    return hamming.majority_vote(
        hamming.unpack(hash_words(" ".join(words))).sum(axis=0, dtype=int), len(words)
    ).item()


def find_leaks_brute_force(text: str, rules: MatchRules):
    doc_frequencies = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in count_shingles(item.split())
    )
    words = text.split()

    def sum_idf_weights(shingle_counts: Counter) -> float:
        return math.fsum(
            math.log1p(len(BENCHMARK_ITEMS) / doc_frequencies[shingle])
            for shingle in shingle_counts.elements()
        )

    for item_id, item in enumerate(map(str.split, BENCHMARK_ITEMS)):
        matches = []
        for start in range(max(len(words) - len(item), 0) + 1):
            window = words[start : start + len(item)]
            similarity = sum_idf_weights(
                count_shingles(item) & count_shingles(window)
            ) / sum_idf_weights(count_shingles(item))
            if similarity >= rules.min_similarity - 1e-9:
                distance = (fingerprint(item) ^ fingerprint(window)).bit_count()
                matches += [(item_id, similarity, distance, start, len(window))] * (
                    distance <= rules.max_distance
                )
        if matches:
            yield max(matches, key=lambda leak: leak[1])


@pytest.mark.parametrize(
    ("max_distance", "blocks"), [(0, 1), (3, 4), (3, 8), (7, 4), (17, 6)]
)
def test_hamming_index_returns_all_fingerprints_within_max_distance(
    max_distance, blocks
):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    sizes = rng.integers(5, 8, size=300)
    flip_masks = [
        sum(
            1 << int(bit)
            for bit in rng.choice(64, n % (max_distance + 3), replace=False)
        )
        for n in range(300)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    matching_pairs = np.argwhere(
        (distances <= max_distance) & (sizes[:, None] == sizes)
    )
    expected = {(a, b, distances[a, b]) for a, b in matching_pairs}
    assert (
        HammingIndex(fingerprints, sizes, max_distance, blocks).near(queries, sizes)
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "index_shingles"),
    [
        (MatchRules(), 10**6),
        (MatchRules(5, 0.5), 150),
        (MatchRules(max_distance=17), 10**6),
        (MatchRules(5, 0.5, 8, 4), 150),
    ],
)
def test_leaks_match_brute_force_regardless_of_benchmark_sharding(
    spark, rules, index_shingles
):
    rng, texts = random.Random(0), []
    for seed in range(100, 190):
        words = rng.choice(BENCHMARK_ITEMS).split()[rng.randrange(3) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            " ".join([prose(seed, seed % 3 * 15), *words, prose(-seed, seed % 2 * 15)])
        )
    expected = [
        (doc_id, *leak)
        for doc_id, text in enumerate(texts)
        for leak in find_leaks_brute_force(text, rules)
    ]
    assert 30 < len({leak[0] for leak in expected}) < 90
    leaks_df = decontamination.find_leaks(
        documents(spark, enumerate(texts)),
        create_benchmark_df(spark),
        rules,
        index_shingles,
    )
    assert_rows_equal(leaks_df, expected)


def test_detects_partial_quotes_regardless_of_hamming_distance(spark):
    texts = []
    for seed in range(200):
        words = BENCHMARK_ITEMS[seed % 8].split()
        quote_length = math.ceil(0.8 * (len(words) - 4)) + 4
        texts.append(
            " ".join(
                words[:quote_length]
                + [prose(1_000 + seed, 1)] * (len(words) - quote_length)
            )
        )
    any_distance_rules = MatchRules(max_distance=hamming.FINGERPRINT_BITS)
    expected = [
        (doc_id, *leak)
        for doc_id, text in enumerate(texts)
        for leak in find_leaks_brute_force(text, any_distance_rules)
    ]
    assert len(expected) == len(texts) and max(leak[3] for leak in expected) > 17
    assert_rows_equal(
        decontamination.find_leaks(
            documents(spark, enumerate(texts)), create_benchmark_df(spark)
        ),
        expected,
    )


def test_detects_reformatted_and_embedded_items_and_keeps_clean_rows(spark):
    contaminated_texts = [
        BENCHMARK_ITEMS[0].upper().replace(" ", "!!\n"),
        f"{prose(50, 8_180)} {BENCHMARK_ITEMS[5]} {prose(51, 30_000)} {BENCHMARK_ITEMS[1]}",
    ]
    clean_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                BOILERPLATE_TEXT,
                BENCHMARK_ITEMS[7][:150],
                " ".join(BENCHMARK_ITEMS[3].split()[::-1]),
            ]
        ),
        (None, "x"),
    ]
    corpus_df = documents(
        spark, [*enumerate(contaminated_texts, 100), *clean_rows, *clean_rows]
    )
    benchmark_df = create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_TEXTS[:5])
    marked_df = decontamination.mark_contaminated(
        corpus_df, benchmark_df.union(benchmark_df)
    )
    assert_rows_equal(
        marked_df,
        [
            (100, True, 1, 1.0),
            (101, True, 2, 1.0),
            *((doc_id, False, 0, 0.0) for doc_id, _ in clean_rows),
        ],
    )
    decontaminated_df = decontamination.drop_contaminated(
        corpus_df, benchmark_df, index_shingles=300
    )
    assert_rows_equal(
        decontaminated_df, collect_sorted_rows(documents(spark, clean_rows * 2))
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontamination.drop_contaminated(
            documents(spark, enumerate(BENCHMARK_ITEMS)), create_benchmark_df(spark, [])
        ).count()
        == 14
    )
    assert decontamination.mark_contaminated(
        documents(spark, []), create_benchmark_df(spark)
    ).isEmpty()
