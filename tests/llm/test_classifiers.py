"""Tests for the toxicity and language classifiers, using synthetic languages and insults."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstone.llm import features, language, toxicity
from tillstone.llm.sampling import sample_per_label

INSULTS = ["grumblewort", "snarkface", "oafmonger"]
SYLLABLES = {
    "aa": "ba de fi go hu ja ke li",
    "bb": "ba de fi go mo nu pa re",
    "cc": "sch ung ei ach ür ke li",
    "dd": "да не то ка ли мо",
    "ee": "山 川 海 空 木 火",
}


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [prose(seed, words), *rng.choices(INSULTS, k=2 + words // 60), prose(-seed, 5)]
    )


def test_ngrams_are_independent_of_chunk_boundaries(monkeypatch):
    text = prose(0, 50) + " ...   É!? " + prose(1, 50)

    def count_ngram_hashes():
        return Counter(
            np.concatenate(
                list(features.hash_character_ngrams(text, (1, 3, 6)))
            ).tolist()
        )

    unchunked_counts = count_ngram_hashes()
    word_hashes = features.hash_words(text).tolist()
    monkeypatch.setattr(features, "STRETCH_CHARS", 4)
    assert (count_ngram_hashes(), features.hash_words(text).tolist()) == (
        unchunked_counts,
        word_hashes,
    )
    normalized = f" {prose(0, 50)} é {prose(1, 50)} "
    expected_counts = Counter(
        normalized[start : start + n]
        for n in (1, 3, 6)
        for start in range(len(normalized) - n + 1)
    )
    assert sorted(unchunked_counts.values()) == sorted(expected_counts.values())


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    df = spark.range(10_010).selectExpr("id", "int(id < 10) AS label")
    sample = collect_sorted_rows(
        sample_per_label(df, "id", 100), "label", "weight", "id"
    )
    sample_sizes = Counter(row[:2] for row in sample)
    assert sample_sizes[1, 1.0] == 10 and 70 < sample_sizes[0, 100.0] < 130
    assert (
        collect_sorted_rows(
            sample_per_label(df.repartition(3), "id", 100), "label", "weight", "id"
        )
        == sample
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, (insulting if n % 4 == 0 else prose)(n, 20 + n % 7 * 60))
        for n in range(400)
    ]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (9_999, 1), (400, 0)]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)] + edge_case_labels,
        "doc_id long, toxic int",
    )
    corpus_df = documents(spark, [*rows, *rows[:5], (400, None), (None, "x")])
    return toxicity.train_toxicity_model(
        corpus_df, labels_df.selectExpr("*", "'x' AS text"), examples_per_label=200
    )


def test_detects_insults_at_end_of_long_held_out_text(toxicity_model):
    for seed, words in enumerate([5, 50, 500, 50_000] * 3, start=1_000):
        assert toxicity_model.probability(prose(seed, words)) < 0.5
        assert (
            toxicity_model.probability(
                prose(seed, words) + insulting(seed, 120).upper()
            )
            > 0.5
        )


def train_with_toxic_texts(spark, toxic_texts: list[str]) -> toxicity.ToxicityModel:
    rows = [
        ((insulting if n % 4 == 0 else prose)(n, 20 + n % 7 * 20), int(n % 4 == 0))
        for n in range(400)
    ]
    rows += [(text, 1) for text in toxic_texts]
    training_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int"
    )
    return toxicity.train_toxicity_model(
        training_df.drop("toxic"), training_df.drop("text")
    )


def make_long_toxic_text() -> str:
    return f"{prose(0, 5_000, ' '.join('abcdefghijklmnopqrstuvwxyz'))} {INSULTS[0]}"


def assert_detects_held_out_insults(model: toxicity.ToxicityModel):
    for seed, insult in enumerate(INSULTS * 10, start=1_000):
        assert (
            model.probability(prose(seed, 50))
            < 0.5
            < model.probability(f"{insult} {prose(seed, 50)} {insult}")
        )


def test_training_deduplicates_long_toxic_texts(spark):
    baseline_model, duplicates_model = (
        train_with_toxic_texts(spark, [make_long_toxic_text()] * copies)
        for copies in (1, 150)
    )
    assert_detects_held_out_insults(duplicates_model)
    assert np.array_equal(
        duplicates_model.vocabulary.hashes, baseline_model.vocabulary.hashes
    )
    assert duplicates_model.weights == pytest.approx(baseline_model.weights, abs=1e-4)


@pytest.mark.parametrize("coefficients", [None, 2**12])
def test_near_duplicates_of_long_toxic_text_do_not_displace_insult_features(
    spark, monkeypatch, coefficients
):
    if coefficients:
        monkeypatch.setattr(toxicity, "_COEFFICIENTS", coefficients)
    text = make_long_toxic_text()
    model = train_with_toxic_texts(spark, [f"{text} {n}" for n in range(150)])
    assert_detects_held_out_insults(model)
    assert np.count_nonzero(model.weights) > 40_000


def test_toxicity_scoring_handles_edge_case_rows(spark, toxicity_model):
    corpus_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, insulting(1, 9))] * 2]
    )
    scored_rows = collect_sorted_rows(
        toxicity.score_toxicity(corpus_df, toxicity_model),
        "doc_id",
        "predicted",
        "score",
    )
    assert [row[1] for row in scored_rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert (
        all(0 <= row[2] <= 1 for row in scored_rows)
        and scored_rows[0][2] == scored_rows[1][2]
    )
    assert_rows_equal(
        toxicity.drop_toxic(corpus_df, toxicity_model),
        collect_sorted_rows(corpus_df.dropna(subset="doc_id")),
    )
    assert toxicity.score_toxicity(corpus_df.limit(0), toxicity_model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_predicts_smoothed_prior_with_fewer_than_two_classes(
    spark, labels, probability
):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(
        documents(spark, [(1, "some text")]), labels_df
    )
    assert model.probability("any text") == pytest.approx(probability)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20, 100])
def test_codewords_differ_in_over_half_their_bits_and_no_bit_is_constant(languages):
    codewords = language.build_codewords(languages)
    assert ((codewords @ codewords.T)[~np.eye(languages, dtype=bool)] < 0).all()
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_error_and_downweights_unreliable_bits():
    codewords = language.build_codewords(4)
    bit_weights = np.full((4, 7), 1 / 7)
    model = language.LanguageModel("abcd", codewords, np.zeros((1, 7)), bit_weights)
    assert model.decode(codewords[2] * [-1, 1, 1, 1, 1, 1, 1]) == (
        "c",
        pytest.approx(6 / 7),
        False,
    )
    midpoint = (codewords[0] + codewords[1]) / 2
    assert model.decode(midpoint)[::2] == ("a", True)
    bit_weights[1] = np.abs(midpoint) / 3
    assert model.decode(midpoint) == ("b", 1.0, False)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (lang, prose(n, 40, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(300 if lang == "aa" else 30)
    ]
    edge_case_rows = [
        (None, prose(0, 9)),
        ("und", prose(0, 9)),
        ("zz", None),
        ("zz", "123"),
    ]
    return language.train_language_model(
        spark.createDataFrame(rows * 2 + edge_case_rows, "lang string, text string"),
        100,
    )


def test_predicts_language_from_full_held_out_text(language_model):
    for lang, syllables in SYLLABLES.items():
        predictions = {
            language_model.predict(prose(n, 8, syllables))[::2]
            for n in range(1_000, 1_050)
        }
        assert predictions == {(lang, False)}
    assert (
        language_model.predict(
            prose(0, 9_000, SYLLABLES["aa"]) + prose(0, 40_000, SYLLABLES["dd"])
        )[0]
        == "dd"
    )


def test_language_identification_handles_edge_case_rows(spark, language_model):
    unambiguous_text = prose(7, 30, SYLLABLES["cc"])
    corpus_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 🌊 ..."),
            (None, unambiguous_text),
            (None, unambiguous_text),
        ],
    )
    predictions_df = language.identify_language(corpus_df, language_model)
    assert (
        collect_sorted_rows(
            predictions_df.dropna(subset="doc_id"), "lang_pred", "ambiguous", "score"
        )
        == [("und", True, 0.0)] * 3
    )
    assert (
        predictions_df.filter("lang_pred = 'cc' AND score BETWEEN 0.9 AND 1").count()
        == 2
    )
    assert_rows_equal(
        language.filter_by_language(corpus_df, language_model),
        collect_sorted_rows(corpus_df.filter("doc_id IS NULL")),
    )
    assert language.filter_by_language(corpus_df, language_model, ["aa"]).isEmpty()
    assert language.identify_language(corpus_df.limit(0), language_model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("aa", "word")], ("aa", 1.0, False))],
)
def test_language_model_supports_zero_or_one_language(spark, rows, expected):
    model = language.train_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )
    assert model.predict("x") == expected
