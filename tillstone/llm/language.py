"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. Each bit splits the languages into two classes and is predicted by a binary classifier
over character n-grams. Decoding selects the codeword with the lowest loss against the predicted bits, weighting each
bit by its accuracy for that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding", 2008).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName
from tillstone.llm.features import hash_character_ngrams
from tillstone.llm.sampling import TRAINING_TASKS, sample_per_label
from tillstone.llm.tasks import map_batches, apply_row_udf, iter_rows
from tillstone.sources.scratch import scratch_scope

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)

# A prediction is ambiguous if the two lowest codeword losses differ by less than this margin.
MIN_MARGIN = 0.01

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Additive smoothing: probability mass spread uniformly over all buckets to avoid zero probabilities.
_SMOOTHING = 0.05
# Pseudo-count of neutral n-grams added to each text, so that very short texts get low confidence.
_PRIOR_NGRAM_COUNT = 10
_MAX_EXHAUSTIVE_LANGUAGES = 6


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 per language. Any two rows differ in more than half of their bits.

    Small language sets use an exhaustive code. Larger sets use Hadamard matrix rows, with under two bits per language.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        rows = (1 << np.arange(num_languages)) >> 1
        width = 2 ** max(num_languages - 1, 0)
    else:
        rows = np.arange(num_languages)
        width = 2 ** (num_languages - 1).bit_length()
    return np.where(np.bitwise_count(rows[:, None] & np.arange(1, width)) % 2, -1, 1)


def _iter_ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    for hashes in hash_character_ngrams(text, NGRAM_LENGTHS):
        yield (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _predict_bits(text: str | None, weights: np.ndarray) -> np.ndarray:
    """Return each binary classifier's score for the text, from -1 to +1."""
    totals = np.zeros(weights.shape[1])
    ngram_count = _PRIOR_NGRAM_COUNT
    for buckets in _iter_ngram_buckets(text):
        totals += np.ones(len(buckets), weights.dtype) @ weights.take(buckets, axis=0)
        ngram_count += len(buckets)
    return np.clip(totals / ngram_count, -1, 1)


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``loss_weights`` have shape (languages, bits); ``weights`` has shape (buckets, bits)."""

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def decode(
        self, bits: np.ndarray, min_margin: float = MIN_MARGIN
    ) -> tuple[str, float, bool]:
        """Return the lowest-loss language, its score (1 - loss), and whether the runner-up is within ``min_margin``."""
        losses = (self.loss_weights * (1 - self.code * bits) / 2).sum(axis=1)
        best, *runners_up = np.argsort(losses, kind="stable")
        is_ambiguous = bool(
            runners_up and losses[runners_up[0]] - losses[best] < min_margin
        )
        return self.languages[best], max(1 - float(losses[best]), 0.0), is_ambiguous

    def predict(
        self, text: str | None, min_margin: float = MIN_MARGIN
    ) -> tuple[str, float, bool]:
        """Predict the language of the full text, returning the same tuple as ``decode``."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        return self.decode(_predict_bits(text, self.weights), min_margin)

    def prediction(
        self, text_col: ColumnOrName, min_margin: float = MIN_MARGIN
    ) -> Column:
        """Apply ``predict`` as a UDF, returning a struct column of ``lang_pred``, ``score`` and ``ambiguous``."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        schema = "struct<lang_pred: string, score: double, ambiguous: boolean>"
        return apply_row_udf(
            lambda text: broadcast_model.value.predict(text, min_margin),
            schema,
            text_col,
        )


def _build_language_profiles(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and each language's n-gram frequency distribution over the hash buckets."""

    def count_ngrams(batches):
        counts_by_language = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for language, text in iter_rows(batches):
            for buckets in _iter_ngram_buckets(text):
                np.add.at(counts_by_language[language], buckets, 1)
        for language, counts in counts_by_language.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    partial_counts = map_batches(
        examples.select("label", "text"),
        count_ngrams,
        "label string, bucket bigint, count bigint",
    )
    bucket_counts = partial_counts.groupBy("label", "bucket").sum("count").toArrow()
    labels, buckets, totals = (column.to_numpy() for column in bucket_counts.columns)
    languages, language_indices = np.unique(labels, return_inverse=True)
    profiles = np.zeros((len(languages), _BUCKETS))
    profiles[language_indices, buckets] = totals
    return languages.tolist(), profiles / profiles.sum(axis=1, keepdims=True)


def _fit_bit_classifier(profiles: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights for one bit, centred and scaled so the languages nearest the boundary score +1 and -1."""
    positive, negative = (
        profiles[mask].mean(axis=0) + _SMOOTHING / _BUCKETS
        for mask in (is_positive, ~is_positive)
    )
    weights = np.log(positive / negative)
    expected_scores = profiles @ weights
    min_positive = expected_scores[is_positive].min()
    max_negative = expected_scores[~is_positive].max()
    return (weights - (min_positive + max_negative) / 2) / max(
        (min_positive - max_negative) / 2, 1e-3
    )


def _compute_loss_weights(
    examples: DataFrame,
    languages: list[str],
    codewords: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute per-bit accuracy on each language's examples, normalised to sum to one per language."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    bits = apply_row_udf(
        lambda text: _predict_bits(text, broadcast_weights.value),
        "array<double>",
        "text",
    )
    predictions = examples.select("label", F.posexplode(bits).alias("bit", "value"))
    accuracy = np.zeros(codewords.shape)
    for language, bit, mean_sign in (
        predictions.groupBy("label", "bit").agg(F.avg(F.signum("value"))).collect()
    ):
        language_index = languages.index(language)
        accuracy[language_index, bit] = max(
            (1 + codewords[language_index, bit] * mean_sign) / 2, 1e-3
        )
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame, examples_per_language: int = 5_000
) -> LanguageModel:
    """Train a classifier on full texts for every language in the ``lang`` column.

    Texts are deduplicated and downsampled to about ``examples_per_language`` per language. Languages are weighted
    equally regardless of frequency. Rows are skipped if the language is null or ``und``, or if the text is null or
    has no letters. Other columns are ignored. With no valid examples, the model has no languages.
    """
    valid_documents = documents.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    labelled_texts = valid_documents.select(
        F.col("lang").cast("string").alias("label"), "text"
    )
    with scratch_scope():
        examples = sample_per_label(
            labelled_texts, "text", examples_per_language
        ).repartition(TRAINING_TASKS)
        languages, profiles = _build_language_profiles(examples)
        codewords = build_codewords(len(languages))
        weights = np.zeros((_BUCKETS, codewords.shape[1]), np.float32)
        for bit, split in enumerate(codewords.T):
            weights[:, bit] = _fit_bit_classifier(profiles, split > 0)
        return LanguageModel(
            languages,
            codewords,
            weights,
            _compute_loss_weights(examples, languages, codewords, weights),
        )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of the full ``text``, adding ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and is
    flagged ambiguous. Ties are broken by language name. Rows are classified independently, so duplicates are preserved
    and empty input gives empty output. Existing columns with these three names are overwritten; all others pass through.
    """
    predictions = documents.withColumn(
        "lang_pred", model.prediction("text", min_margin)
    )
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Filter to rows whose ``text`` is unambiguously in one of ``languages`` (default: all of the model's languages)."""
    prediction = model.prediction("text", min_margin)
    allowed_languages = list(model.languages if languages is None else languages)
    return documents.filter(
        F.when(~prediction.ambiguous, prediction.lang_pred).isin(allowed_languages)
    )
