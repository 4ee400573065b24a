"""Score toxicity with a linear model over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012): each feature is an n-gram's term weight multiplied by its
log-count ratio, and a logistic regression is fitted on these features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.functions import ColumnOrName
from tillstone.llm.features import Vocabulary, hash_character_ngrams
from tillstone.llm.sampling import TRAINING_TASKS, sample_per_label
from tillstone.llm.tasks import map_batches, map_partitions, apply_row_udf, iter_rows
from tillstone.operators.ranking import first_per_group
from tillstone.sources.scratch import materialize, scratch_scope

NGRAM_LENGTHS = (4, 5, 6)
THRESHOLD = 0.5

# Number of n-gram occurrences a task buffers before emitting partial counts.
_NGRAM_BATCH_SIZE = 2**22

# N-grams that are not at least twice as common in one class scale to almost zero but make feature vectors denser.
_MIN_LOG_RATIO = math.log(2)

# Caps training memory. In a larger vocabulary, n-grams share coefficients but each keeps its own ratio.
_COEFFICIENTS = 2**18

_TYPICAL_CHARS = 2_000
_MAX_LENGTH_NORM = 4


def _compute_term_weights(
    text: str | None, ngram_lengths: Sequence[int], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary indices of the n-grams in the full text, and a term weight below 2 for each.

    Term frequency saturates, and it is normalized by length because chance matches are more likely in longer texts.
    The normalization is capped so that padding with benign text cannot hide toxic content.
    """
    matches = [
        vocabulary.find(hashes)[1].astype(np.int32)
        for hashes in hash_character_ngrams(text, ngram_lengths)
    ]
    indices, counts = _count_values(matches)
    length_norm = 0.5 + min(len(text or "") / _TYPICAL_CHARS, _MAX_LENGTH_NORM)
    return indices, 2 * counts / (counts + length_norm)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier in which each n-gram's weight is its log-count ratio times its fitted coefficient."""

    lengths: Sequence[int]
    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def probability(self, text: str | None) -> float:
        """Return the toxicity probability of the full text."""
        indices, term_weights = _compute_term_weights(
            text, self.lengths, self.vocabulary
        )
        margin = self.intercept + self.weights[indices] @ term_weights
        return (1 + math.tanh(margin / 2)) / 2

    def score(self, text: ColumnOrName) -> Column:
        """Return a column that evaluates ``probability`` for each row."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_row_udf(
            lambda value: broadcast_model.value.probability(value), "double", text
        )


def _count_values(arrays: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(arrays), return_counts=True)


def _count_ngrams(examples: DataFrame, ngram_lengths: Sequence[int]) -> DataFrame:
    """Compute the document frequency of each ``ngram`` in the ``clean`` and ``toxic`` classes."""

    def to_count_batch(label: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, counts = _count_values(arrays)
        return pa.record_batch(
            {
                "ngram": ngrams.view(np.int64),
                "clean": counts * (1 - label),
                "toxic": counts * label,
            }
        )

    def count_partition(batches):
        buffers = {0: [], 1: []}
        buffer_sizes = {0: 0, 1: 0}
        for label, text in iter_rows(batches):
            ngrams = np.zeros(0, np.uint64)
            for hashes in hash_character_ngrams(text, ngram_lengths):
                ngrams = _count_values([ngrams, hashes])[0]
            buffers[label].append(ngrams)
            buffer_sizes[label] += len(ngrams)
            if buffer_sizes[label] >= _NGRAM_BATCH_SIZE:
                yield to_count_batch(label, buffers[label])
                buffers[label], buffer_sizes[label] = [], 0
        yield from (
            to_count_batch(label, arrays) for label, arrays in buffers.items() if arrays
        )

    counts = map_batches(
        examples.select("label", "text"),
        count_partition,
        "ngram bigint, clean bigint, toxic bigint",
    )
    return counts.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _compute_log_count_ratios(
    counts: DataFrame, n_clean: int, n_toxic: int, min_z_score: float
) -> tuple[Vocabulary, np.ndarray]:
    """Select discriminative n-grams with a two-proportion z-test and return them with smoothed log-count ratios."""
    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_proportion = (clean + toxic) / (n_clean + n_toxic)
    standard_error = F.sqrt(
        pooled_proportion * (1 - pooled_proportion) * (1 / n_clean + 1 / n_toxic)
    )
    z_score = F.try_divide(F.abs(toxic / n_toxic - clean / n_clean), standard_error)
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    is_discriminative = (z_score >= min_z_score) & (F.abs(ratio) >= _MIN_LOG_RATIO)
    selected_ngrams = counts.filter(is_discriminative)
    ngrams, ratios = (
        column.to_numpy()
        for column in selected_ngrams.select("ngram", ratio).toArrow().columns
    )
    return Vocabulary(ngrams), ratios[np.argsort(ngrams.view(np.uint64))]


def _build_feature_vectors(
    examples: DataFrame,
    ngram_lengths: Sequence[int],
    vocabulary: Vocabulary,
    ratios: np.ndarray,
) -> DataFrame:
    n_features = min(len(vocabulary), _COEFFICIENTS)

    def vectorize(batches):
        for label, weight, text in iter_rows(batches):
            indices, term_weights = _compute_term_weights(
                text, ngram_lengths, vocabulary
            )
            buckets, inverse_indices = np.unique(
                indices % n_features, return_inverse=True
            )
            values = np.bincount(
                inverse_indices, term_weights * ratios[indices]
            ).astype(float, copy=False)
            yield label, weight, {
                "type": 0,
                "size": n_features,
                "indices": buckets,
                "values": values,
            }

    schema = (
        StructType()
        .add("label", "integer")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    return map_partitions(examples.select("label", "weight", "text"), vectorize, schema)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Sample distinct texts and return their ``label``, ``weight`` and ``text``. Only sampled texts are shuffled."""
    toxic = F.col("toxic").try_cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    hashed_docs = documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    labelled_docs = valid_labels.join(
        hashed_docs.select("doc_id", "text_hash").distinct(), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("text_hash").agg(
        F.max("label").alias("label"), F.min("doc_id").alias("doc_id")
    )
    # Two samples of about ``size`` should never reach this limit, but it puts a hard cap on the broadcast size.
    sample = (
        sample_per_label(materialize(deduplicated), "text_hash", size)
        .orderBy("text_hash")
        .limit(4 * size)
    )
    sampled_docs = hashed_docs.join(F.broadcast(sample), ["doc_id", "text_hash"])
    return first_per_group(sampled_docs, ["text_hash"], ["doc_id"]).select(
        "label", "weight", "text"
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    ngram_lengths: Sequence[int] = NGRAM_LENGTHS,
    min_z_score: float = 4.0,
    regularization: float = 1.0,
) -> ToxicityModel:
    """Train on the full text of the documents (``doc_id``, ``text``) that have a label (``doc_id``, ``toxic``).

    Texts are deduplicated. Classes with more than ``examples_per_label`` texts are downsampled to about that size and
    reweighted. The model keeps every n-gram whose relative document frequency differs between classes at least twofold
    and by ``min_z_score`` standard errors. The L2 penalty is ``regularization`` divided by the number of examples.

    Labels other than 0 and 1, null ids, labels without a document and other columns are ignored. A text is toxic if
    any of its duplicates has a toxic label. Rows that share an id share its labels. If no n-gram is discriminative,
    for example with fewer than two classes, every text scores the smoothed prior probability of the toxic class.
    """
    with scratch_scope():
        examples = materialize(
            _sample_training_examples(
                documents, labels, examples_per_label
            ).repartition(TRAINING_TASKS)
        )
        class_stats = (
            examples.groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
        )
        class_sizes, class_weights = (
            {row[0]: row[column] for row in class_stats} for column in (1, 2)
        )
        vocabulary, ratios = Vocabulary(np.zeros(0, np.uint64)), np.zeros(0)
        if len(class_stats) == 2:
            counts = _count_ngrams(examples, ngram_lengths)
            vocabulary, ratios = _compute_log_count_ratios(
                counts, class_sizes[0], class_sizes[1], min_z_score
            )
        if not vocabulary:
            prior_odds = (class_weights.get(1, 0) + 0.5) / (class_weights.get(0, 0) + 1)
            return ToxicityModel(
                ngram_lengths, vocabulary, ratios, math.log(prior_odds)
            )
        # Standardizing the features would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=regularization / sum(class_sizes.values()),
            standardization=False,
            maxIter=40,
        )
        lr_model = estimator.fit(
            materialize(
                _build_feature_vectors(examples, ngram_lengths, vocabulary, ratios)
            )
        )
    coefficients = np.resize(lr_model.coefficients.toArray(), len(vocabulary))
    return ToxicityModel(
        ngram_lengths, vocabulary, ratios * coefficients, lr_model.intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 at or above ``threshold``, else 0.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input returns no rows. Null
    text is scored as empty. Existing columns with these two names are overwritten; all others pass through.
    """
    scored_docs = documents.withColumn("score", model.score("text"))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with their columns unchanged."""
    return documents.filter(model.score("text") < threshold)
