"""Sample a bounded set of labelled examples for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.sources.literals import create_literal_df
from tillstone.sources.scratch import materialize

# The training set is bounded, so more tasks than this would only add overhead to each pass over it.
TRAINING_TASKS = 8


def sample_per_label(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return a stratified sample of distinct rows, selecting about ``sample_size`` per ``label`` by hashing ``key``.

    Smaller classes are kept in full. ``weight`` is the number of distinct keys each sampled row represents. The
    sample is independent of partitioning and duplicates, and only hashes and sampled rows are shuffled.
    """
    counts = df.groupBy("label").agg(F.count_distinct(F.xxhash64(key))).collect()
    weights = [(label, max(count / sample_size, 1.0)) for label, count in counts]
    weights_df = create_literal_df(
        df.sparkSession, weights, f"label {dict(df.dtypes)['label']}, weight double"
    )
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(2**52)) / 2**52
    return materialize(
        df.join(F.broadcast(weights_df), "label")
        .filter(hash_fraction * F.col("weight") < 1)
        .distinct()
    )
