"""Union and skew-aware join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Salt buckets per join key, used when adaptive query execution (AQE) skew handling is disabled.
NUM_SALT_BUCKETS = 16

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
# Join types that never return unmatched right rows, so the right side can safely be replicated.
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(
        spark.conf.get(setting).lower() == "true" for setting in _SKEW_JOIN_SETTINGS
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on salted keys. Salting by partition id rather than randomly keeps task retries deterministic."""
    salted = left.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where the left side may be skewed on the join key.

    AQE splits a hot key across tasks, but not if either side is already partitioned by the join key or the next
    operation groups by it. Joining on an equivalent derived key gives the join its own shuffles, so it can always
    be split. Spark still broadcasts the right side if it is small enough.

    A single integer key is replaced by its bitwise complement, which preserves Spark's optimized sort and hash
    table for such keys. Any other key is extended with one bit of its hash.

    If AQE skew handling is disabled, the key is salted instead and the right side is replicated.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in _SALTABLE_JOINS and not _is_skew_join_enabled(left.sparkSession):
        return _salted_join(left, right, keys, how)
    left_types, right_types = (
        [dict(side.dtypes)[key] for key in keys] for side in (left, right)
    )
    if len(keys) == 1 and {*left_types, *right_types} <= {"smallint", "int", "bigint"}:
        complement = {keys[0]: F.bitwise_not(keys[0])}
        return (
            left.withColumns(complement)
            .join(right.withColumns(complement), keys, how)
            .withColumns(complement)
        )
    if left_types != right_types:
        # Equal values of different types hash differently. The implicit cast forces a new shuffle of one side anyway.
        return left.join(right, keys, how)
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys) > 0) for side in (left, right)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")
