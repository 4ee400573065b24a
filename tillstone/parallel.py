"""Utilities for parallelizing work that Spark would not parallelize on its own."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``action(key)`` concurrently for all keys. If any fail, raise the first error after all have finished.

    The threads inherit the caller's job group, so cancelling the caller cancels their Spark jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def iter_row_batches(df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield batches of rows, such as table or column definitions, fetching one partition at a time to the driver."""
    rows = df.toLocalIterator()
    while batch := list(islice(rows, batch_size)):
        yield batch


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small but compute-intensive data across all shuffle partitions.

    Without an explicit partition count, AQE would coalesce the partitions by byte size into one or a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def in_tiles(
    left: DataFrame,
    right: DataFrame,
    blocks: tuple[int, int],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare`` to every pair of left and right blocks. Either block may be empty.

    ``blocks`` gives the number of zero-based block ids in the ``left_block`` and ``right_block`` columns. An input
    missing one of these columns is replicated across all of that column's block ids.
    """
    block_counts = dict(zip(["left_block", "right_block"], blocks, strict=True))

    def group_by_tile(df: DataFrame) -> GroupedData:
        for block_col, num_blocks in block_counts.items():
            if block_col not in df.columns:
                df = df.withColumn(
                    block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
                )
        # Re-alias the columns to avoid ambiguous references when both inputs come from the same table.
        return repartition_for_parallelism(
            df.toDF(*df.columns), list(block_counts)
        ).groupBy(*block_counts)

    return (
        group_by_tile(left).cogroup(group_by_tile(right)).applyInArrow(compare, schema)
    )
