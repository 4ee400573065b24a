"""Rank rows without shuffling an unbounded group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName
from tillstone.sources.scratch import materialize


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    top_k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``top_k`` rows, ranked from 1. Each task emits only its local ``top_k`` rows."""
    top_df = df.orderBy(*order_by).limit(top_k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    top_k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= top_k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_by, order_by, 1, "_position").drop("_position")


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Number the rows of each non-null group from 1, at any group size. An empty ``group_by`` numbers globally.

    Rows are range-partitioned and numbered within each partition, then offset by the cumulative partition counts.
    The partitions are materialized first because resampling could produce different range boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*keys)
        .count()
        .select(*keys, preceding_rows.alias("_offset"))
    )
    local_ranks = partitioned.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    numbered = local_ranks.join(offsets, keys).withColumn(
        output_column, F.col(output_column) + F.col("_offset")
    )
    return numbered.select(*df.columns, output_column)
