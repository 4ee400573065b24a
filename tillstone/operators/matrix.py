"""The sparse customer-product matrix, stored in coordinate (COO) format. Missing cells are 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import zero_if_null
from tillstone.operators.checks import require_columns
from tillstone.operators.joins import skew_join
from tillstone.operators.products import get_product_names
from tillstone.operators.ranking import top_rows

PREVIEW_SIZE = 20

# A vector block spans 2**16 consecutive customer ids.
_BLOCK_BITS = 16


def interactions(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Build the recommender's interactions dataset: purchases with the product name and ``purchased`` set to 1."""
    with_names = skew_join(purchases, get_product_names(products), "product_id")
    return with_names.select(
        "customer_id", "product_id", "product_name", F.lit(1).alias("purchased")
    )


def build_matrix_cells(dataset: DataFrame) -> DataFrame:
    """Aggregate an interactions dataset to one cell per customer and product, keeping the maximum ``purchased``."""
    require_columns(
        dataset, ["customer_id", "product_id", "purchased"], "The interactions dataset"
    )
    cells = dataset.dropna(subset=["customer_id", "product_id"]).groupBy(
        "customer_id", "product_id"
    )
    return cells.agg(
        zero_if_null(F.max("purchased")).cast("tinyint").alias("purchased")
    )


def build_product_catalog(dataset: DataFrame) -> DataFrame:
    """Return each product in an interactions dataset with its name, using the minimum name if there are several."""
    return (
        dataset.select("product_id", "product_name")
        .distinct()
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
    )


def compute_matrix_stats(purchases: DataFrame) -> DataFrame:
    """Return a single row with the interaction, customer and product counts and the matrix density."""
    counts = purchases.agg(
        F.count("*").alias("interactions"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("product_id").alias("product_count"),
    )
    total_cells = F.col("customer_count").cast("double") * F.col("product_count")
    return counts.withColumn("density", F.try_divide("interactions", total_cells))


def build_vector_blocks(purchases: DataFrame) -> DataFrame:
    """Collect each product's sorted ``customer_ids`` into numbered blocks of at most 65,536 buyers."""
    block_no = F.shiftright("customer_id", _BLOCK_BITS).alias("block_no")
    return purchases.groupBy("product_id", block_no).agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )


def build_product_vectors(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Collect all buyers of each purchased product into one sorted array.

    Blocks are sorted in parallel and only concatenated here. A product's entire vector must still fit in one
    row, so use ``build_vector_blocks`` for products with more than about 100 million buyers.
    """
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block_no", "customer_ids")))[
        "customer_ids"
    ]
    vectors = (
        build_vector_blocks(purchases)
        .groupBy("product_id")
        .agg(F.flatten(sorted_blocks).alias("customer_ids"))
    )
    num_buyers = F.size("customer_ids").cast("bigint")
    return vectors.join(get_product_names(products), "product_id").select(
        "product_id",
        "product_name",
        num_buyers.alias("buyer_count"),
        F.sqrt(num_buyers).alias("norm"),
        "customer_ids",
    )


def get_first_labels(
    cells: DataFrame, axis_col: str, count: int, rank_col: str
) -> DataFrame:
    """Return the ``count`` smallest distinct labels on one matrix axis, numbered from 1."""
    return top_rows(cells.select(axis_col).distinct(), [axis_col], count, rank_col)


def get_top_left_block(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    value_col: str,
    size: int = PREVIEW_SIZE,
) -> DataFrame:
    """Return every cell in the first ``size`` rows and columns of a sparse matrix, including zeros."""
    rows = get_first_labels(cells, row_key, size, "row_no")
    columns = get_first_labels(cells, column_key, size, "column_no")
    block_cells = cells.join(F.broadcast(rows), row_key, "left_semi").join(
        F.broadcast(columns), column_key, "left_semi"
    )
    column_labels = columns.select(
        F.collect_list(F.struct("column_no", column_key))
    ).scalar()
    grid = rows.withColumn("across", column_labels).select(
        "row_no", row_key, F.inline("across")
    )
    return grid.join(F.broadcast(block_cells), [row_key, column_key], "left").select(
        "row_no",
        "column_no",
        row_key,
        column_key,
        zero_if_null(value_col).cast(cells.schema[value_col].dataType).alias(value_col),
    )


def pivot_block(
    block: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Pivot the output of ``get_top_left_block`` to one column per ``column_key`` label, for display."""
    return block.groupBy(row_key).pivot(column_key).max(value_col).orderBy(row_key)
