"""Sales cube by month, channel and category, including all subtotals."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import VALID_STATUSES
from tillstone.functions.amounts import sum_or_zero
from tillstone.functions.dates import format_month
from tillstone.functions.parsing import as_money
from tillstone.functions.text import UNKNOWN, channel_label
from tillstone.operators.groups import MASK_BITS, Giants
from tillstone.operators.joins import union_all
from tillstone.operators.lines import Statuses, get_sale_lines
from tillstone.sources.tables import SalesTables

ALL = "ALL"

# Target number of order lines per task when aggregating by order or by customer.
LINES_PER_TASK = 250_000


def _with_subtotal_rows(df: DataFrame, label: str) -> DataFrame:
    """Add a copy of each row with the ``label`` column set to null, to be aggregated into the subtotal."""
    return df.withColumn(label, F.explode(F.array(label, F.lit(None))))


def sales_cube(sales: SalesTables, statuses: Statuses = VALID_STATUSES) -> DataFrame:
    """Compute units, revenue and exact order and customer counts, with ``ALL`` marking a rolled-up dimension.

    A plain cube with two distinct counts would expand every line 24 times. An order has one month, channel and
    customer, so orders can be counted once per category and then summed. Subtotals are therefore added one
    dimension at a time, each on the aggregated output of the previous step.

    Each step has nearly one group per row, and several after subtotal expansion, so the partition count is based on
    line count rather than shuffle size. Only oversized orders shrink enough to benefit from map-side aggregation.
    """
    lines = get_sale_lines(
        sales,
        statuses,
        order=["customer_id", channel_label("channel").alias("channel")],
        item=[as_money("line_total").alias("revenue")],
        product=[
            F.coalesce(F.col("category_id").cast("string"), F.lit(UNKNOWN)).alias(
                "category"
            )
        ],
    )
    dimensions = ["month", "channel", "category"]
    measures = [
        F.sum("quantity").cast("decimal(28,3)").alias("quantity"),
        sum_or_zero("revenue").cast("decimal(28,2)").alias("revenue"),
    ]
    default_parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(sales.items.count() / LINES_PER_TASK), default_parallelism
    )
    oversized_orders = Giants.find(
        sales.items.filter("order_id IS NOT NULL"), "order_id", MASK_BITS
    )
    line_dfs = [
        oversized_orders.removed_from(lines).repartition(num_partitions, "order_id")
    ]
    if oversized_orders.ids:
        line_dfs.append(lines.filter(F.col("order_id").isin(*oversized_orders.ids)))
    group_keys = [*dimensions, "customer_id"]
    per_order = union_all(
        _with_subtotal_rows(df, "category")
        .groupBy(*group_keys, "order_id")
        .agg(*measures)
        for df in line_dfs
    )
    per_customer = per_order.withColumn("orders", F.lit(1))
    for dimension in ("channel", "month"):
        repartitioned = per_customer.repartition(
            num_partitions, *(key for key in group_keys if key != dimension)
        )
        per_customer = (
            _with_subtotal_rows(repartitioned, dimension)
            .groupBy(*group_keys)
            .agg(*measures, F.sum("orders").alias("orders"))
        )
    cube = per_customer.groupBy(*dimensions).agg(
        *measures,
        F.sum("orders").alias("order_count"),
        F.count("customer_id").alias("customer_count"),
    )
    return cube.withColumn("month", format_month("month")).fillna(ALL, dimensions)
