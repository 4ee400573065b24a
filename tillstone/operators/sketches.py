"""Approximate aggregations using sketches: fixed-size, mergeable summaries that tasks build independently."""

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillstone.defaults import VALID_STATUSES
from tillstone.functions.dates import format_month
from tillstone.functions.parsing import as_money, as_time
from tillstone.functions.text import channel_label
from tillstone.operators.cube import ALL
from tillstone.operators.lines import Statuses, get_customer_month_lines
from tillstone.sources.tables import SalesTables

PERCENTILES = (25, 50, 75, 90, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error of about 0.04%.
_TICKET_SKETCH_SIZE = 8192

# The frequent-items sketch overestimates a count by at most 3.5 / capacity of all rows. With this many slots per
# item that could reach the minimum share, the error stays under a fifth of that share.
_SLOTS_PER_BEST_SELLER = 20

_TASKS_PER_MERGE = 512


def _build_partial_sketches(
    df: DataFrame, group_keys: Sequence[str], sketch_agg: Column
) -> GroupedData:
    """Compute a ``sketch`` and ``rows`` count per group and bucket of input partitions, grouped for the final merge.

    With single-stage aggregation, one task would have to merge a hot key's sketches from every scan task.
    """
    bucketed = df.withColumn("run", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
    return (
        bucketed.groupBy(*group_keys, "run")
        .agg(sketch_agg.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(*group_keys)
    )


def build_monthly_buyer_sketches(
    sales: SalesTables, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per category and month."""
    lines = get_customer_month_lines(sales, statuses, product=["category_id"]).filter(
        "category_id IS NOT NULL"
    )
    partials = _build_partial_sketches(
        lines,
        ["category_id", "month"],
        F.hll_sketch_agg("customer_id", _BUYER_SKETCH_BITS),
    )
    return partials.agg(F.hll_union_agg("sketch").alias("sketch"))


def _estimate_distinct_buyers(
    sketches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return sketches.groupBy(*group_keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    )


def estimate_buyers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct ``buyers`` per category over an inclusive range of months, using only the sketches."""
    return _estimate_distinct_buyers(
        sketches.filter(F.col("month").between(first_month, last_month)),
        ["category_id"],
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct ``buyers`` per month, per year and overall (``ALL``)."""
    periods = F.array(format_month("month"), F.year("month").cast("string"), F.lit(ALL))
    return _estimate_distinct_buyers(
        sketches.withColumn("period", F.explode(periods)), ["category_id", "period"]
    )


def estimate_ticket_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of order totals per channel and year. Each estimate is a value present in the data."""
    order_totals = orders.select(
        channel_label("channel").alias("channel"),
        F.year(as_time("placed_at")).alias("order_year"),
        (as_money("total") * 100).cast("bigint").alias("cents"),
    ).dropna()
    partials = _build_partial_sketches(
        order_totals,
        ["channel", "order_year"],
        F.kll_sketch_agg_bigint("cents", _TICKET_SKETCH_SIZE),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _TICKET_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    summary = partials.agg(
        F.sum("rows").alias("order_count"), quantiles.alias("quantiles")
    )
    return summary.select(
        "*", F.posexplode("quantiles").alias("position", "cents")
    ).select(
        "channel",
        "order_year",
        F.lit(list(percentiles))[F.col("position")].alias("percentile"),
        "order_count",
        (F.col("cents") * Decimal("0.01")).cast("decimal(18,2)").alias("ticket"),
    )


def estimate_best_sellers(items: DataFrame, min_share: float) -> DataFrame:
    """Find variants that appear on at least ``min_share`` of all lines and estimate their line counts in one pass.

    The result may include false positives slightly below ``min_share``, but none below half of it.
    """
    top_k = math.ceil(2 / min_share)
    capacity = math.ceil(_SLOTS_PER_BEST_SELLER / min_share)
    sketch_agg = F.expr(f"approx_top_k_accumulate(product_variant_id, {capacity})")
    # Group by a constant key: a global aggregate may combine these sketches over an empty partition, which fails.
    lines = items.filter("product_variant_id IS NOT NULL").withColumn(
        "scope", F.lit(ALL)
    )
    summary = _build_partial_sketches(lines, ["scope"], sketch_agg).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("lines"),
    )
    top_variants = summary.select(F.inline("top"), "lines").toDF(
        "product_variant_id", "line_count", "total_lines"
    )
    return top_variants.filter(
        F.col("line_count") >= F.col("total_lines") * min_share * 0.75
    )
