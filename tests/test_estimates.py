"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillstone.functions.parsing import as_money, as_time
from tillstone.operators import sketches
from tillstone.operators.lines import get_order_lines
from tillstone.plans.reporting import jobs
from tillstone.sources.store import TableStore
from tillstone.sources.tables import read_sales, read_table


@pytest.fixture(params=["samples", "untidy"])
def shop(request, samples, untidy_shop) -> str:
    return untidy_shop if request.param == "untidy" else str(samples / "sf0.1")


def test_buyer_sketches_are_within_tolerance_and_mergeable_across_months(
    spark, shop, tmp_path
):
    lines_df = get_order_lines(
        read_sales(spark, shop),
        ["paid", "confirmed"],
        order=["customer_id", "placed_at"],
        product=["category_id"],
    )
    buyers = defaultdict(set)
    winter_buyers = defaultdict(set)
    for category_id, customer_id, placed_at in collect_sorted_rows(
        lines_df.select("category_id", "customer_id", as_time("placed_at")).dropna()
    ):
        for period in (f"{placed_at:%Y-%m}", f"{placed_at:%Y}", "ALL"):
            buyers[category_id, period].add(customer_id)
        if "2024-11" <= f"{placed_at:%Y-%m}" <= "2025-02":
            winter_buyers[category_id].add(customer_id)

    estimates = collect_sorted_rows(
        jobs.approx_category_buyers(spark, shop, output=str(tmp_path))
    )
    assert [row[:2] for row in estimates] == sorted(buyers)
    errors = [
        (abs(row[2] - len(buyers[row[:2]])), len(buyers[row[:2]])) for row in estimates
    ]
    assert all(error <= max(2, 0.1 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(2, 0.03 * exact_count) for error, exact_count in errors
    ) >= 0.95 * len(errors)

    sketches_df = TableStore(spark, str(tmp_path)).read("buyer_sketches")
    merged_estimates = dict(
        collect_sorted_rows(
            sketches.estimate_buyers_between(
                sketches_df, date(2024, 11, 1), date(2025, 2, 1)
            )
        )
    )
    assert merged_estimates == pytest.approx(
        {category_id: len(ids) for category_id, ids in winter_buyers.items()},
        rel=0.03,
        abs=2,
    )


def test_ticket_percentiles_are_observed_totals_within_rank_error(spark, shop):
    orders_df = read_table(spark, shop, "orders").select(
        "channel", as_time("placed_at"), as_money("total")
    )
    totals_by_group = defaultdict(list)
    for channel, placed_at, total in collect_sorted_rows(orders_df):
        if placed_at and total is not None:
            totals_by_group[
                "UNKNOWN" if channel is None else channel.lower(), placed_at.year
            ].append(total)

    estimates = collect_sorted_rows(jobs.approx_ticket_quantiles(spark, shop))
    assert [row[:3] for row in estimates] == [
        (*group_key, p)
        for group_key in sorted(totals_by_group)
        for p in (25, 50, 75, 90, 99)
    ]
    for channel, year, percentile, count, ticket in estimates:
        sorted_totals = sorted(totals_by_group[channel, year])
        assert count == len(sorted_totals) and ticket in sorted_totals
        assert bisect_left(sorted_totals, ticket) <= (percentile / 100 + 0.002) * count
        assert bisect_right(sorted_totals, ticket) >= (percentile / 100 - 0.002) * count


def assert_best_sellers(result_df, items_df):
    exact_counts = Counter(
        items_df.select("product_variant_id").dropna().toArrow()[0].to_pylist()
    )
    total = exact_counts.total()
    estimates = collect_sorted_rows(result_df)
    assert {
        variant_id
        for variant_id, line_count in exact_counts.items()
        if line_count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for variant_id, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[variant_id] >= 0.001 * total
        assert abs(estimate - exact_counts[variant_id]) <= 0.001 * total


def test_finds_all_best_sellers(spark, shop):
    assert_best_sellers(
        jobs.approx_best_sellers(spark, shop), read_table(spark, shop, "order_items")
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    line_id = F.col("id")
    variant_id = (
        F.when(line_id % 2 == 0, line_id % 500)
        .when(line_id % 6 == 1, -(line_id % 1200))
        .otherwise(line_id)
    )
    items_df = spark.range(600_000, numPartitions=7).select(
        variant_id.alias("product_variant_id")
    )
    assert_best_sellers(sketches.estimate_best_sellers(items_df, 0.002), items_df)
