"""Tests that incrementally maintained tables match a full rebuild, regardless of how order updates arrive."""

import random
from dataclasses import replace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_table_df,
    collect_sorted_rows,
    write_tables,
)
from tests.untidy import generate_dirty_tables
from tillstone.operators.lines import get_purchases
from tillstone.operators.matrix import interactions
from tillstone.operators.sales_calendar import daily_sales
from tillstone.operators.versions import build_status_periods
from tillstone.plans.changes import jobs
from tillstone.plans.recommendation.jobs import interactions_dataset
from tillstone.sources.store import TableStore
from tillstone.sources.tables import read_sales


@pytest.fixture(scope="module")
def later_updates_only(tmp_path_factory) -> str:
    tables = generate_dirty_tables()
    return write_tables(
        tmp_path_factory.mktemp("later"),
        {**tables, "order_updates": tables["order_updates"][100:]},
    )


@pytest.fixture(scope="module")
def current_orders(spark, untidy_shop):
    return jobs.orders_upsert(spark, untidy_shop)


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, untidy_shop, later_updates_only, tmp_path
):
    for input_dir in (later_updates_only, untidy_shop, untidy_shop):
        merged_df = jobs.orders_upsert(spark, input_dir, output=str(tmp_path))
    assert_matches_sql(merged_df, jobs.orders_upsert, untidy_shop)
    assert TableStore(spark, str(tmp_path)).version == 3


def test_restated_daily_sales_match_full_rebuild(
    spark, untidy_shop, later_updates_only, current_orders, tmp_path
):
    for input_dir in (later_updates_only, untidy_shop, untidy_shop):
        changed_days_df = jobs.daily_sales_restatement(
            spark, input_dir, output=str(tmp_path)
        )
    assert changed_days_df.isEmpty()
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read("daily_sales"),
        collect_sorted_rows(daily_sales(current_orders)),
    )


def test_refreshed_interactions_match_full_rebuild(
    spark, untidy_shop, later_updates_only, current_orders, tmp_path
):
    for input_dir in (later_updates_only, untidy_shop, untidy_shop):
        changed_pairs_df = jobs.interactions_refresh(
            spark, input_dir, output=str(tmp_path)
        )
    assert changed_pairs_df.isEmpty()
    sales = replace(read_sales(spark, untidy_shop), orders=current_orders)
    rebuilt_df = interactions(get_purchases(sales), sales.products)
    assert_rows_equal(
        TableStore(spark, str(tmp_path)).read("interactions"),
        collect_sorted_rows(rebuilt_df),
    )


@pytest.fixture(scope="module")
def earlier_export(tmp_path_factory) -> str:
    """Write an older export with fewer orders and line items, and different totals and product names."""
    tables = generate_dirty_tables()
    tables["shop_orders"] = [
        {**order, "total": "1.00"} for order in tables["shop_orders"][::2]
    ]
    tables["order_items"] = tables["order_items"][::3]
    tables["products"] = [
        {**product, "name": "Earlier"} for product in tables["products"]
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


def test_rerun_on_newer_export_matches_fresh_run(
    spark, untidy_shop, earlier_export, current_orders, tmp_path
):
    output_dir = str(tmp_path)
    for input_dir in (earlier_export, untidy_shop):
        for job in (
            jobs.orders_upsert,
            jobs.daily_sales_restatement,
            jobs.interactions_refresh,
        ):
            job(spark, input_dir, output=output_dir)
    sales = replace(read_sales(spark, untidy_shop), orders=current_orders)
    rebuilt_rows = collect_sorted_rows(
        interactions(get_purchases(sales), sales.products)
    )
    assert_rows_equal(
        TableStore(spark, output_dir).read("orders"),
        collect_sorted_rows(current_orders),
    )
    assert_rows_equal(
        TableStore(spark, output_dir).read("daily_sales"),
        collect_sorted_rows(daily_sales(current_orders)),
    )
    assert_rows_equal(TableStore(spark, output_dir).read("interactions"), rebuilt_rows)

    interactions_dataset(spark, untidy_shop, output=output_dir)
    changed_pairs_df = jobs.interactions_refresh(spark, untidy_shop, output=output_dir)
    assert_matches_sql(changed_pairs_df, jobs.interactions_refresh, untidy_shop)
    assert_rows_equal(TableStore(spark, output_dir).read("interactions"), rebuilt_rows)

    jobs.daily_sales_restatement(spark, untidy_shop, output=output_dir, channel="web")
    assert_rows_equal(
        TableStore(spark, output_dir).read("daily_sales"),
        collect_sorted_rows(daily_sales(current_orders, "web")),
    )


def test_status_periods_of_skewed_orders_are_merged_across_days(spark, tmp_path):
    rng = random.Random(0)
    updates = [
        {
            "update_id": update_id,
            "id": rng.choice([1, 1, 2, rng.randrange(3, 200)]),
            "status": rng.choice(["paid"] * 5 + ["draft", None]),
            "updated_at": f"2026-01-{rng.randrange(1, 32):02} {rng.randrange(8):02}:00:00",
        }
        for update_id in range(600)
    ]
    orders = [{"id": 1, "status": "confirmed", "updated_at": updates[0]["updated_at"]}]
    periods_df = build_status_periods(
        create_table_df(spark, "shop_orders", orders),
        create_table_df(spark, "order_updates", updates),
        busy_above=2,
    )
    input_dir = write_tables(
        tmp_path, {"shop_orders": orders, "order_updates": updates}
    )
    assert_matches_sql(periods_df, jobs.order_status_history, input_dir)
