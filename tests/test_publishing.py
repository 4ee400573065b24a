"""Tests for the datasets that jobs write to their table stores, in addition to the rows they return."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    write_files,
    write_tables,
)
from tests.untidy import format_csv, generate_dirty_tables
from tillstone.crosscheck import build_duckdb_sql
from tillstone.errors import MissingColumnsError, ProductLookupError, DuplicateKeyError
from tillstone.plans.commands import recommend_from_store, store_similarities
from tillstone.plans.demand.jobs import monthly_demand, product_demand_forecast
from tillstone.plans.recommendation.jobs import interactions_dataset, similar_products
from tillstone.plans.reporting.jobs import dashboard_refresh
from tillstone.plans.staging import jobs as staging
from tillstone.sources.csv_tables import read_csv_table
from tillstone.sources.filesystem import Location
from tillstone.sources.layouts import SALES_TABLES
from tillstone.sources.store import TableStore


@pytest.fixture(scope="module")
def shop_without_lines(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("no_lines"),
        {**generate_dirty_tables(), "order_items": []},
    )


@pytest.mark.parametrize(
    "job", [product_demand_forecast, interactions_dataset, dashboard_refresh]
)
def test_jobs_accept_sales_tables_as_csv(spark, tmp_path, job):
    tables = generate_dirty_tables()
    # An empty name in a CSV file is read as null.
    tables["products"] = [
        {**product, "name": product["name"] or None} for product in tables["products"]
    ]
    files = {
        f"{name}.csv": format_csv(name, tables.get(name, tables["shop_orders"]))
        for name in SALES_TABLES
    }
    assert_matches_sql(
        job(spark, write_files(tmp_path / "csv", files)),
        job,
        write_tables(tmp_path, tables),
    )


def test_saved_interactions_are_reused_until_refreshed(
    spark, untidy_shop, shop_without_lines, tmp_path
):
    interactions_path = str(tmp_path / "new" / "folder")
    interactions_dataset(spark, untidy_shop, output=interactions_path)
    csv_file = next(
        Path(TableStore(spark, interactions_path).folders("interactions")[0]).glob(
            "*.csv"
        )
    )
    assert (
        csv_file.read_text()
        .replace('"', "")
        .startswith("customer_id,product_id,product_name,purchased\n")
    )
    assert_matches_sql(
        similar_products(spark, shop_without_lines, interactions=interactions_path),
        similar_products,
        untidy_shop,
    )

    with pytest.raises(ProductLookupError):
        similar_products(
            spark, shop_without_lines, interactions=interactions_path, refresh=True
        )
    with pytest.raises(ProductLookupError):
        dashboard_refresh(spark, untidy_shop, interactions=interactions_path)


def test_interactions_saved_for_other_statuses_are_not_reused(
    spark, untidy_shop, tmp_path
):
    interactions_dataset(spark, untidy_shop, output=str(tmp_path), statuses=["draft"])
    for job in (dashboard_refresh, similar_products):
        assert_matches_sql(
            job(spark, untidy_shop, interactions=str(tmp_path)), job, untidy_shop
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [(similar_products, "products"), (dashboard_refresh, "shop_orders")],
)
def test_duplicate_id_fails_job_even_when_reusing_interactions(
    spark, untidy_shop, tmp_path, job, table
):
    tables = generate_dirty_tables()
    interactions_path = str(tmp_path / "saved")
    interactions_dataset(spark, untidy_shop, output=interactions_path)
    with pytest.raises(DuplicateKeyError):
        job(
            spark,
            write_tables(tmp_path, {**tables, table: tables[table] * 2}),
            interactions=interactions_path,
        )


def test_interactions_csv_is_published_at_stable_path_with_stats(
    spark, untidy_shop, shop_without_lines, tmp_path
):
    for input_path in (shop_without_lines, untidy_shop):
        interactions_df = interactions_dataset(spark, input_path, output=str(tmp_path))
    published_df = read_csv_table(spark, str(tmp_path / "interactions"))
    assert_rows_equal(
        published_df.drop("purchased"),
        collect_sorted_rows(interactions_df.drop("purchased")),
    )
    assert (
        TableStore(spark, str(tmp_path)).read("interaction_stats").first().interactions
        == interactions_df.count()
    )


def test_recommends_from_standalone_interactions_csv(spark, tmp_path):
    lines = [
        "1,7,Oar,1",
        "1,8,Oar,1",
        "2,7,Pump,1",
        "2,9,Pump,0",
        "3,9,Rope,1",
        "4,9, rope,1",
        "1,7,Oar,1",
    ]
    files = {
        "bought.csv": "\n".join(
            ["product_id,customer_id,product_name,purchased", *lines]
        ),
        "bare.csv": "x\n",
    }
    folder = write_files(tmp_path, files)
    output_path = str(tmp_path / "store")
    expected_ranking = [(1, 2, "Pump", 0.5**0.5), (2, 3, "Rope", 0.0)]
    assert_rows_equal(
        similar_products(spark, f"{folder}/bought.csv", product_name="OAR", count=2),
        expected_ranking,
    )

    store_similarities(spark, f"{folder}/bought.csv", output=output_path)
    expected_unresolved = [
        ("rope", "ambiguous", 0, None, None, None),
        ("sail", "unknown", 0, None, None, None),
    ]
    recommendations_df = recommend_from_store(
        spark, output_path, names=["OAR", "Rope", "Sail", " "], count=2
    )
    assert_rows_equal(
        recommendations_df,
        [("oar", "found", *entry) for entry in expected_ranking] + expected_unresolved,
    )
    with pytest.raises(
        MissingColumnsError, match="customer_id, product_id, product_name, purchased"
    ):
        store_similarities(spark, f"{folder}/bare.csv")


def test_partially_written_interactions_are_not_reused(
    spark, untidy_shop, shop_without_lines, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create", lambda *_: 1 / 0)
        interactions_dataset(spark, shop_without_lines, output=str(tmp_path))
    assert_matches_sql(
        similar_products(spark, untidy_shop, interactions=str(tmp_path)),
        similar_products,
        untidy_shop,
    )


def test_dashboard_publishes_datasets_atomically(spark, untidy_shop, tmp_path):
    with pytest.raises(ProductLookupError):
        dashboard_refresh(
            spark,
            untidy_shop,
            output=str(tmp_path),
            recommendation_product="unheard of",
        )
    assert TableStore(spark, str(tmp_path)).tables() == []

    dashboard_refresh(spark, untidy_shop, output=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    featured_months_sql = f"SELECT DISTINCT month FROM ({build_duckdb_sql(monthly_demand)}) WHERE product_id IN (1, 2)"
    assert {name: store.read(name).count() for name in store.tables()} == {
        "executive_summary": 1,
        "monthly_history": len(
            run_duckdb_query(untidy_shop, featured_months_sql).fetchall()
        ),
        "forecast_errors": 3,
        "forecast_vs_actual": 6,
        "similar_products": 5,
        "matrix_preview": 400,
        "matrix_size": 1,
        "input_row_counts": 4,
        "status_counts": 7,
    }


def test_quarantine_tables_preserve_raw_values_and_are_overwritten_on_rerun(
    spark, untidy_shop, tmp_path
):
    valid_order = {
        "id": 1,
        "status": "paid",
        "total": "1.50",
        "placed_at": "2025-01-01 00:00:00",
    }
    valid_line = {"id": 1, "order_id": 1, "product_variant_id": 1, "quantity": "1"}
    tables = {
        "shop_orders": [valid_order, {**valid_order, "id": 2, "total": "1,50"}],
        "order_items": [
            valid_line,
            valid_line,
            {**valid_line, "id": 2, "quantity": "one"},
        ],
        "product_variants": [{"id": 1, "product_id": 1}],
        "products": [{"id": 1}],
    }
    for input_path in (untidy_shop, write_tables(tmp_path / "in", tables)):
        staging.stage_orders(spark, input_path, output=str(tmp_path))
        staging.sales_fact_build(spark, input_path, output=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert collect_sorted_rows(store.read("staged_orders"), "id", "total") == [
        (1, Decimal("1.50"))
    ]
    assert collect_sorted_rows(
        store.read("quarantined_orders"), "total", "reject_reason"
    ) == [("1,50", "bad_total")]
    assert collect_sorted_rows(store.read("sales_fact"), "line_id", "sale_year") == [
        (1, 2025)
    ]
    assert collect_sorted_rows(
        store.read("quarantined_lines"), "quantity", "reject_reason"
    ) == [("one", "bad_quantity")]


def test_attributes_are_pivoted_into_typed_columns(spark, tmp_path):
    input_rows = [
        (1, 1, " Blue"),
        (1, 2, "2"),
        (1, 2, "2.0"),
        (2, 2, "deep"),
        (2, 3, "TRUE"),
        (2, 3, "false"),
        (2, 9, "?"),
    ]
    attribute_values = [
        dict(zip(["product_variant_id", "attribute_id", "value"], row))
        for row in input_rows
    ]
    tables = {
        "variant_attribute_values": attribute_values,
        "attribute_defs": generate_dirty_tables()["attribute_defs"],
    }
    staging.stage_variant_attributes(
        spark, write_tables(tmp_path / "in", tables), output=str(tmp_path)
    )

    store = TableStore(spark, str(tmp_path))
    wide_df = store.read("variant_attributes")
    assert wide_df.columns == [
        "product_variant_id",
        "shade__1",
        "depth_cm",
        "floats",
        "shade__4",
        "__5",
    ]
    assert_rows_equal(
        wide_df,
        [(1, "blue", Decimal(2), None, None, None), (2, None, None, None, None, None)],
    )
    assert collect_sorted_rows(
        store.read("quarantined_attributes"), "value", "reject_reason"
    ) == [
        ("?", "unknown_attribute"),
        ("TRUE", "conflict"),
        ("deep", "invalid"),
        ("false", "conflict"),
    ]


def test_many_attribute_columns_are_split_across_tables(spark, untidy_shop, tmp_path):
    tables = {
        "attribute_defs": [
            {"id": attribute_id, "name": f"a{attribute_id}"}
            for attribute_id in range(2_001)
        ],
        "variant_attribute_values": [
            {"product_variant_id": 1, "attribute_id": 2_000, "value": "x"}
        ],
    }
    assert staging.stage_variant_attributes(
        spark, write_tables(tmp_path / "in", tables), output=str(tmp_path)
    ).count()
    store = TableStore(spark, str(tmp_path))
    assert (
        sum(
            len(store.schema(name)) - 1
            for name in store.tables()
            if name.startswith("variant_")
        )
        == 2_001
    )
    assert_rows_equal(
        store.read("variant_attributes_5").select("product_variant_id", "a2000"),
        [(1, "x")],
    )

    staging.stage_variant_attributes(spark, untidy_shop, output=str(tmp_path))
    assert TableStore(spark, str(tmp_path)).tables() == [
        "quarantined_attributes",
        "variant_attributes",
    ]
