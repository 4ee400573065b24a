"""Tests that jobs reject input that would produce incorrect results."""

import pytest

from tests.support import (
    assert_rows_equal,
    create_df_from_columns,
    write_files,
    write_tables,
)
from tests.untidy import generate_dirty_tables
from tillstone import errors
from tillstone.defaults import FORECAST_PRODUCT
from tillstone.operators.checks import checked_join, require_values
from tillstone.operators.products import resolve_product, filter_sales_by_product_name
from tillstone.registry import JOBS
from tillstone.sources.tables import SalesTables


def test_checked_join_rejects_duplicate_keys_even_if_unmatched(spark):
    fact_df = create_df_from_columns(spark, key=[1, 1, None])
    lookup_df = create_df_from_columns(
        spark, key=[1, None, None], label=["a", "b", "c"]
    )
    assert_rows_equal(
        checked_join(fact_df, lookup_df, ["key"], "left"),
        [(1, "a"), (1, "a"), (None, None)],
    )
    with pytest.raises(errors.DuplicateKeyError, match="right"):
        checked_join(fact_df, create_df_from_columns(spark, key=[1, 9, 9]), ["key"])
    with pytest.raises(errors.DuplicateKeyError, match="left"):
        checked_join(fact_df, lookup_df, ["key"], cardinality="one_to_one")


def test_require_values_rejects_out_of_domain_values(spark):
    require_values(create_df_from_columns(spark, flag=[0, 1]), "flag", [0, 1])
    for invalid_value in (2, None):
        with pytest.raises(errors.ValueDomainError, match=str(invalid_value)):
            require_values(
                create_df_from_columns(spark, flag=[0, invalid_value]), "flag", [0, 1]
            )


def test_error_lists_all_missing_inputs(spark, tmp_path):
    with pytest.raises(
        errors.MissingInputError, match="order_items, product_variants, products"
    ):
        JOBS["dashboard_refresh"](spark, write_files(tmp_path, {"orders.csv": "id\n"}))


def test_error_lists_missing_columns_in_sorted_order(spark, tmp_path):
    files = {
        f"{table}.csv": "id\n"
        for table in ("orders", "order_items", "product_variants", "products")
    }
    with pytest.raises(
        errors.MissingColumnsError,
        match="orders lacks the columns customer_id, status$",
    ):
        JOBS["similar_products"](spark, write_files(tmp_path, files))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("product_demand_forecast", "shop_orders"),
        ("interactions_dataset", "product_variants"),
        ("similar_products", "products"),
        ("demand_lines", "shop_orders"),
        ("demand_backtest", "product_variants"),
        ("catalogue_recommendations", "products"),
        ("sales_fact_build", "shop_orders"),
    ],
)
def test_job_fails_on_duplicate_lookup_key(spark, tmp_path, job, table):
    tables = generate_dirty_tables()
    tables[table].append(tables[table][0])
    with pytest.raises(errors.DuplicateKeyError, match=table.removeprefix("shop_")):
        JOBS[job](spark, write_tables(tmp_path, tables))


def test_product_lookup_requires_unique_match_unless_first_match_is_allowed(spark):
    products_df = create_df_from_columns(
        spark, id=[3, 2, 1], name=["Café Pot", "\tCAFÉ POT ", "Cafe Pot"]
    )
    assert resolve_product(products_df, "cafe pot") == 1
    assert resolve_product(products_df, "café pot", on_ambiguous="first") == 2
    assert (
        resolve_product(
            products_df,
            "café pot",
            among=create_df_from_columns(spark, product_id=[1, 3, 3]),
        )
        == 3
    )
    for name in ("café pot", "kettle"):
        with pytest.raises(errors.ProductLookupError):
            resolve_product(products_df, name)
    with pytest.raises(errors.ProductLookupError, match="no variant"):
        filter_sales_by_product_name(
            SalesTables(
                None,
                None,
                create_df_from_columns(spark, id=[7], product_id=[1]),
                products_df,
            ),
            "café pot",
        )


def test_product_forecast_requires_full_window_before_holdout(spark, untidy_shop):
    with pytest.raises(
        errors.InsufficientHistoryError, match="must cover 2021-01 to 2026-03"
    ):
        JOBS["product_demand_forecast"](
            spark, untidy_shop, product_name=FORECAST_PRODUCT.lower(), window=60
        )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("orders_profile", "total"),
        ("top_customers_category", "quantity"),
        ("weekday_store_sales", "placed_at"),
    ],
)
def test_strict_casts_fail_on_unparseable_value(spark, tmp_path, name, column):
    valid_row = {
        "id": 1,
        "total": "1.50",
        "quantity": "2",
        "placed_at": "2025-01-01 00:00:00",
    }
    tables = dict.fromkeys(["shop_orders", "order_items"], [valid_row, {"id": 2}])
    JOBS[name](spark, write_tables(tmp_path / "good", tables), strict=True)
    tables = dict.fromkeys(tables, [{**valid_row, column: "1,5"}])
    with pytest.raises(errors.ValueDomainError, match=f"{column} '1,5'"):
        JOBS[name](spark, write_tables(tmp_path / "bad", tables), strict=True)
