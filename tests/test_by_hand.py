"""Job tests on a tiny dataset, with expected results calculated by hand, independently of the jobs and their SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_files, write_tables
from tests.untidy import format_csv
from tillstone.registry import JOBS

# Order ID, customer ID, month, channel, product ID, quantity. The unit price is 2.00.
SALES = [
    (1, 1, "2025-10", "pos", 1, 10),
    (2, 1, "2025-11", "pos", 1, 20),
    (3, 1, "2025-11", "web", 2, 3),
    (4, 2, "2025-12", "web", 1, 15),
    (5, 2, "2026-01", "web", 1, 7),
    (6, 2, "2026-01", "web", 2, 6),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    orders, items, payments = [], [], []
    for order_id, customer_id, month, channel, product_id, quantity in SALES:
        amount = f"{2 * quantity}.00"
        placed_at = f"{month}-15 12:00:00"
        order_fields = {
            "customer_id": customer_id,
            "channel": channel,
            "status": "paid",
            "placed_at": placed_at,
        }
        orders.append(
            {"id": order_id, **order_fields, "subtotal": amount, "total": amount}
        )
        item_fields = {
            "product_variant_id": product_id,
            "quantity": str(quantity),
            "line_total": amount,
        }
        items.append({"id": order_id, "order_id": order_id, **item_fields})
        payments.append(
            {"id": order_id, "order_id": order_id, "status": "paid", "amount": amount}
        )
    orders[0]["discount_amount"], orders[1]["subtotal"], payments[2]["status"] = (
        "1.00",
        "41.00",
        "failed",
    )
    stock_levels = [
        (1, 1, "50", "2025"),
        (1, 1, "4", "2026"),
        (1, 2, "3", "2026"),
        (2, 1, "9", "2026"),
    ]
    tables = {
        "shop_orders": orders,
        "order_items": items,
        "payments": payments,
        "product_variants": [
            {"id": product_id, "product_id": product_id} for product_id in (1, 2)
        ],
        "products": [
            {"id": 1, "name": "Oar", "category_id": 7},
            {"id": 2, "name": "Pump"},
            {"id": 3},
        ],
        "stock_levels": [
            {
                "product_variant_id": variant_id,
                "location_id": location_id,
                "quantity_on_hand": quantity,
                "updated_at": f"{year}-01-01 00:00:00",
            }
            for variant_id, location_id, quantity, year in stock_levels
        ],
    }
    input_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda name, **options: JOBS[name](spark, input_dir, **options)


def test_stock_cover_uses_trailing_three_month_average(run):
    assert_rows_equal(
        run("stock_cover"),
        [(1, 14.0, 7, 0.5, 7.0), (2, 3.0, 9, 3.0, 0.0), (3, 0.0, 0, None, 0.0)],
    )


def test_order_reconciliation_detects_each_discrepancy_type(run):
    expected = [
        (1, "total", 20, 19),
        (2, "lines", 41, 40),
        (2, "total", 40, 41),
        (3, "payments", 6, 0),
    ]
    assert_rows_equal(run("order_reconciliation"), expected)


def test_sales_cube_counts_distinct_customers_per_grouping_set(run):
    expected = [
        ("ALL", "ALL", "ALL", 61, 122, 6, 2),
        ("ALL", "ALL", "7", 52, 104, 4, 2),
        ("ALL", "ALL", "UNKNOWN", 9, 18, 2, 2),
        ("ALL", "pos", "ALL", 30, 60, 2, 1),
        ("ALL", "pos", "7", 30, 60, 2, 1),
        ("ALL", "web", "ALL", 31, 62, 4, 2),
        ("ALL", "web", "7", 22, 44, 2, 1),
        ("ALL", "web", "UNKNOWN", 9, 18, 2, 2),
    ]
    assert_rows_equal(run("sales_cube").filter("month = 'ALL'"), expected)


def test_exponential_smoothing_selects_alpha_with_lowest_error(run):
    # After observations of 10 and 20, the level is 10 + 10 * alpha. December's actual is 15.
    assert_rows_equal(
        run("smoothed_demand_forecast"), [(1, date(2026, 1, 1), 0.5, 15.0, 7.0)]
    )


def test_cohort_retention_extends_through_last_month(run):
    october = date(2025, 10, 1)
    december = date(2025, 12, 1)
    october_cohort = [
        (october, age, 1, int(revenue > 0), revenue, float(revenue > 0))
        for age, revenue in enumerate([20, 46, 0, 0])
    ]
    assert_rows_equal(
        run("customer_cohort_retention"),
        [*october_cohort, (december, 0, 1, 1, 30, 1.0), (december, 1, 1, 1, 26, 1.0)],
    )


def test_recommender_holdout_counts_newly_purchased_product_as_hit(run):
    assert_rows_equal(run("recommender_holdout"), [(1, 2, 1, 1, 1.0)])


def test_graph_rank_propagates_from_seed_product_through_buyers(run):
    # Each of the two buyers receives half of the oar's score and passes half of that to the pump.
    assert_rows_equal(
        run("purchase_graph_rank", product_name="oar"),
        [(1, 0.15 + 0.85 / 2), (2, 0.85 / 2)],
    )


def test_category_buyers_are_deduplicated_across_months(run):
    assert_rows_equal(
        run(
            "category_buyers_between",
            first_month=date(2025, 10, 1),
            last_month=date(2025, 11, 1),
        ),
        [(7, 1)],
    )


def test_strict_staging_rejects_entire_delivery_on_bad_value_or_file(spark, tmp_path):
    order = {"id": 1, "total": "1.50", "placed_at": "2025-01-01 00:00:00"}
    files = {
        "good/orders.csv": format_csv("orders", [order, order]),
        "good/order_items.csv": format_csv("order_items", [{"quantity": "2.5"}]),
        "value/orders.csv": format_csv("orders", [order, {"total": "1,50"}]),
        "value/order_items.csv": format_csv("order_items", [{"quantity": "x"}]),
        "file/orders.csv": format_csv("orders", [order]),
    }
    expected = [
        ("good", "staged", None, None, None, None, 2, 1, 3, Decimal("2.5")),
        ("value", "bad_value", 3, "total", 2, "1,50", 0, 0, 0, 0),
        ("file", "bad_file", None, None, None, None, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        JOBS["strict_delivery_staging"](spark, write_files(tmp_path, files)), expected
    )
