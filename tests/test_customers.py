"""Tests for customer ranking and sales calendar logic, using values that can be verified by hand."""

from decimal import Decimal

from tests.support import assert_rows_equal, create_table_df, collect_sorted_rows
from tillstone.operators import customers, sales_calendar
from tillstone.sources.tables import SalesTables


def test_top_customers_filters_by_category_count_then_ranks_by_rounded_average_ticket(
    spark,
):
    totals_by_customer = {
        1: ["10.00", "10.01"],
        2: ["10.01"],
        3: ["999.00"],
        4: ["free"],
    }
    category_counts = {1: 13, 2: 14, 3: 12, 4: 13}
    orders = [
        {
            "id": 10 * customer_id + index,
            "customer_id": customer_id,
            "total": total,
            "status": "cancelled",
        }
        for customer_id in totals_by_customer
        for index, total in enumerate(totals_by_customer[customer_id])
    ]
    items = [
        {"order_id": 10 * customer_id, "product_variant_id": n}
        for customer_id, count in category_counts.items()
        for n in range(count)
    ]
    sales = SalesTables(
        create_table_df(spark, "shop_orders", orders),
        create_table_df(spark, "order_items", items),
        create_table_df(
            spark, "product_variants", [{"id": n, "product_id": n} for n in range(14)]
        ),
        create_table_df(
            spark, "products", [{"id": n, "category_id": n} for n in range(14)]
        ),
    )
    average_ticket = Decimal("10.01")
    assert_rows_equal(
        customers.get_top_customers(sales),
        [(1, 1, average_ticket, 13), (2, 2, average_ticket, 14), (3, 4, None, 13)],
    )
    assert customers.get_top_customers(sales, statuses=["paid"]).isEmpty()


def test_weekday_average_counts_days_without_store_sales_as_zero(spark):
    orders = [
        {"channel": "POS", "total": "100.01", "placed_at": "2025-06-01 10:00:00"},
        {"channel": "web", "total": "500.00", "placed_at": "2025-06-08 10:00:00"},
    ]
    averages_df = sales_calendar.compute_weekday_averages(
        sales_calendar.build_gap_filled_daily_sales(
            create_table_df(spark, "shop_orders", orders)
        )
    )
    assert collect_sorted_rows(averages_df)[0] == (1, 1, "Segunda-feira", 1, 0)
    assert collect_sorted_rows(averages_df)[-1] == (
        7,
        7,
        "Domingo",
        2,
        Decimal("50.01"),
    )
