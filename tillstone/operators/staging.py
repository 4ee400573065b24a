"""Cast raw columns to their types and flag invalid rows with a reject reason instead of dropping them.

A *validated* DataFrame has the raw values and a ``reject_reason``, which is null for valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import KNOWN_STATUSES
from tillstone.functions.parsing import parse_date, as_money, as_number, as_time
from tillstone.operators.joins import skew_join
from tillstone.sources.tables import SalesTables

# Monetary and other numeric columns in the source export. Columns ending in "_at" hold timestamps.
_MONEY_COLUMNS = (
    "subtotal",
    "discount_amount",
    "total",
    "unit_price",
    "line_total",
    "sale_price",
    "cost_price",
    "amount",
)
_NUMBER_COLUMNS = ("quantity", "icms_rate", "ipi_rate", "weight_kg", "installments")


def parse_column(name: str) -> Column | None:
    """Return the parsing expression for a monetary, numeric or timestamp column, or None for a text column."""
    if name in _MONEY_COLUMNS:
        return as_money(name)
    if name in _NUMBER_COLUMNS:
        return as_number(name)
    return as_time(name) if name.endswith("_at") else None


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Parse all monetary, numeric and timestamp columns. Unparseable values become null."""
    return raw_df.withColumns(
        {
            name: parsed
            for name in raw_df.columns
            if (parsed := parse_column(name)) is not None
        }
    )


def validate_orders(
    orders: DataFrame, known_statuses: Sequence[str] = KNOWN_STATUSES
) -> DataFrame:
    """Check each order's timestamp, total and status, and record the first failure in ``reject_reason``."""
    reject_reason = (
        F.when(as_time("placed_at").isNull(), "bad_placed_at")
        .when(as_money("total").isNull(), "bad_total")
        .when(
            F.isnull("status") | ~F.col("status").isin(*known_statuses),
            "unknown_status",
        )
    )
    return orders.withColumn("reject_reason", reject_reason)


def select_staging_order_columns(validated_orders: DataFrame) -> DataFrame:
    """Cast validated orders and select the staging columns."""
    return cast_columns(validated_orders).select(
        "id",
        "customer_id",
        "location_id",
        F.lower("channel").alias("channel"),
        "status",
        "subtotal",
        "discount_amount",
        "total",
        "placed_at",
        "created_at",
        "reject_reason",
    )


def validate_lines(sales: SalesTables) -> DataFrame:
    """Join each order line to its order, variant and product, flagging unmatched foreign keys and invalid values."""
    orders = sales.orders.selectExpr(
        "id AS order_id", "customer_id", "status", "placed_at", "true AS has_order"
    )
    variants = sales.variants.selectExpr(
        "id AS product_variant_id", "product_id", "true AS has_variant"
    )
    products = sales.products.selectExpr(
        "id AS product_id", "category_id", "true AS has_product"
    )
    catalogue = variants.join(products, "product_id", "left")
    lines = skew_join(
        skew_join(sales.items, orders, "order_id", "left"),
        catalogue,
        "product_variant_id",
        "left",
    )
    reject_reason = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnull("has_variant"), "no_variant")
        .when(F.isnull("has_product"), "no_product")
        .when(as_time("placed_at").isNull(), "bad_placed_at")
        .when(as_number("quantity").isNull(), "bad_quantity")
    )
    return lines.withColumn("reject_reason", reject_reason).drop(
        "has_order", "has_variant", "has_product"
    )


def select_fact_line_columns(validated_lines: DataFrame) -> DataFrame:
    """Cast validated order lines and select the fact table columns."""
    return cast_columns(
        validated_lines.withColumn("sale_date", parse_date("placed_at"))
    ).select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_variant_id",
        "product_id",
        "category_id",
        "customer_id",
        "status",
        "sale_date",
        "quantity",
        "line_total",
        "reject_reason",
    )
