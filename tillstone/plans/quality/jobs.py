"""Read-only jobs that profile the raw tables and detect data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import KNOWN_STATUSES
from tillstone.operators import attributes, profiling, reconciliation
from tillstone.operators.checks import validate_castable
from tillstone.sources.tables import (
    read_tables_by_name,
    read_sales,
    read_table,
    read_tables,
)

_TIME_COLUMNS = {
    "shop_orders": ("placed_at", "created_at", "updated_at"),
    "payments": ("paid_at", "created_at", "updated_at"),
    "customers": ("created_at", "updated_at"),
}

_ALLOWED_VALUES = {
    "shop_orders.status": KNOWN_STATUSES,
    "order_updates.status": KNOWN_STATUSES,
    "products.is_active": ("TRUE", "FALSE"),
    "product_variants.is_active": ("TRUE", "FALSE"),
}

_JOIN_KEY_PAIRS = (
    ("order_items.order_id", "shop_orders.id"),
    ("order_items.product_variant_id", "product_variants.id"),
    ("product_variants.product_id", "products.id"),
    ("products.category_id", "categories.id"),
    ("shop_orders.customer_id", "customers.id"),
    ("shop_orders.id", "payments.order_id"),
)


def post_load_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in customers, orders, order lines and payments, with a grand total, to validate a load."""
    tables = read_tables_by_name(
        spark, location, "customers", "shop_orders", "order_items", "payments"
    )
    return profiling.sum_with_grand_total(profiling.count_rows(tables), ["row_count"])


def orders_profile(
    spark: SparkSession, location: str, *, strict: bool = False
) -> DataFrame:
    """Profile the orders table: size, date range, and minimum, maximum and mean order total.

    With ``strict``, an unparseable total raises an error.
    """
    return profiling.orders_profile(
        validate_castable(read_table(spark, location, "orders"), ["total"], strict)
    )


def table_shapes(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows, columns and duplicate rows in each of the four sales tables."""
    return profiling.compute_table_shapes(read_sales(spark, location).by_name())


def date_spans(spark: SparkSession, location: str) -> DataFrame:
    """Report the date range of each timestamp column, and how many of its values are missing or invalid."""
    tables = read_tables_by_name(spark, location, *_TIME_COLUMNS)
    return profiling.profile_date_ranges(
        {name: table.select(*_TIME_COLUMNS[name]) for name, table in tables.items()}
    )


def status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by raw status value, most frequent first, to reveal misspelled statuses."""
    return profiling.status_counts(read_table(spark, location, "orders"))


def join_cardinality_check(spark: SparkSession, location: str) -> DataFrame:
    """Report key uniqueness for each join key pair, and how many rows the join would drop or add."""
    table_names = {
        column.partition(".")[0] for key_pair in _JOIN_KEY_PAIRS for column in key_pair
    }
    return profiling.profile_join_cardinalities(
        read_tables_by_name(spark, location, *table_names), _JOIN_KEY_PAIRS
    )


def value_domain_check(spark: SparkSession, location: str) -> DataFrame:
    """List the values of the ``status`` and ``is_active`` columns, and flag those that are not allowed."""
    table_names = {column.partition(".")[0] for column in _ALLOWED_VALUES}
    return profiling.check_value_domains(
        read_tables_by_name(spark, location, *table_names), _ALLOWED_VALUES
    )


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of orders, order lines and payments: missing, distinct, longest and most frequent values."""
    return profiling.profile_columns(
        read_tables_by_name(spark, location, "shop_orders", "order_items", "payments")
    )


def order_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """List the orders that do not reconcile with their order lines, discount or payments."""
    return reconciliation.find_order_discrepancies(
        *read_tables(spark, location, "orders", "order_items", "payments")
    )


def attribute_typo_repair(
    spark: SparkSession, location: str, *, ratio: int = 10
) -> DataFrame:
    """Suggest a correction for each attribute value at edit distance 1 from a much more frequent value."""
    values, definitions = read_tables(
        spark, location, "variant_attribute_values", "attribute_defs"
    )
    return attributes.find_typo_corrections(values, definitions, ratio)
