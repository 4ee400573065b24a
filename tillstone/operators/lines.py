"""Join order lines to orders and products to build the base dataset for all sales analyses."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import VALID_STATUSES
from tillstone.functions import ColumnOrName
from tillstone.functions.dates import truncate_to_month
from tillstone.functions.parsing import as_number, as_time, prevent_filter_pushdown
from tillstone.operators.joins import skew_join
from tillstone.sources.tables import SalesTables

Statuses = Collection[str] | None


def filter_by_status(orders: DataFrame, statuses: Statuses) -> DataFrame:
    """Return the orders whose status exactly matches one of ``statuses``, or all orders if ``statuses`` is None."""
    return (
        orders if statuses is None else orders.filter(F.col("status").isin(*statuses))
    )


def map_variants_to_products(
    sales: SalesTables, product: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """``product_variant_id`` and ``product_id`` of the variants whose product exists."""
    variants = sales.variants.selectExpr("id AS product_variant_id", "product_id")
    return variants.join(
        sales.products.select(F.col("id").alias("product_id"), *product), "product_id"
    )


def get_order_lines(
    sales: SalesTables,
    statuses: Statuses,
    *,
    order: Sequence[ColumnOrName] = (),
    item: Sequence[ColumnOrName] = (),
    product: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Inner-join order lines to orders, variants and products, returning the three ids and the requested columns.

    ``order``, ``item`` and ``product`` are evaluated on their source tables before any join, so strings are parsed
    once per order or product and only typed values are shuffled. Variants are joined to products first, so the
    lines go through only two joins. Adaptive execution splits either join if an order or variant is a hot key.
    """
    orders = filter_by_status(sales.orders, statuses).select(
        F.col("id").alias("order_id"), *order
    )
    items = sales.items.select("order_id", "product_variant_id", *item)
    return skew_join(
        skew_join(items, orders, "order_id"),
        map_variants_to_products(sales, product),
        "product_variant_id",
    )


def get_sale_lines(
    sales: SalesTables,
    statuses: Statuses = VALID_STATUSES,
    *,
    order: Sequence[ColumnOrName] = (),
    item: Sequence[ColumnOrName] = (),
    product: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the order lines that count as demand, with their ``order_date``, ``month`` and ``quantity``.

    Lines with an unparseable date or quantity are dropped. Duplicate rows and returns are kept.
    """
    lines = get_order_lines(
        sales,
        statuses,
        order=[
            prevent_filter_pushdown(as_time("placed_at")).alias("order_date"),
            *order,
        ],
        item=[prevent_filter_pushdown(as_number("quantity")).alias("quantity"), *item],
        product=product,
    )
    return lines.filter("order_date IS NOT NULL AND quantity IS NOT NULL").withColumn(
        "month", truncate_to_month("order_date")
    )


def get_purchases(sales: SalesTables, statuses: Statuses = VALID_STATUSES) -> DataFrame:
    """Return the distinct (``customer_id``, ``product_id``) purchase pairs, regardless of variant or quantity."""
    lines = get_order_lines(sales, statuses, order=["customer_id"])
    return (
        lines.filter("customer_id IS NOT NULL")
        .select("customer_id", "product_id")
        .distinct()
    )


def get_customer_month_lines(
    sales: SalesTables, statuses: Statuses, product: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the order lines that have a ``customer_id`` and a valid order date, with the order ``month``."""
    month = prevent_filter_pushdown(truncate_to_month(as_time("placed_at"))).alias(
        "month"
    )
    lines = get_order_lines(
        sales, statuses, order=["customer_id", month], product=product
    )
    return lines.filter("customer_id IS NOT NULL AND month IS NOT NULL")


def get_first_purchases(
    sales: SalesTables, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return the first purchase ``month`` per customer and product, ignoring orders without a valid date."""
    return (
        get_customer_month_lines(sales, statuses)
        .groupBy("customer_id", "product_id")
        .agg(F.min("month").alias("month"))
    )


def sum_units_bought(
    sales: SalesTables, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Sum the ``units`` purchased per customer and product, net of returns."""
    lines = get_order_lines(
        sales,
        statuses,
        order=["customer_id"],
        item=[as_number("quantity").alias("quantity")],
    )
    return (
        lines.groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .dropna()
    )


def get_baskets(sales: SalesTables, statuses: Statuses = VALID_STATUSES) -> DataFrame:
    """Return the distinct (``order_id``, ``product_id``) pairs."""
    return get_order_lines(sales, statuses).select("order_id", "product_id").distinct()
