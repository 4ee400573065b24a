"""Customer analytics jobs. A *ticket* is an order's total.

If ``statuses`` is omitted, all orders are included. With ``strict``, an unparseable total or quantity raises an error.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import MIN_CATEGORIES, TOP_CUSTOMERS, VALID_STATUSES
from tillstone.operators import customers
from tillstone.operators.checks import validate_castable
from tillstone.operators.lines import Statuses
from tillstone.sources.tables import (
    SalesTables,
    read_sales,
    read_sales_with_table,
    read_table,
)


def _validate_ticket_inputs(sales: SalesTables, strict: bool) -> SalesTables:
    validate_castable(sales.orders, ["total"], strict)
    return sales


def average_ticket(
    spark: SparkSession,
    location: str,
    *,
    statuses: Statuses = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the average ticket per customer, including customers whose orders have no order lines."""
    return customers.compute_average_tickets(
        validate_castable(read_table(spark, location, "orders"), ["total"], strict),
        statuses,
    )


def category_diversity(
    spark: SparkSession, location: str, *, statuses: Statuses = None
) -> DataFrame:
    """Count the distinct categories that each customer purchased from."""
    return customers.count_distinct_categories(read_sales(spark, location), statuses)


def customer_metrics(
    spark: SparkSession,
    location: str,
    *,
    statuses: Statuses = None,
    strict: bool = False,
) -> DataFrame:
    """Compute the average ticket and category count for each customer who purchased a known product."""
    return customers.compute_customer_metrics(
        _validate_ticket_inputs(read_sales(spark, location), strict), statuses
    )


def customer_metrics_per_buyer(
    spark: SparkSession,
    location: str,
    *,
    statuses: Statuses = None,
    strict: bool = False,
) -> DataFrame:
    """Compute ``customer_metrics`` per resolved buyer, merging registrations linked by ``customer_identity_groups``."""
    sales, registrations = read_sales_with_table(spark, location, "customers")
    return customers.compute_buyer_metrics(
        _validate_ticket_inputs(sales, strict), registrations, statuses
    )


def top_customers(
    spark: SparkSession,
    location: str,
    *,
    count: int = TOP_CUSTOMERS,
    min_categories: int = MIN_CATEGORIES,
    statuses: Statuses = None,
    strict: bool = False,
) -> DataFrame:
    """Rank the top customers by average ticket, among those who bought from at least ``min_categories`` categories."""
    return customers.get_top_customers(
        _validate_ticket_inputs(read_sales(spark, location), strict),
        count,
        min_categories,
        statuses,
    )


def top_customers_category(
    spark: SparkSession,
    location: str,
    *,
    count: int = TOP_CUSTOMERS,
    min_categories: int = MIN_CATEGORIES,
    statuses: Statuses = None,
    strict: bool = False,
) -> DataFrame:
    """Find the top category by total units purchased across the ``top_customers`` cohort."""
    sales, categories = read_sales_with_table(spark, location, "categories")
    validate_castable(sales.items, ["quantity"], strict)
    cohort = customers.get_top_customers(
        _validate_ticket_inputs(sales, strict), count, min_categories, statuses
    )
    return customers.get_cohort_top_categories(
        sales, categories, cohort, statuses=statuses
    )


def top_customers_by_year(
    spark: SparkSession,
    location: str,
    *,
    count: int = TOP_CUSTOMERS,
    min_categories: int = MIN_CATEGORIES,
    statuses: Statuses = None,
) -> DataFrame:
    """Rank the ``top_customers`` of each calendar year, and show which were also ranked in the previous year."""
    return customers.get_top_customers_by_year(
        read_sales(spark, location), count, min_categories, statuses
    )


def customer_top_category(
    spark: SparkSession, location: str, *, statuses: Statuses = None
) -> DataFrame:
    """Find each customer's top category by units purchased."""
    return customers.get_favourite_categories(
        *read_sales_with_table(spark, location, "categories"), statuses
    )


def customer_cohort_retention(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of the first valid order."""
    return customers.compute_cohort_retention(
        read_table(spark, location, "orders"), statuses
    )


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group registrations that belong to the same buyer, matching transitively on shared tax ids and addresses."""
    return customers.resolve_identities(read_table(spark, location, "customers"))
