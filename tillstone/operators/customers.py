"""Customer value and purchasing metrics. A *ticket* is the total value of one order.

Unless a function says otherwise, orders of every status are included; pass ``statuses`` to filter them.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.defaults import MIN_CATEGORIES, TOP_CUSTOMERS, VALID_STATUSES
from tillstone.functions.amounts import rounded_mean, zero_if_null
from tillstone.functions.dates import truncate_to_month, month_diff
from tillstone.functions.parsing import (
    as_money,
    as_number,
    as_time,
    prevent_filter_pushdown,
)
from tillstone.operators.graphs import label_components
from tillstone.operators.joins import skew_join
from tillstone.operators.lines import Statuses, get_order_lines, filter_by_status
from tillstone.operators.ranking import top_per_group, top_rows
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import SalesTables


def mean_ticket(order_total: Column) -> Column:
    """Return an aggregate expression for the average order value, rounded to cents."""
    return rounded_mean(F.sum(order_total), F.count(order_total)).cast("decimal(18,2)")


def compute_average_tickets(
    orders: DataFrame, statuses: Statuses = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each customer's ``avg_ticket`` at order grain, so that it is not weighted by the number of lines."""
    customer_orders = filter_by_status(orders, statuses).filter(
        "customer_id IS NOT NULL"
    )
    tickets = customer_orders.select(
        *by, "customer_id", as_money("total").alias("ticket")
    )
    return tickets.groupBy(*by, "customer_id").agg(
        mean_ticket(F.col("ticket")).alias("avg_ticket")
    )


def count_distinct_categories(
    sales: SalesTables, statuses: Statuses = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct categories for each customer with at least one order line that joins to a product."""
    lines = get_order_lines(
        sales, statuses, order=[*by, "customer_id"], product=["category_id"]
    )
    per_customer = lines.filter("customer_id IS NOT NULL").groupBy(*by, "customer_id")
    return per_customer.agg(F.count_distinct("category_id").alias("category_count"))


def compute_customer_metrics(
    sales: SalesTables, statuses: Statuses = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``avg_ticket`` and ``category_count``, grouped by customer and the order columns in ``by``."""
    tickets = compute_average_tickets(sales.orders, statuses, by)
    return tickets.join(
        count_distinct_categories(sales, statuses, by), [*by, "customer_id"]
    )


def _order_by_ticket_desc() -> list[Column]:
    return [F.desc_nulls_last("avg_ticket"), F.asc("customer_id")]


def get_top_customers(
    sales: SalesTables,
    top_k: int = TOP_CUSTOMERS,
    min_categories: int = MIN_CATEGORIES,
    statuses: Statuses = None,
) -> DataFrame:
    """Return the top customers by rounded average ticket, among those with at least ``min_categories`` categories."""
    eligible = compute_customer_metrics(sales, statuses).filter(
        F.col("category_count") >= min_categories
    )
    return top_rows(eligible, _order_by_ticket_desc(), top_k)


def get_top_customers_by_year(
    sales: SalesTables,
    top_k: int = TOP_CUSTOMERS,
    min_categories: int = MIN_CATEGORIES,
    statuses: Statuses = None,
) -> DataFrame:
    """Rank customers as in ``get_top_customers`` within each ``order_year``, adding their previous year's rank."""
    orders_with_year = sales.orders.withColumn(
        "order_year", prevent_filter_pushdown(F.year(as_time("placed_at")))
    )
    metrics = compute_customer_metrics(
        replace(sales, orders=orders_with_year), statuses, by=["order_year"]
    )
    eligible = metrics.filter(F.col("category_count") >= min_categories)
    ranked = top_per_group(eligible, ["order_year"], _order_by_ticket_desc(), top_k)
    previous_year_window = (
        Window.partitionBy("customer_id").orderBy("order_year").rangeBetween(-1, -1)
    )
    previous_rank = F.max("rank").over(previous_year_window).alias("previous_rank")
    return ranked.select(
        "order_year",
        "rank",
        "customer_id",
        "avg_ticket",
        "category_count",
        previous_rank,
    )


def _sum_units_by_category(
    sales: SalesTables, categories: DataFrame, statuses: Statuses, by: Sequence[str]
) -> DataFrame:
    """Sum ``units`` by category and the order columns in ``by``, adding names and dropping unmatched categories."""
    quantity = as_number("quantity").alias("quantity")
    lines = get_order_lines(
        sales, statuses, order=by, item=[quantity], product=["category_id"]
    )
    units = (
        lines.groupBy(*by, "category_id").agg(F.sum("quantity").alias("units")).dropna()
    )
    return skew_join(
        units,
        categories.selectExpr("id AS category_id", "name AS category_name"),
        "category_id",
    )


def get_cohort_top_categories(
    sales: SalesTables,
    categories: DataFrame,
    cohort: DataFrame,
    top_k: int = 1,
    statuses: Statuses = None,
) -> DataFrame:
    """Return the top categories by units sold to the customers in ``cohort``.

    The cohort's orders are materialized first, so that Spark can avoid shuffling the lines if there are few orders.
    """
    filtered_orders = sales.orders.join(
        cohort.select("customer_id"), "customer_id", "left_semi"
    )
    cohort_orders = materialize(filtered_orders.select("id", "status"))
    units = _sum_units_by_category(
        replace(sales, orders=cohort_orders), categories, statuses, by=[]
    )
    top_categories = units.orderBy(F.desc("units"), "category_id").limit(top_k)
    return top_categories.select(
        "category_id", "category_name", F.col("units").alias("total_quantity")
    )


def get_favourite_categories(
    sales: SalesTables, categories: DataFrame, statuses: Statuses = None
) -> DataFrame:
    """Return each customer's top category by units bought, along with their total units across all categories."""
    units = _sum_units_by_category(sales, categories, statuses, by=["customer_id"])
    top_category = F.min(F.struct(-F.col("units"), "category_id", "category_name"))
    return units.groupBy("customer_id").agg(
        top_category["category_id"].alias("category_id"),
        top_category["category_name"].alias("category_name"),
        F.max("units").alias("category_quantity"),
        F.sum("units").cast("decimal(28,3)").alias("total_quantity"),
    )


def compute_cohort_retention(
    orders: DataFrame, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Compute monthly active customers and revenue per first-purchase cohort, through the last valid order's month."""
    activity = materialize(
        filter_by_status(orders, statuses)
        .withColumn(
            "month", prevent_filter_pushdown(truncate_to_month(as_time("placed_at")))
        )
        .filter("customer_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("customer_id", "month")
        .agg(F.sum(as_money("total")).alias("spent"))
    )
    cohort_metrics = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", month_diff("cohort_month", "month").alias("age"))
        .agg(
            F.struct(F.count("*").alias("buyers"), F.sum("spent").alias("spent")).alias(
                "cell"
            )
        )
    )
    # A cohort has at most one entry per calendar month, so the map is small enough to fit in one row.
    metrics_by_age = F.map_from_entries(F.collect_list(F.struct("age", "cell")))
    cohorts = cohort_metrics.groupBy("cohort_month").agg(metrics_by_age.alias("cells"))
    cohorts = cohorts.withColumn("last_month", activity.select(F.max("month")).scalar())
    ages = F.explode(F.sequence(F.lit(0), month_diff("cohort_month", "last_month")))
    cohort_size = F.col("cells")[0]["buyers"]
    month_metrics = F.try_element_at("cells", "months_since")
    return cohorts.withColumn("months_since", ages).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        zero_if_null(month_metrics["buyers"]).alias("active_customers"),
        zero_if_null(month_metrics["spent"]).cast("decimal(28,2)").alias("revenue"),
        (zero_if_null(month_metrics["buyers"]) / cohort_size).alias("retention"),
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer records that are transitively linked by a shared tax id or email address.

    Placeholder values are ignored: a tax id must contain a non-zero digit and an email an ``@``. Each record is
    linked only to the lowest customer id with the same match key, so a hot key produces no more edges than rows.
    """
    tax_id_digits = F.regexp_replace("tax_id", "[^0-9]+", "")
    email = F.lower(F.trim("email"))
    match_keys = F.array(
        F.when(tax_id_digits.rlike("[1-9]"), tax_id_digits),
        F.when(email.contains("@"), email),
    )
    node_keys = customers.select(
        F.col("id").alias("node"), F.explode(match_keys).alias("key")
    ).filter("key IS NOT NULL")
    key_stats = node_keys.groupBy("key").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    edges = skew_join(node_keys, key_stats.filter("holders > 1"), "key").select(
        "node", "neighbour"
    )
    components = label_components(customers.selectExpr("id AS node"), edges)
    return components.toDF("customer_id", "group_id", "group_size")


def compute_buyer_metrics(
    sales: SalesTables, customers: DataFrame, statuses: Statuses = None
) -> DataFrame:
    """Compute customer metrics and order counts per resolved identity. Each unregistered customer is its own group."""
    customer_orders = (
        filter_by_status(sales.orders, statuses)
        .filter("customer_id IS NOT NULL")
        .select("id", "customer_id", "total")
    )
    resolved_orders = materialize(
        skew_join(
            customer_orders, resolve_identities(customers), "customer_id", "left"
        ).selectExpr(
            "id",
            "coalesce(group_id, customer_id) AS customer_id",
            "coalesce(group_size, 1) AS group_size",
            "total",
        )
    )
    tickets = resolved_orders.groupBy("customer_id", "group_size").agg(
        F.count("*").alias("order_count"),
        mean_ticket(as_money("total")).alias("avg_ticket"),
    )
    metrics = tickets.join(
        count_distinct_categories(replace(sales, orders=resolved_orders)), "customer_id"
    )
    return metrics.withColumnRenamed("customer_id", "group_id")
