"""Jobs that apply ``order_updates`` incrementally, producing the same stored table as a full rebuild.

The first run initializes the output from the exported orders. Later runs also merge in changes to the export.
An order's current version is the most recently updated one; see ``tillstone.operators.versions``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.defaults import STORE_CHANNEL, VALID_STATUSES
from tillstone.functions.amounts import zero_if_null
from tillstone.operators import increments, versions
from tillstone.operators.lines import Statuses, get_purchases, filter_by_status
from tillstone.operators.matrix import interactions
from tillstone.operators.sales_calendar import daily_sales
from tillstone.operators.versions import (
    VERSION_COLUMNS,
    union_versions,
    to_initial_versions,
    get_new_versions,
    get_superseded_versions,
)
from tillstone.plans.changes.merging import merge_updates
from tillstone.plans.recommendation.saved import (
    INTERACTIONS,
    INTERACTION_KEY,
    build_commit_metadata,
    build_full_refresh,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.store import DELETE_FLAG_COLUMN, Replace, TableStore, Upsert
from tillstone.sources.tables import read_sales_with_table, read_tables


def orders_upsert(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Merge the updates into the stored ``orders`` table, and return it with one current version per order."""
    store, (orders, updates) = TableStore(spark, output), read_tables(
        spark, location, "orders", "order_updates"
    )
    if "orders" in store:
        updates = union_versions(orders, updates)
    else:
        store.commit({"orders": Replace(to_initial_versions(orders))})
    merge_updates(store, "orders", updates)
    return store.read("orders")


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild each order's status history (SCD Type 2) from all of its versions."""
    return versions.build_status_periods(
        *read_tables(spark, location, "orders", "order_updates")
    )


def daily_sales_restatement(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    channel: str = STORE_CHANNEL,
) -> DataFrame:
    """Restate the stored ``daily_sales`` for changed and late-arriving orders, and return the days whose sales changed.

    A changed order is subtracted from its old date and added to its new one. No other dates are recomputed.
    """
    store, (orders, updates) = TableStore(spark, output), read_tables(
        spark, location, "orders", "order_updates"
    )
    date_key = ["sale_date"]
    commit_metadata = {"daily_sales_channel": channel}
    if "daily_sales_orders" in store:
        updates = union_versions(orders, updates)
    else:
        initial_orders = to_initial_versions(orders).select(
            *VERSION_COLUMNS, "channel", "placed_at", "total"
        )
        store.commit({"daily_sales_orders": Replace(initial_orders)})
    if not store.has_marks(commit_metadata):
        store.commit(
            {
                "daily_sales": Replace(
                    daily_sales(store.read("daily_sales_orders"), channel)
                )
            },
            commit_metadata,
        )
    stored_sales = store.read("daily_sales")

    def build_sales_upsert(changes: DataFrame) -> dict[str, Upsert]:
        retractions = increments.negate_measures(
            daily_sales(get_superseded_versions(changes), channel), date_key
        )
        totals = increments.apply_deltas(
            stored_sales,
            daily_sales(get_new_versions(changes), channel).union(retractions),
            date_key,
        )
        return {
            "daily_sales": Upsert(
                totals.withColumn(DELETE_FLAG_COLUMN, F.col("order_count") == 0),
                date_key,
            )
        }

    merge_updates(store, "daily_sales_orders", updates, build_sales_upsert)
    old_sales = stored_sales.selectExpr("sale_date", "sales AS old")
    new_sales = store.read("daily_sales").selectExpr("sale_date", "sales AS new")
    comparison = old_sales.join(new_sales, date_key, "full").select(
        "sale_date",
        zero_if_null("old").alias("sales_before"),
        zero_if_null("new").alias("sales_after"),
        (zero_if_null("new") - zero_if_null("old"))
        .cast("decimal(28,2)")
        .alias("difference"),
    )
    return comparison.filter("difference != 0")


def _get_rows_to_upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that sync ``target`` with ``source``. ``is_new`` flags inserts."""
    joined = source.join(
        target.select(*INTERACTION_KEY, F.struct("product_name").alias("saved")),
        INTERACTION_KEY,
        "full",
    )
    flagged = joined.withColumns(
        {DELETE_FLAG_COLUMN: F.isnull("purchased"), "is_new": F.isnull("saved")}
    )
    return flagged.filter(
        f"{DELETE_FLAG_COLUMN} OR is_new OR product_name IS DISTINCT FROM saved.product_name"
    ).drop("saved")


def interactions_refresh(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Refresh the stored ``interactions`` from orders and order lines, and return the pairs added or removed.

    Only changed rows are written. If the table was just built, only customers with changed orders are compared.
    Otherwise all customers are, because order lines, products or the table itself may have changed since.
    """
    store, (sales, updates) = TableStore(spark, output), read_sales_with_table(
        spark, location, "order_updates"
    )
    is_first_run = "interactions_orders" not in store
    if is_first_run:
        initial_orders = to_initial_versions(sales.orders).select(
            *VERSION_COLUMNS, "customer_id", "status"
        )
        initial_load = {
            "interactions_orders": Replace(initial_orders),
            INTERACTIONS: build_full_refresh(sales, statuses),
        }
        store.commit(initial_load, build_commit_metadata(statuses))
    else:
        updates = union_versions(sales.orders, updates)
    stored_orders, stored_interactions = store.read("interactions_orders"), store.read(
        INTERACTIONS
    )
    changes = materialize(versions.detect_order_changes(stored_orders, updates))
    current_orders = stored_orders.join(
        get_new_versions(changes), "id", "left_anti"
    ).unionByName(get_new_versions(changes))
    if is_first_run:
        changed_orders = filter_by_status(
            get_superseded_versions(changes).union(get_new_versions(changes)), statuses
        )
        current_orders, stored_interactions = (
            increments.get_matching_rows(df, changed_orders, ["customer_id"])
            for df in (current_orders, stored_interactions)
        )
    current_interactions = interactions(
        get_purchases(replace(sales, orders=current_orders), statuses), sales.products
    )
    upsert_rows = materialize(
        _get_rows_to_upsert(stored_interactions, current_interactions)
    )
    upserts = {
        "interactions_orders": Upsert(get_new_versions(changes), ["id"]),
        INTERACTIONS: Upsert(upsert_rows, INTERACTION_KEY),
    }
    store.commit(upserts, build_commit_metadata(statuses))
    change_type = F.when(F.col(DELETE_FLAG_COLUMN), "removed").when(
        F.col("is_new"), "added"
    )
    return upsert_rows.select(*INTERACTION_KEY, change_type.alias("change")).dropna(
        subset="change"
    )
