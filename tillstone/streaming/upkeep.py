"""Micro-batch handlers that incrementally update stored tables.

Late-arriving rows must never be dropped, so state cannot be evicted. State that grows with the row count, such
as the IDs already counted, is therefore kept in stored tables rather than in the executors' streaming state.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import sum_or_zero
from tillstone.functions.parsing import as_money
from tillstone.operators import increments, reconciliation
from tillstone.operators.joins import union_all
from tillstone.operators.lines import Statuses, get_purchases, get_sale_lines
from tillstone.operators.matrix import interactions
from tillstone.operators.similarity import find_nearest_neighbours
from tillstone.operators.versions import get_new_versions, get_superseded_versions
from tillstone.plans.changes.merging import merge_updates
from tillstone.plans.recommendation.saved import (
    INTERACTIONS,
    INTERACTION_KEY,
    build_commit_metadata,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.store import DELETE_FLAG_COLUMN, Append, TableStore, Upsert
from tillstone.sources.tables import SalesTables
from tillstone.streaming.runner import CommitMetadata


def status_figures(orders_df: DataFrame) -> DataFrame:
    """Return the order count and total value for each status."""
    by_status = orders_df.filter("status IS NOT NULL").groupBy("status")
    return by_status.agg(
        F.count("*").alias("order_count"),
        sum_or_zero(as_money("total")).alias("total_value"),
    )


def move_orders_between_statuses(
    store: TableStore, updates: DataFrame, marks: CommitMetadata
) -> None:
    """Merge the latest order versions and adjust the totals for each changed order's old and new status."""

    def build_status_upsert(changes_df: DataFrame) -> dict[str, Upsert]:
        retractions_df = increments.negate_measures(
            status_figures(get_superseded_versions(changes_df)), ["status"]
        )
        deltas_df = status_figures(get_new_versions(changes_df)).union(retractions_df)
        totals_df = increments.apply_deltas(
            store.read("status_figures"), deltas_df, ["status"]
        )
        return {
            "status_figures": Upsert(
                totals_df.withColumn(DELETE_FLAG_COLUMN, F.col("order_count") == 0),
                ["status"],
            )
        }

    merge_updates(store, "current_orders", updates, build_status_upsert, marks)


def count_new_lines(
    store: TableStore,
    sales: SalesTables,
    statuses: Statuses,
    items: DataFrame,
    marks: CommitMetadata,
) -> None:
    """Add sale lines to each product's monthly demand, skipping IDs that were already counted."""
    group_keys = ["product_id", "month"]
    distinct_items_df = items.select(
        "id", "order_id", "product_variant_id", "quantity"
    ).distinct()
    new_items_df = increments.get_new_rows(
        distinct_items_df, store.get("counted_lines"), ["id"]
    )
    sale_lines_df = get_sale_lines(
        replace(sales, items=new_items_df), statuses, item=["id"]
    )
    new_lines_df = materialize(sale_lines_df.select("id", *group_keys, "quantity"))
    deltas_df = new_lines_df.groupBy(group_keys).agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("actual")
    )
    totals_df = increments.apply_deltas(
        store.get("monthly_demand"), deltas_df, group_keys
    )
    store.commit(
        {
            "counted_lines": Append(new_lines_df.select("id")),
            "monthly_demand": Upsert(totals_df, group_keys),
        },
        marks,
    )


def add_new_interactions(
    store: TableStore,
    sales: SalesTables,
    statuses: Statuses,
    items: DataFrame,
    marks: CommitMetadata,
) -> None:
    """Append the customer-product pairs that are not already stored."""
    new_purchases_df = increments.get_new_rows(
        get_purchases(replace(sales, items=items), statuses),
        store.get(INTERACTIONS),
        INTERACTION_KEY,
    )
    store.commit(
        {INTERACTIONS: Append(interactions(new_purchases_df, sales.products))},
        {**marks, **build_commit_metadata(statuses)},
    )


def settle_touched_orders(
    store: TableStore, hours: int, events: DataFrame, marks: CommitMetadata
) -> None:
    """Store the batch's orders and payments, and rerun reconciliation for every affected order.

    ``events`` has two struct columns, ``order`` and ``payment``. Each row populates exactly one of them.
    """

    def union_with_stored_rows(
        new_df: DataFrame, table_name: str, keys_df: DataFrame
    ) -> DataFrame:
        stored_df = store.get(table_name)
        return (
            new_df
            if stored_df is None
            else new_df.unionByName(
                increments.get_matching_rows(stored_df, keys_df, ["order_id"])
            )
        )

    payments_df = reconciliation.get_received_payments(events.select("payment.*"))
    new_payments_df = materialize(
        increments.get_new_rows(payments_df, store.get("received_payments"), ["id"])
    )
    new_orders_df = materialize(
        reconciliation.get_payable_orders(events.select("order.*"))
    )
    affected_orders_df = union_with_stored_rows(
        new_orders_df, "payable_orders", new_payments_df
    )
    matches_df = reconciliation.reconcile_settlements(
        affected_orders_df,
        union_with_stored_rows(
            new_payments_df, "received_payments", affected_orders_df
        ),
        hours,
    )
    changes = {
        "payable_orders": Append(new_orders_df),
        "received_payments": Append(new_payments_df),
        "payment_matches": Upsert(matches_df, ["order_id"]),
    }
    store.commit(changes, marks)


def rerank_affected_products(
    store: TableStore,
    sales: SalesTables,
    statuses: Statuses,
    count: int,
    items: DataFrame,
    marks: CommitMetadata,
) -> None:
    """Store new purchases and recompute nearest neighbours for the affected products only.

    The similarity of two products increases only if a new buyer has purchased both, and decreases only if either
    gained a buyer. The affected products are therefore those purchased by a new buyer and those with a neighbour
    that gained a buyer. Neighbour lists never shrink, so upserting by product and rank leaves no stale rows.
    """
    stored_purchases_df = store.get("ranked_purchases")
    new_purchases_df = materialize(
        increments.get_new_rows(
            get_purchases(replace(sales, items=items), statuses),
            stored_purchases_df,
            INTERACTION_KEY,
        )
    )
    if stored_purchases_df is None:
        neighbours_df = find_nearest_neighbours(new_purchases_df, count)
    else:
        purchased_products_df = new_purchases_df.selectExpr(
            "product_id AS recommended_product_id"
        )
        referencing_products_df = increments.get_matching_rows(
            store.read("similar_products"),
            purchased_products_df,
            ["recommended_product_id"],
        )
        buyer_history_df = increments.get_matching_rows(
            stored_purchases_df, new_purchases_df, ["customer_id"]
        )
        affected_products_df = union_all(
            df.select("product_id")
            for df in (new_purchases_df, buyer_history_df, referencing_products_df)
        )
        neighbours_df = find_nearest_neighbours(
            stored_purchases_df.unionByName(new_purchases_df),
            count,
            affected_products_df,
        )
    recommendations_df = neighbours_df.withColumnRenamed(
        "other_product_id", "recommended_product_id"
    )
    store.commit(
        {
            "ranked_purchases": Append(new_purchases_df),
            "similar_products": Upsert(recommendations_df, ["product_id", "rank"]),
        },
        marks,
    )
