"""Streaming jobs. Each incrementally updates a table in the store at ``output`` and returns it once caught up.

The source is a Parquet file or a folder into which completed files are moved. Rerun a job with the same
output to process new data, or set ``poll_seconds`` to keep it running. Late rows are never dropped, and
results are unaffected by arrival order, batch size or restarts. Static tables are read as of the time
the job starts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K, VALID_STATUSES
from tillstone.functions.amounts import sum_or_zero
from tillstone.functions.parsing import parse_date, as_money, as_time
from tillstone.functions.text import channel_label
from tillstone.operators import loading
from tillstone.operators.customers import mean_ticket
from tillstone.operators.lines import Statuses
from tillstone.operators.reconciliation import SETTLEMENT_HOURS
from tillstone.operators.records import filter_files_by_table
from tillstone.operators.versions import to_initial_versions
from tillstone.plans.recommendation.saved import INTERACTIONS
from tillstone.sources.deliveries import (
    FILE_KEY_COLUMNS,
    filter_csv_files,
    find_landing_table,
    list_files,
)
from tillstone.sources.layouts import EXPECTED_COLUMNS
from tillstone.sources.store import Replace, TableStore, Upsert
from tillstone.sources.tables import SalesTables, read_table, read_tables
from tillstone.streaming import upkeep
from tillstone.streaming.runner import BATCH_BYTES, StreamSource, CommitMetadata


def _upsert_streaming_aggregate(
    source: StreamSource,
    agg_df: DataFrame,
    store: TableStore,
    table: str,
    key: list[str],
) -> DataFrame:
    """Upsert a streaming aggregation into the store. Each micro-batch contains only the groups that changed."""
    return source.run(
        agg_df,
        store,
        table,
        lambda batch_df, metadata: store.commit(
            {table: Upsert(batch_df, key)}, metadata
        ),
    )


def _read_sales_stream(source: StreamSource) -> SalesTables:
    """Read the sales tables, with order lines as a stream and the rest as static DataFrames."""
    orders_df, variants_df, products_df = read_tables(
        source.spark, source.location, "orders", "product_variants", "products"
    )
    return SalesTables(orders_df, source.read("order_items"), variants_df, products_df)


def stream_raw_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    table: str = "order_items",
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load one table's valid files exactly once as deliveries arrive.

    Rejected files are recorded in the store's ledger with a reason. A table with no predefined schema takes its
    columns from the first valid header.
    """
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)

    def list_table_files() -> DataFrame:
        return filter_files_by_table(
            filter_csv_files(list_files(spark, location)), [table]
        )

    expected_columns = {
        table: EXPECTED_COLUMNS.get(table)
        or loading.expected_layouts(list_table_files(), [table], store)[table]
    }
    is_folder_source = not find_landing_table(spark, location)

    def load_batch(files_df: DataFrame, metadata: CommitMetadata) -> None:
        if is_folder_source:
            files_df = files_df.unionByName(
                loading.overlooked_files(store, list_table_files())
            ).dropDuplicates(FILE_KEY_COLUMNS)
        loading.load_new_files(
            store, files_df, expected_columns, keep_folder=True, marks=metadata
        )

    source.run(
        source.read_deliveries(table), store, loading.stored_name(table), load_batch
    )
    if (
        is_folder_source
        and not (
            missed_files_df := loading.overlooked_files(store, list_table_files())
        ).isEmpty()
    ):
        loading.load_new_files(
            store, missed_files_df, expected_columns, keep_folder=True
        )
    return store.read(loading.stored_name(table))


def stream_daily_sales(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``channel_sales``: order count and sales per day and channel, including late-arriving orders."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    key = ["sale_date", "channel"]
    orders_df = source.read("orders").select(
        parse_date("placed_at").alias("sale_date"),
        channel_label("channel").alias("channel"),
        as_money("total").alias("total"),
    )
    daily_groups = orders_df.filter("sale_date IS NOT NULL").groupBy(key)
    agg_df = daily_groups.agg(
        F.count("*").alias("order_count"), sum_or_zero("total").alias("sales")
    )
    return _upsert_streaming_aggregate(
        source, agg_df, TableStore(spark, output), "channel_sales", key
    )


def stream_customer_ticket(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``customer_tickets``: each customer's order count, average order value and latest order."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    placed_at = as_time("placed_at")
    orders_df = (
        source.read("orders")
        .filter("customer_id IS NOT NULL")
        .select(
            "customer_id",
            as_money("total").alias("total"),
            F.when(
                placed_at.isNotNull(), F.struct(placed_at.alias("placed_at"), "id")
            ).alias("dated_order"),
        )
    )
    agg_df = orders_df.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        mean_ticket(F.col("total")).alias("avg_ticket"),
        F.max("dated_order")["id"].alias("last_order_id"),
        F.max("dated_order")["placed_at"].alias("last_placed_at"),
    )
    return _upsert_streaming_aggregate(
        source, agg_df, TableStore(spark, output), "customer_tickets", ["customer_id"]
    )


def stream_status_counts(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stream of order updates to ``current_orders`` and keep the ``status_figures`` aggregates in sync."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)
    if "current_orders" not in store:
        orders_df = to_initial_versions(read_table(spark, location, "orders"))
        store.commit(
            {
                "current_orders": Replace(orders_df),
                "status_figures": Replace(upkeep.status_figures(orders_df)),
            }
        )
    process_batch = partial(upkeep.move_orders_between_statuses, store)
    return source.run(
        source.read("order_updates"), store, "status_figures", process_batch
    )


def stream_monthly_demand(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    statuses: Statuses = VALID_STATUSES,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``monthly_demand`` from a stream of order lines, deduplicating redelivered lines."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)
    sales = _read_sales_stream(source)
    return source.run(
        sales.items,
        store,
        "monthly_demand",
        partial(upkeep.count_new_lines, store, sales, statuses),
    )


def stream_interactions(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    statuses: Statuses = VALID_STATUSES,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add each customer-product pair to the ``interactions`` table on its first purchase."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)
    sales = _read_sales_stream(source)
    return source.run(
        sales.items,
        store,
        INTERACTIONS,
        partial(upkeep.add_new_interactions, store, sales, statuses),
    )


def stream_payment_match(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    hours: int = SETTLEMENT_HOURS,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``payment_matches``: whether each valid order was paid in full within ``hours``.

    Orders and payments are both streams, and a payment may arrive before its order.
    """
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)
    orders_df = source.read("orders").selectExpr(
        "struct(id, status, placed_at, total) AS order"
    )
    payments_df = source.read("payments").selectExpr(
        "struct(id, order_id, status, paid_at, amount) AS payment"
    )
    events_df = orders_df.unionByName(payments_df, allowMissingColumns=True)
    return source.run(
        events_df,
        store,
        "payment_matches",
        partial(upkeep.settle_touched_orders, store, hours),
    )


def stream_similar_products(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    count: int = DEFAULT_TOP_K,
    statuses: Statuses = VALID_STATUSES,
    poll_seconds: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain ``similar_products``, the top ``count`` similar products per product, as order lines arrive."""
    source = StreamSource(spark, location, poll_seconds, batch_bytes)
    store = TableStore(spark, output)
    sales = _read_sales_stream(source)
    process_batch = partial(
        upkeep.rerank_affected_products, store, sales, statuses, count
    )
    return source.run(sales.items, store, "similar_products", process_batch)
