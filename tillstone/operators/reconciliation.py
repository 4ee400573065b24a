"""Reconcile orders with their lines and payments, and deliveries with the stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import PAID, VALID_STATUSES
from tillstone.functions.amounts import zero_if_null
from tillstone.functions.parsing import as_money, as_time
from tillstone.operators.joins import skew_join, union_all
from tillstone.operators.lines import Statuses, filter_by_status
from tillstone.operators.records import Layouts, lookup_table_columns

SETTLEMENT_HOURS = 168


def _sum_per_order(df: DataFrame, amount_column: str, output_column: str) -> DataFrame:
    """Sum an amount per order after deduplicating on row id, order id and amount."""
    deduplicated = df.select(
        "id", "order_id", as_money(amount_column).alias("amount")
    ).distinct()
    return deduplicated.groupBy("order_id").agg(F.sum("amount").alias(output_column))


def find_order_discrepancies(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order and failed check, with the ``expected`` and ``found`` amounts.

    ``lines`` compares the subtotal with the line totals, ``total`` compares the total with subtotal minus discount,
    and ``payments`` compares a paid order's total with the amount received. An unparsable amount fails its check.
    """
    typed = orders.select(
        F.col("id").alias("order_id"),
        (F.col("status") == PAID).alias("is_paid"),
        *(
            as_money(name).alias(name)
            for name in ("subtotal", "discount_amount", "total")
        ),
    )
    order_amounts = typed.join(
        _sum_per_order(items, "line_total", "lines"), "order_id", "left"
    ).join(
        _sum_per_order(filter_by_status(payments, [PAID]), "amount", "received"),
        "order_id",
        "left",
    )

    def build_check(name: str, expected_column: str, actual: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(expected_column).cast("decimal(28,2)").alias("expected"),
            actual.cast("decimal(28,2)").alias("found"),
        )

    checks = F.array(
        build_check("lines", "subtotal", zero_if_null("lines")),
        build_check(
            "total", "total", F.col("subtotal") - zero_if_null("discount_amount")
        ),
        build_check("payments", "total", zero_if_null("received")),
    )
    results = order_amounts.select("order_id", "is_paid", F.inline(checks))
    failed = results.filter(
        "(is_paid OR check_name != 'payments') AND (expected = found) IS NOT TRUE"
    )
    return failed.drop("is_paid")


def get_payable_orders(
    orders: DataFrame, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Return the orders in the given statuses that have a parsable ``placed_at`` and ``total``."""
    columns = [
        F.col("id").alias("order_id"),
        as_time("placed_at").alias("placed_at"),
        as_money("total").alias("total"),
    ]
    return filter_by_status(orders, statuses).select(columns).dropna()


def get_received_payments(payments: DataFrame) -> DataFrame:
    """Return the deduplicated received payments that have an order id and a parsable ``paid_at`` and ``amount``."""
    columns = [
        "id",
        "order_id",
        as_time("paid_at").alias("paid_at"),
        as_money("amount").alias("amount"),
    ]
    return filter_by_status(payments, [PAID]).select(columns).dropna().distinct()


def reconcile_settlements(
    orders: DataFrame, payments: DataFrame, hours: int = SETTLEMENT_HOURS
) -> DataFrame:
    """Aggregate the payments received within ``hours`` after each payable order and flag if they cover its total."""
    deadline = F.col("placed_at") + F.make_dt_interval(hours=F.lit(hours))
    in_window = skew_join(payments, orders, "order_id").filter(
        F.col("paid_at").between(F.col("placed_at"), deadline)
    )
    payment_totals = in_window.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount")
    )
    return orders.join(payment_totals, "order_id", "left").select(
        "order_id",
        "total",
        zero_if_null("payments").alias("payment_count"),
        zero_if_null("amount").alias("paid_amount"),
        (zero_if_null("amount") >= F.col("total")).alias("is_settled"),
    )


def _as_text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _prefilter_stored_rows(
    stored: DataFrame, id_column: str, delivered: DataFrame
) -> DataFrame:
    """Filter a table's stored rows to those whose id hash matches a delivered record.

    Joining on the hash gives the join its own shuffles, so adaptive query execution can split a heavily duplicated
    row across tasks. False positives from hash collisions match no record downstream.

    Each task holds only its partition of the distinct ids. Stored rows are streamed, so duplicates use no memory.
    """
    ids = (
        delivered.select(F.col("fields")[0].alias("record_id"))
        .distinct()
        .hint("shuffle_hash")
    )
    return stored.join(
        ids,
        F.xxhash64(_as_text(stored[id_column])) == F.xxhash64(ids.record_id),
        "left_semi",
    )


def compare_records(
    delivered: DataFrame, stored_tables: Mapping[str, DataFrame], layouts: Layouts
) -> DataFrame:
    """Compare delivered records (``folder``, ``table_name``, ``fields``) with the stored rows, matched by id.

    The id is the first field. Stored values are compared as strings, with nulls as empty strings. Duplicates are
    aggregated before the join, so a record present in every delivery is compared once. Stored rows that were never
    delivered are filtered out before the cast to string, which would increase the shuffle size.
    """
    join_keys = ["table_name", "record_id"]
    stored_records = union_all(
        _prefilter_stored_rows(
            df, layouts[table][0], delivered.filter(F.col("table_name") == table)
        ).select(
            F.lit(table).alias("table_name"),
            F.array(*(_as_text(df[name]) for name in layouts[table])).alias("held"),
        )
        for table, df in stored_tables.items()
    )
    by_content = delivered.groupBy("table_name", "fields")
    versions = by_content.agg(
        F.count("*").alias("copies"), F.max("folder").alias("folder")
    )
    joined = skew_join(
        versions.withColumn("record_id", F.col("fields")[0]),
        stored_records.distinct().withColumn("record_id", F.col("held")[0]),
        join_keys,
        "left",
    )
    column_names = lookup_table_columns(layouts)
    diff_columns = F.filter(
        column_names,
        lambda _, position: F.col("fields")[position] != F.col("held")[position],
    )
    records = joined.groupBy(join_keys).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.max("folder").alias("last_folder"),
        F.count("held").alias("matched"),
        F.flatten(F.collect_set(diff_columns)).alias("differing"),
    )
    has_diff = F.size("differing") > 0
    return records.select(
        *join_keys,
        "copies",
        "versions",
        "last_folder",
        F.when(F.col("matched") == 0, "absent")
        .when(has_diff, "differs")
        .otherwise("equal")
        .alias("state"),
        F.when(
            has_diff, F.array_join(F.array_intersect(column_names, "differing"), ",")
        ).alias("differing_columns"),
    )
