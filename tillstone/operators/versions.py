"""Resolve order versions that may arrive late, duplicated or out of order.

The current version has the latest ``updated_at``; unparseable timestamps sort as oldest. Ties are broken by the
highest ``update_id``. The originally exported row has a null ``update_id``, so it ranks last in any tie.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.parsing import as_time
from tillstone.operators.increments import get_matching_rows
from tillstone.operators.joins import skew_join, union_all
from tillstone.operators.ranking import first_per_group
from tillstone.sources.scratch import materialize

# Columns required to compare a stored order with an incoming version.
VERSION_COLUMNS = ("id", "updated_at", "update_id")

# Orders with more updates than this are treated as hot keys, and their history is split across tasks.
HOT_ORDER_UPDATE_THRESHOLD = 50_000


def to_initial_versions(orders: DataFrame) -> DataFrame:
    """Convert exported orders to the version schema by adding a null ``update_id``."""
    return orders.withColumn("update_id", F.lit(None).cast("bigint"))


def union_versions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the exported orders with their updates."""
    return to_initial_versions(orders).unionByName(updates, allowMissingColumns=True)


def _version_sort_key(prefix: str = "") -> Column:
    """Build a sort key that orders versions from oldest to newest. Null struct fields sort first."""
    return F.struct(
        as_time(f"{prefix}updated_at").alias("time"), F.col(f"{prefix}update_id")
    )


def detect_order_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per changed order, with its ``before`` and ``after`` versions.

    Both structs have the stored table's columns, and ``before`` is null for a new order. The updates may include a
    newer export (via ``to_initial_versions``), whose rows replace those of the earlier export where they differ.
    """
    latest_updates = first_per_group(
        updates.select(stored.columns), ["id"], [_version_sort_key().desc()]
    )
    version = F.struct(*stored.columns)
    after = latest_updates.select("id", version.alias("after"))
    joined = after.join(
        get_matching_rows(stored, updates, ["id"]).select(
            "id", version.alias("before")
        ),
        "id",
        "left",
    )
    is_reexported = (
        F.isnull("before.update_id")
        & F.isnull("after.update_id")
        & (F.col("before") != F.col("after"))
    )
    is_change = (
        F.isnull("before")
        | (_version_sort_key("after.") > _version_sort_key("before."))
        | is_reexported
    )
    return joined.filter(is_change).select("before", "after")


def get_superseded_versions(changes: DataFrame) -> DataFrame:
    """Return the superseded stored versions from the output of ``detect_order_changes``."""
    return changes.filter("before IS NOT NULL").select("before.*")


def get_new_versions(changes: DataFrame) -> DataFrame:
    """Return the new current versions from the output of ``detect_order_changes``."""
    return changes.select("after.*")


def _compute_status_runs(
    versions: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive equal statuses into periods, numbered from 1 per order and ``partition_cols``."""
    time_window = Window.partitionBy("order_id", *partition_cols).orderBy(
        "valid_from", F.desc_nulls_last("update_id")
    )
    for column in ("valid_from", "status"):
        is_duplicate = F.col(column) == F.lag(column).over(time_window)
        versions = versions.withColumn("repeats", is_duplicate).filter(
            "repeats IS NOT TRUE"
        )
    return versions.withColumns(
        {
            "period_no": F.row_number().over(time_window),
            "valid_to": F.lead("valid_from").over(time_window),
        }
    )


def _compute_status_runs_by_day(versions: DataFrame) -> DataFrame:
    """Compute the same periods as ``_compute_status_runs`` without a window over all versions of an order.

    Status changes are detected within each day, which has at most 86,400 distinct timestamps. Runs are then
    merged across days using one summary row per day.
    """
    deduplicated = first_per_group(
        versions, ["order_id", "valid_from"], [F.desc_nulls_last("update_id")]
    )
    runs = materialize(
        _compute_status_runs(
            deduplicated.withColumn("day", F.col("valid_from").cast("date")), ["day"]
        )
    )
    daily_summary = runs.groupBy("order_id", "day").agg(
        F.min_by(F.struct("status", "valid_from", "valid_to"), "period_no").alias(
            "opening"
        ),
        F.max_by("status", "period_no").alias("closing_status"),
        F.max("period_no").alias("runs"),
    )
    day_window = Window.partitionBy("order_id").orderBy("day")
    later_days_window = (
        Window.partitionBy("order_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # A day's first run continues the previous period only if the status is unchanged.
    is_continuation = (
        F.col("opening.status")
        .eqNullSafe(F.lag("closing_status").over(day_window))
        .cast("int")
    )
    day_offsets = daily_summary.withColumn("continued", is_continuation).select(
        "order_id",
        "day",
        "continued",
        (F.sum(F.col("runs") - F.col("continued")).over(day_window) - F.col("runs"))
        .cast("int")
        .alias("offset"),
        F.min(F.expr("IF(continued = 1, opening.valid_to, opening.valid_from)"))
        .over(later_days_window)
        .alias("next_change"),
    )
    periods = runs.join(day_offsets, ["order_id", "day"]).filter(
        "period_no > continued"
    )
    return periods.withColumns(
        {
            "period_no": F.col("offset") + F.col("period_no"),
            "valid_to": F.coalesce("valid_to", "next_change"),
        }
    )


def build_status_periods(
    orders: DataFrame, updates: DataFrame, busy_above: int = HOT_ORDER_UPDATE_THRESHOLD
) -> DataFrame:
    """Build each order's status history (SCD Type 2) from all versions with a status and a valid timestamp."""
    versions = (
        union_versions(orders, updates)
        .select(
            F.col("id").alias("order_id"),
            "status",
            "update_id",
            as_time("updated_at").alias("valid_from"),
        )
        .dropna(subset=["status", "valid_from"])
    )
    hot_keys = materialize(
        updates.groupBy(F.col("id").alias("order_id"))
        .count()
        .filter(F.col("count") > busy_above)
    )
    if hot_keys.isEmpty():
        period_dfs = [_compute_status_runs(versions, [])]
    else:
        regular_versions, hot_versions = (
            skew_join(versions, hot_keys, "order_id", how)
            for how in ("left_anti", "left_semi")
        )
        period_dfs = [
            _compute_status_runs(regular_versions, []),
            _compute_status_runs_by_day(hot_versions),
        ]
    return union_all(
        df.select("order_id", "period_no", "status", "valid_from", "valid_to")
        for df in period_dfs
    )
