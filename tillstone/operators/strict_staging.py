"""Stage deliveries with strict casts: any invalid file or value rejects the entire delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import zero_if_null
from tillstone.operators import loading, records, staging
from tillstone.operators.joins import skew_join, union_all
from tillstone.sources.layouts import EXPECTED_COLUMNS
from tillstone.sources.scratch import materialize

# The columns that must parse, in the order in which failures are reported.
STRICT_COLUMNS = {"orders": ("total", "placed_at"), "order_items": ("quantity",)}

_LAYOUTS = {table: EXPECTED_COLUMNS[table] for table in STRICT_COLUMNS}


def _find_invalid_files(folders: DataFrame, validation_results: DataFrame) -> DataFrame:
    per_table = validation_results.groupBy("folder", "table_name")
    received = per_table.agg(
        F.count("*").alias("files"), F.min("reject_reason").alias("why")
    )
    expected = folders.select(
        "folder", F.explode(F.lit(list(_LAYOUTS))).alias("table_name")
    )
    reject_reason = (
        F.when(F.isnull("files"), "missing_file")
        .when(F.col("files") > 1, "repeated_file")
        .otherwise(F.col("why"))
    )
    joined = expected.join(received, ["folder", "table_name"], "left")
    return joined.select(
        "folder", "table_name", reject_reason.alias("reject_reason")
    ).dropna(subset="reject_reason")


def _find_invalid_values(df: DataFrame, table: str) -> DataFrame:
    error_structs = (
        F.when(
            staging.parse_column(name).isNull(),
            F.expr(f"struct('{name}' AS column_name, {name} AS raw_value)"),
        )
        for name in STRICT_COLUMNS[table]
    )
    exploded_errors = F.inline(F.array_compact(F.array(*error_structs)))
    return df.select(
        "folder", F.lit(table).alias("table_name"), "record_no", exploded_errors
    )


def stage_deliveries(folders: DataFrame, files: DataFrame) -> dict[str, DataFrame]:
    """Return typed orders and lines from valid deliveries, and the invalid files and values from rejected ones."""
    staged = loading.staged_records(records.filter_files_by_table(files, _LAYOUTS))
    failing_files = materialize(
        _find_invalid_files(folders, records.validate_file_layouts(staged, _LAYOUTS))
    )
    data_records = skew_join(
        staged.filter("NOT is_header"), failing_files, "folder", "left_anti"
    )
    numbered_records = records.with_record_numbers(data_records)
    failing_values = materialize(
        union_all(
            _find_invalid_values(
                loading.text_table(
                    numbered_records, table, _LAYOUTS, "folder", "record_no"
                ),
                table,
            )
            for table in _LAYOUTS
        )
    )
    valid_records = skew_join(
        data_records, failing_values.select("folder").distinct(), "folder", "left_anti"
    )
    return {
        "delivered_orders": staging.cast_columns(
            loading.text_table(valid_records, "orders", _LAYOUTS, "folder")
        ),
        "delivered_lines": staging.cast_columns(
            loading.text_table(valid_records, "order_items", _LAYOUTS, "folder")
        ),
        "failing_files": failing_files,
        "failing_values": failing_values,
    }


def summarize_delivery_outcomes(
    folders: DataFrame,
    delivered_orders: DataFrame,
    delivered_lines: DataFrame,
    failing_files: DataFrame,
    failing_values: DataFrame,
) -> DataFrame:
    """Return each delivery's ``outcome``, first invalid value, and staged row counts and totals."""
    failure_sort_key = F.expr(
        "struct(table_name != 'orders', record_no, column_name != 'total', column_name, raw_value)"
    )
    aggregates = [
        failing_files.groupBy("folder").agg(F.count("*").alias("bad_files")),
        failing_values.groupBy("folder").agg(
            F.count("*").alias("bad_values"), F.min(failure_sort_key).alias("first")
        ),
        delivered_orders.groupBy("folder").agg(
            F.count("*").alias("orders"), F.sum("total").alias("total")
        ),
        delivered_lines.groupBy("folder").agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
        ),
    ]
    for folder_metrics in aggregates:
        folders = folders.join(folder_metrics, "folder", "left")
    outcome = (
        F.when(F.col("bad_files") > 0, "bad_file")
        .when(F.col("bad_values") > 0, "bad_value")
        .otherwise("staged")
    )
    return folders.select(
        "folder",
        outcome.alias("outcome"),
        "bad_values",
        "first.column_name",
        "first.record_no",
        "first.raw_value",
        zero_if_null("orders").alias("order_count"),
        zero_if_null("lines").alias("line_count"),
        zero_if_null("total").alias("total_sum"),
        zero_if_null("quantity").alias("quantity_sum"),
    )
