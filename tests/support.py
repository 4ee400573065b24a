"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tillstone.crosscheck import build_duckdb_sql
from tillstone.sources.layouts import EXPECTED_COLUMNS, is_id_column

COLUMNS = {
    **{name: columns for name, columns in EXPECTED_COLUMNS.items() if name != "orders"},
    "shop_orders": EXPECTED_COLUMNS["orders"],
    "order_updates": ("update_id", *EXPECTED_COLUMNS["orders"]),
    "categories": ("id", "name", "parent_category_id"),
    "attribute_defs": ("id", "name", "data_type"),
    "variant_attribute_values": ("product_variant_id", "attribute_id", "value"),
    "stock_levels": (
        "product_variant_id",
        "location_id",
        "quantity_on_hand",
        "updated_at",
    ),
    "landing_files": ("file_id", "folder", "file_name", "content"),
}

# Physical operators that compare all pairs of rows or call a Python UDF once per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named table's export schema. Omitted columns are null."""
    schema = pa.schema(
        [
            (name, pa.int64() if is_id_column(name) else pa.string())
            for name in COLUMNS[table_name]
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def create_table_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_df_from_columns(spark, **columns):
    """Create a DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to a directory as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in COLUMNS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write each file byte for byte to its relative path under ``output_dir``."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(output_dir)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            non_float_values,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(df, expected) -> None:
    """Assert that a DataFrame has exactly the expected rows, in any order, within floating-point tolerance."""
    found, expected = collect_sorted_rows(df), _sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(found, expected)
        if not all(map(_values_match, *pair)) or len(pair[0]) != len(pair[1])
    ]
    assert mismatches[:3] == []
    assert len(found) == len(expected)


def run_duckdb_query(input_dir, sql: str):
    """Run a DuckDB query against the Parquet tables in a directory."""
    connection = duckdb.connect()
    for table_name in COLUMNS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
        )
    return connection.sql(sql)


def assert_matches_sql(result_df, job, input_dir) -> None:
    """Assert that a job's result matches its reference SQL run against the tables in ``input_dir``."""
    expected = run_duckdb_query(input_dir, build_duckdb_sql(job))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def get_plan_nodes(df) -> list:
    """Return all nodes in the executed physical plan of a collected DataFrame."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = node.children()
        return [
            node,
            *(
                descendant
                for index in range(children.size())
                for descendant in flatten_plan(children.apply(index))
            ),
        ]

    return flatten_plan(df._jdf.queryExecution().executedPlan())


def assert_scalable(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@contextmanager
def scalable_writes():
    """Apply ``assert_scalable`` to every DataFrame written inside the block, including intermediate tables."""

    def with_plan_check(write_method):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            return write_method(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "insertInto", "jdbc"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield
