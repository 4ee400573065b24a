"""Find and read the retailer's tables.

A *location* is either a folder containing ``<table>.parquet`` or ``<table>.csv``, each a file or a folder of files,
or ``catalog:<namespace>`` for the tables registered by a raw load.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstone.errors import MissingInputError
from tillstone.functions import quoted
from tillstone.parallel import run_concurrently
from tillstone.sources.csv_tables import read_csv_table, validate_and_cast_ids
from tillstone.sources.filesystem import Location
from tillstone.sources.layouts import SALES_TABLES

CATALOG_PREFIX = "catalog:"

# Orders are delivered as "orders" but stored as "shop_orders" where the original name would collide.
_TABLE_ALIASES = dict.fromkeys(["orders", "shop_orders"], ("shop_orders", "orders"))


@dataclass(frozen=True)
class SalesTables:
    """The four tables that link a customer's order to a product, with their source columns."""

    orders: DataFrame
    items: DataFrame
    variants: DataFrame
    products: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by the table names used in reports."""
        return {
            "shop_orders": self.orders,
            "order_items": self.items,
            "product_variants": self.variants,
            "products": self.products,
        }


def find_table(
    spark: SparkSession,
    location: str,
    table: str,
    formats: Sequence[str] = ("parquet", "csv"),
) -> str | None:
    """Return the path of a table in a folder, or None if it does not exist."""
    folder = Location(spark, location)
    candidates = (
        folder / f"{name}.{ext}"
        for name in _TABLE_ALIASES.get(table, [table])
        for ext in formats
    )
    return next(
        (candidate.path for candidate in candidates if candidate.exists()), None
    )


def _open(spark: SparkSession, location: str, table: str) -> DataFrame | None:
    if location.startswith(CATALOG_PREFIX):
        namespace = quoted(location.removeprefix(CATALOG_PREFIX))
        candidates = (
            f"{namespace}.{name}" for name in _TABLE_ALIASES.get(table, [table])
        )
        name = next(filter(spark.catalog.tableExists, candidates), None)
        return validate_and_cast_ids(spark.table(name), name) if name else None
    path = find_table(spark, location, table)
    if path is None:
        return None
    return (
        read_csv_table(spark, path)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def read_tables_by_name(
    spark: SparkSession, location: str, *tables: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Raise a single error listing any missing tables."""
    dfs = run_concurrently(spark, tables, lambda table: _open(spark, location, table))
    missing = sorted(table for table, df in dfs.items() if df is None)
    if missing:
        raise MissingInputError(f"Missing from {location}: {', '.join(missing)}")
    return dfs


def read_tables(spark: SparkSession, location: str, *tables: str) -> list[DataFrame]:
    """Read tables and return them in the order given."""
    return list(read_tables_by_name(spark, location, *tables).values())


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one table."""
    return read_tables_by_name(spark, location, table)[table]


def read_sales(spark: SparkSession, location: str) -> SalesTables:
    """Read orders, order lines, variants and products."""
    return SalesTables(*read_tables(spark, location, *SALES_TABLES))


def read_sales_with_table(
    spark: SparkSession, location: str, table: str
) -> tuple[SalesTables, DataFrame]:
    """Read the sales tables and one additional table."""
    *sales_dfs, extra_df = read_tables(spark, location, *SALES_TABLES, table)
    return SalesTables(*sales_dfs), extra_df
