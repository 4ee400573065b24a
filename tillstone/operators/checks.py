"""Data quality checks that fail a job before invalid input can produce incorrect results.

The checks run eagerly. A check embedded in a lazy plan could be optimized away along with the rows it validates.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import MissingColumnsError, DuplicateKeyError, ValueDomainError
from tillstone.operators.joins import union_all
from tillstone.operators.staging import parse_column
from tillstone.sources.layouts import REQUIRED_COLUMNS, SALES_TABLES
from tillstone.sources.tables import SalesTables

MAX_ERROR_EXAMPLES = 5


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise if any required columns are missing, listing them in sorted order."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def require_unique(
    dfs_by_name: Mapping[str, DataFrame], key_columns: Sequence[str]
) -> None:
    """Raise if any of the DataFrames has duplicate keys. Null keys are ignored because they never match in a join."""
    duplicates = union_all(
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(
            F.concat_ws(" ", F.lit(name), F.to_json(F.struct(*key_columns))).alias(
                "example"
            )
        )
        for name, df in dfs_by_name.items()
    )
    examples = duplicates.orderBy("example").take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DuplicateKeyError(
            f"Keys occur more than once: {'; '.join(row.example for row in examples)}"
        )


def require_values(df: DataFrame, column: str, allowed: Collection) -> None:
    """Raise if the column contains a null or a value outside ``allowed``."""
    value = F.col(column)
    invalid_values = (
        df.filter(value.isNull() | ~value.isin(*allowed)).select(column).distinct()
    )
    examples = [row[0] for row in invalid_values.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise ValueDomainError(
            f"{column} may only hold {sorted(allowed)}, but holds {examples}"
        )


def validate_castable(df: DataFrame, columns: Sequence[str], strict: bool) -> DataFrame:
    """Return ``df`` unchanged. If ``strict``, raise if any amount, number or timestamp in ``columns`` fails to parse.

    Nulls are accepted, as they are in a cast.
    """
    if not strict:
        return df
    messages = {
        name: F.concat(F.lit(f"{name} "), F.quote(df[name].cast("string")))
        for name in columns
    }
    parse_errors = (
        F.when(parse_column(name).isNull(), messages[name]) for name in columns
    )
    invalid_values = (
        df.select(F.coalesce(*parse_errors).alias("example")).dropna().distinct()
    )
    examples = [
        row.example
        for row in invalid_values.orderBy("example").take(MAX_ERROR_EXAMPLES)
    ]
    if examples:
        raise ValueDomainError(f"Values do not parse: {'; '.join(examples)}")
    return df


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    cardinality: Literal["many_to_one", "one_to_one"] = "many_to_one",
) -> DataFrame:
    """Join after checking that the join key is unique on the right, or on both sides for ``one_to_one``.

    All keys are checked, including those that currently have no match.
    """
    unique_sides = {
        "many_to_one": {"right": right},
        "one_to_one": {"left": left, "right": right},
    }
    require_unique(unique_sides[cardinality], on)
    return left.join(right, list(on), how)


def validate_sales(
    sales: SalesTables, required_columns: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> SalesTables:
    """Check that the sales tables have the required columns and unique lookup ids, and return them unchanged."""
    for table_name, df in zip(SALES_TABLES, sales.by_name().values(), strict=True):
        require_columns(df, required_columns[table_name], table_name)
    lookups = {
        "orders": sales.orders,
        "product_variants": sales.variants,
        "products": sales.products,
    }
    require_unique(lookups, ["id"])
    return sales
