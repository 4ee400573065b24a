"""Infer column types from a full scan of a string-typed table, and cast its columns to them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions import quoted
from tillstone.functions.amounts import zero_if_null
from tillstone.functions.parsing import matches_pattern
from tillstone.operators.records import Layouts
from tillstone.sources.literals import create_literal_df

# Strings that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Candidate types, narrowest first, with the regex that their values must match.
_TYPE_PATTERNS = {
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "boolean": "(?i:true|false)",
}


def _null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_MARKERS), field)


def infer_types(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the narrowest type that fits all values of each column, along with its row and null counts.

    Every row is scanned, so a single nonconforming value widens the type instead of failing a later read.
    """
    fields = records.select(
        "table_name", F.posexplode("fields").alias("position", "field")
    )
    values = fields.withColumn("value", _null_if_missing(F.col("field")))
    column_stats = values.groupBy("table_name", "position").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        *(
            F.bool_and(matches_pattern("value", pattern)).alias(dtype)
            for dtype, pattern in _TYPE_PATTERNS.items()
        ),
    )
    columns = create_literal_df(
        records.sparkSession,
        [
            (table, position, name)
            for table, names in layouts.items()
            for position, name in enumerate(names)
        ],
        "table_name string, position int, column_name string",
    )
    return columns.join(column_stats, ["table_name", "position"], "left").select(
        "table_name",
        "column_name",
        F.coalesce(
            *(F.when(F.col(dtype), dtype) for dtype in _TYPE_PATTERNS), F.lit("string")
        ).alias("inferred_type"),
        zero_if_null("row_count").alias("row_count"),
        zero_if_null("null_count").alias("null_count"),
    )


def apply_types(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column to its inferred type, converting missing-value markers to null."""
    return raw_df.select(
        [
            _null_if_missing(F.col(quoted(name))).cast(types[name]).alias(name)
            for name in raw_df.columns
        ]
    )
