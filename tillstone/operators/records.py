"""Parse delivered CSV text into headers and records, and validate each file."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions import csv_text, quoted
from tillstone.functions.text import is_blank
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import number_rows
from tillstone.sources.deliveries import FILE_KEY_COLUMNS, read_file_heads
from tillstone.sources.scratch import materialize

Layouts = Mapping[str, Sequence[str]]


def build_manifest(files: DataFrame) -> DataFrame:
    """List the CSV files of each delivery, with a ``load_order`` assigned by file name."""
    file_metadata = materialize(
        files.select(*FILE_KEY_COLUMNS, "table_name", "size_bytes")
    )
    numbered = number_rows(
        file_metadata, ["folder"], ["file_name", "file_id"], "load_order"
    )
    return numbered.select(
        "folder",
        "file_name",
        "table_name",
        F.col("load_order").cast("int"),
        "size_bytes",
    )


def filter_files_by_table(files: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Return the source files of the given tables."""
    return files.filter(F.col("file_name").isin([f"{table}.csv" for table in tables]))


def lookup_table_columns(layouts: Layouts) -> Column:
    """Return the array of column names in ``layouts`` for a row's ``table_name``, or null for an unknown table."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(layouts)), "map<string,array<string>>"),
        "table_name",
    )


def _classify_header_error(
    text_is_empty: Column, record: Column, fields: Column
) -> Column:
    return (
        F.when(record.isNull(), "unreadable")
        .when(text_is_empty, "empty_file")
        .when(record == "", "empty_header")
        .when(fields.isNull(), "broken_header")
    )


def parse_headers(files: DataFrame) -> DataFrame:
    """Return each file's parsed ``header``, any parse error in ``problem``, and a ``has_records`` flag."""
    first_records = read_file_heads(files).select(
        *FILE_KEY_COLUMNS,
        "table_name",
        (F.col("text") == "").alias("is_empty"),
        csv_text.first_record("text").alias("record"),
        csv_text.has_multiple_records("text").alias("has_records"),
    )
    error = _classify_header_error(F.col("is_empty"), F.col("record"), F.col("fields"))
    return first_records.withColumn("fields", csv_text.split_fields("record")).select(
        *FILE_KEY_COLUMNS,
        "table_name",
        F.when(error.isNull(), F.col("fields")).alias("header"),
        error.alias("problem"),
        "has_records",
    )


def is_sound(header: Column) -> Column:
    """Check that a header's column names are non-blank and unique, ignoring case."""
    distinct_count = F.size(F.array_distinct(F.transform(header, F.lower)))
    return ~F.exists(header, is_blank) & (distinct_count == F.size(header))


def find_header_errors(file_headers: DataFrame) -> DataFrame:
    """Return one row per missing header (at position -1) and one per blank or duplicate column name."""
    invalid = file_headers.filter(F.isnull("header") | ~is_sound(F.col("header")))
    names = invalid.select(
        *FILE_KEY_COLUMNS,
        "problem",
        F.posexplode_outer("header").alias("position", "column_name"),
    )
    case_insensitive_window = Window.partitionBy(*FILE_KEY_COLUMNS, "lower_name")
    case_sensitive_window = Window.partitionBy(
        *FILE_KEY_COLUMNS, "lower_name", "column_name"
    )
    error = (
        F.when(is_blank("column_name"), "blank_name")
        .when(F.count("*").over(case_sensitive_window) > 1, "duplicate_name")
        .when(F.count("*").over(case_insensitive_window) > 1, "case_duplicate")
        .otherwise(F.col("problem"))
    )
    classified = names.withColumn("lower_name", F.lower("column_name")).withColumn(
        "problem", error
    )
    errors = classified.filter("problem IS NOT NULL").fillna({"position": -1})
    return errors.select("folder", "file_name", "position", "column_name", "problem")


def check_required_inputs(
    folders: DataFrame, file_headers: DataFrame, required_layouts: Layouts
) -> DataFrame:
    """Check that each ``folder`` has a file per required table, with the required columns and at least one record."""
    expected_files = folders.select(
        "folder", F.explode(F.lit(list(required_layouts))).alias("table_name")
    )
    joined = expected_files.join(file_headers, ["folder", "table_name"], "left")
    missing_columns = F.array_sort(
        F.array_except(
            lookup_table_columns(required_layouts), F.coalesce("header", F.array())
        )
    )
    outcome = (
        F.when(F.col("file_name").isNull(), "missing_file")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(~F.col("has_records"), "no_records")
        .otherwise("ok")
    )
    return joined.select(
        "folder",
        F.concat("table_name", F.lit(".csv")).alias("file_name"),
        outcome.alias("outcome"),
        F.when(outcome == "missing_columns", F.array_join(missing_columns, ",")).alias(
            "missing_columns"
        ),
    )


def _is_header(position: Column) -> Column:
    return (F.col("piece") == 0) & (position == 0)


def _split_into_records(chunks: DataFrame) -> DataFrame:
    """Split each chunk into record ``texts``, adding the record count and the last record's field count."""
    texts = F.filter(
        csv_text.split_records("text"),
        lambda text, position: (text != "") | _is_header(position),
    )
    split_chunks = chunks.withColumns({"is_empty": F.col("text") == "", "texts": texts})
    last_fields = csv_text.split_fields(F.try_element_at("texts", F.lit(-1)))
    # An unreadable chunk has null texts and counts as one record.
    record_count = F.coalesce(F.array_size("texts"), F.lit(1))
    return split_chunks.withColumns(
        {"piece_records": record_count, "last_width": F.array_size(last_fields)}
    )


def _with_header_and_width(records: DataFrame) -> DataFrame:
    header = F.when(F.col("is_header") & F.isnull("problem"), F.col("fields"))
    return records.withColumns(
        {"header": header, "width": F.when(~F.col("is_header"), F.array_size("fields"))}
    )


def parse_records(chunks: DataFrame) -> DataFrame:
    """Parse file chunks into one row per record, with its ``fields`` or the ``problem`` that invalidates its file.

    Every file has one ``is_header`` row, even an empty file. ``piece`` (the chunk index) and ``position`` locate a
    record within its file. Empty lines after the header are skipped.

    The last record of a chunk holds the chunk's record count in ``piece_records``. Earlier valid data records with
    the same field count are flagged ``is_routine``: file-level validation can skip them, as they add no information.
    """
    chunk_keys = [*FILE_KEY_COLUMNS, "table_name", "piece"]
    record = F.col("record")
    fields = F.col("fields")
    position = F.coalesce("position", F.lit(0))
    records = (
        _split_into_records(chunks)
        .select("*", F.posexplode_outer("texts").alias("position", "record"))
        .filter(position < F.col("piece_records"))
        .withColumns(
            {
                "is_header": _is_header(position),
                "fields": csv_text.split_fields("record"),
            }
        )
    )
    error = (
        F.when(
            F.col("is_header"),
            _classify_header_error(F.col("is_empty"), record, fields),
        )
        .when(record.isNull(), "unreadable")
        .when(fields.isNull(), "broken_quoting")
    )
    is_last = position == F.col("piece_records") - 1
    return _with_header_and_width(records.withColumn("problem", error)).select(
        *chunk_keys,
        "position",
        "is_header",
        "fields",
        "problem",
        "header",
        "width",
        F.when(is_last, F.col("piece_records")).alias("piece_records"),
        F.coalesce(
            ~is_last & (F.col("width") == F.col("last_width")), F.lit(False)
        ).alias("is_routine"),
    )


def describe_files(records: DataFrame) -> DataFrame:
    """Summarize each file: its ``header``, any ``problem``, its ``record_count`` and its min and max field counts."""
    non_routine_records = _with_header_and_width(records.filter("NOT is_routine"))
    return non_routine_records.groupBy(*FILE_KEY_COLUMNS, "table_name").agg(
        F.max("header").alias("header"),
        F.min("problem").alias("problem"),
        (F.sum("piece_records") - 1).alias("record_count"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )


def has_width(width: Column) -> Column:
    """Check that all data records of a file summarized by ``describe_files`` have ``width`` fields."""
    return (F.col("record_count") == 0) | (
        (F.col("min_width") == width) & (F.col("max_width") == width)
    )


def validate_file_layouts(records: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each file's ``record_count``, with a ``reject_reason`` unless it matches its table's layout exactly."""
    expected_columns = lookup_table_columns(layouts)
    reason = F.coalesce(
        "problem",
        F.when(~F.col("header").eqNullSafe(expected_columns), "unexpected_header"),
        F.when(~has_width(F.size(expected_columns)), "wrong_field_count"),
    )
    return describe_files(records).select(
        *FILE_KEY_COLUMNS, "table_name", "record_count", reason.alias("reject_reason")
    )


def get_data_records(records: DataFrame, rejected_files: DataFrame | None) -> DataFrame:
    """Return the non-header records, excluding those of ``rejected_files``. Pass None if no files were rejected."""
    data = records.filter("NOT is_header")
    return (
        data
        if rejected_files is None
        else skew_join(
            data, rejected_files.select(FILE_KEY_COLUMNS), FILE_KEY_COLUMNS, "left_anti"
        )
    )


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Add each data record's one-based ``record_no`` within its file, regardless of how the file was chunked."""
    chunk_keys = [*FILE_KEY_COLUMNS, "table_name", "piece"]
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("piece")
    ) - F.col("count")
    offsets = (
        records.groupBy(chunk_keys)
        .count()
        .select(*chunk_keys, preceding_rows.alias("earlier"))
    )
    numbered = records.withColumn(
        "record_no",
        F.row_number().over(Window.partitionBy(*chunk_keys).orderBy("position")),
    )
    return (
        numbered.join(offsets, chunk_keys)
        .withColumn("record_no", F.col("earlier") + F.col("record_no"))
        .drop("earlier")
    )


def fields_to_columns(columns: Sequence[str]) -> list[Column]:
    """Map a record's ``fields`` to named string columns by position."""
    return [
        F.expr(f"get(fields, {position}) AS {quoted(name)}")
        for position, name in enumerate(columns)
    ]
