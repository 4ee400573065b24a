"""Read a table from CSV files, preserving values and validating every record.

Like deliveries, files are split into byte ranges, so a large file is read in parallel even if it has multiline
values. The validated rows are materialized once, and downstream steps read only the columns they need.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import LoadError, MissingInputError
from tillstone.functions import quoted
from tillstone.functions.parsing import parse_id
from tillstone.operators import records
from tillstone.operators.joins import union_all
from tillstone.sources import deliveries
from tillstone.sources.csv_files import CURRENT
from tillstone.sources.filesystem import Location
from tillstone.sources.layouts import is_id_column
from tillstone.sources.literals import create_literal_df
from tillstone.sources.scratch import materialize

_MAX_REPORTED_ERRORS = 5


def list_table_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files in the ``deliveries.list_files`` schema. ``path`` may be a file, directory or export."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"{path} does not exist")
    if not location.is_folder():
        schema = "folder string, file_name string, file_id bigint, size_bytes bigint, path string"
        return create_literal_df(
            spark,
            [("", path.rpartition("/")[2], 0, location.size(), location.qualified())],
            schema,
        )
    if (location / CURRENT).exists():
        if not (versions := (location / CURRENT).read_text().split()):
            raise MissingInputError(
                f"The table in {path} has changed since it was exported"
            )
        return union_all(
            list_table_files(spark, (location / name).path) for name in versions
        )
    return deliveries.list_entries(spark, path).filter(
        "size_bytes IS NOT NULL AND file_name NOT RLIKE '^[_.]'"
    )


def _invalid_id_message(df: DataFrame) -> Column:
    """Return an error message for each row's first non-null id that is not an integer, or null if there is none."""
    id_columns = {
        name: F.col(quoted(name)) for name in filter(is_id_column, df.columns)
    }
    errors = (
        F.when(parse_id(raw_id).isNull(), F.concat(F.lit(f"{name} is "), raw_id))
        for name, raw_id in id_columns.items()
    )
    return F.coalesce(*errors, F.lit(None).cast("string"))


def _cast_id_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: parse_id(quoted(name)) for name in filter(is_id_column, df.columns)}
    )


def _raise_on_errors(errors: DataFrame, source: str) -> None:
    error_rows = (
        errors.toDF("fault")
        .dropna()
        .distinct()
        .orderBy("fault")
        .take(_MAX_REPORTED_ERRORS)
    )
    if error_rows:
        raise LoadError(
            f"Cannot read {source}: {'; '.join(row.fault for row in error_rows)}"
        )


def validate_and_cast_ids(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Replace empty strings with null and cast the ids of an all-string table. Fails on a non-integer id."""
    df = raw_df.replace("", None)
    _raise_on_errors(df.select(_invalid_id_message(df)), table_name)
    return _cast_id_columns(df)


def read_csv_table(
    spark: SparkSession, path: str, piece_bytes: int = deliveries.SPLIT_BYTES
) -> DataFrame:
    """Read the files from ``list_table_files`` with header column names, empty fields as null and ids as integers.

    Fails with the file name on an invalid header, a header that differs from the first file's, malformed quoting,
    a wrong field count or a non-integer id, regardless of which columns are used downstream.
    """
    files = list_table_files(spark, path).withColumn("table_name", F.lit(""))
    parsed_header = records.parse_headers(files.orderBy("path").limit(1)).withColumn(
        "is_sound", records.is_sound(F.col("header"))
    )
    first_file = next(iter(parsed_header.collect()), None)
    if first_file is None:
        raise MissingInputError(f"There is no file in {path}")
    if not first_file.is_sound:
        raise LoadError(
            f"Cannot read {path}: {first_file.file_name}: {first_file.problem or 'blank or repeated column name'}"
        )

    record_error = F.coalesce(
        "problem",
        F.when(F.col("header") != F.lit(first_file.header), "unexpected_header"),
        F.when(F.col("width") != len(first_file.header), "wrong_field_count"),
    )
    value_columns = (
        F.expr(
            f"IF(is_header, NULL, nullif(get(fields, {position}), '')) AS {quoted(name)}"
        )
        for position, name in enumerate(first_file.header)
    )
    # A valid header has no blank names, so naming the metadata column " " cannot cause a collision.
    metadata = F.col(quoted(" "))
    parsed = records.parse_records(deliveries.read_splits(files, piece_bytes))
    rows = parsed.select(
        F.struct("file_name", "is_header", record_error.alias("fault")).alias(" "),
        *value_columns,
    )
    validated = rows.withColumn(
        " ",
        metadata.withField(
            "fault", F.coalesce(metadata.fault, _invalid_id_message(rows))
        ),
    )
    staged = materialize(_cast_id_columns(validated))
    _raise_on_errors(
        staged.select(F.concat(metadata.file_name, F.lit(": "), metadata.fault)), path
    )
    return staged.filter(~metadata.is_header).drop(" ")
