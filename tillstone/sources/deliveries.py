"""List and read delivered files, from the file system or from a landing table with one file per row.

Spark's file sources skip empty files and names that start with an underscore or a dot, but a load has to account
for those too. They also cannot split multiline CSV files. Files on the file system are therefore listed and read
by custom tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.errors import MissingInputError
from tillstone.functions.csv_text import split_into_chunks, strip_byte_order_mark
from tillstone.parallel import repartition_for_parallelism
from tillstone.sources.file_access import (
    list_folder,
    scan_quote_states,
    read_file_head,
    read_text,
)
from tillstone.sources.filesystem import Location
from tillstone.sources.layouts import get_stream_schema
from tillstone.sources.literals import create_literal_df
from tillstone.sources.scratch import materialize

# The columns that identify a delivered file.
FILE_KEY_COLUMNS = ["folder", "file_name", "file_id"]

SPLIT_BYTES = 4 * 2**20
_TYPICAL_RECORD_BYTES = 128

_FILE_METADATA_COLUMNS = [*FILE_KEY_COLUMNS, "table_name"]

_SINGLE_DELIVERY_GLOB = "/*.csv"


def find_landing_table(spark: SparkSession, location: str) -> str | None:
    """Return the path of the location's landing table, or None if its files are stored directly in folders."""
    landing_table = Location(spark, location) / "landing_files.parquet"
    return landing_table.path if landing_table.exists() else None


def list_folders(folders_df: DataFrame, recursive: bool) -> DataFrame:
    """List the files and subfolders under each row's ``path``. Subfolders have a null ``size_bytes``."""
    entry_schema = "file_name string, size_bytes bigint"
    entries_df = _flat_map_rows(
        folders_df,
        ["path"],
        lambda path: list_folder(path, recursive).items(),
        entry_schema,
    )
    return entries_df.withColumns(
        {
            "file_id": F.lit(0).cast("bigint"),
            "path": F.concat_ws("/", "path", "file_name"),
        }
    )


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder non-recursively, with the schema of ``list_files``. Subfolders have a null ``size_bytes``."""
    if not Location(spark, folder).exists():
        raise MissingInputError(f"The input folder {folder} does not exist")
    root = Location(spark, folder).qualified()
    root_df = create_literal_df(
        spark, [(root.rpartition("/")[2], root)], "folder string, path string"
    )
    return materialize(list_folders(root_df, recursive=False))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per delivered file: ``FILE_KEY_COLUMNS``, ``size_bytes``, and either ``content`` or ``path``.

    If the location has a ``landing_files`` table, its rows are the files. Otherwise each subfolder is a delivery,
    and top-level CSV files form another, named after the location. ``<folder>/*.csv`` selects only those files.
    """
    if landing_path := find_landing_table(spark, location):
        files_df = spark.read.schema(get_stream_schema("landing_files")).parquet(
            landing_path
        )
        return files_df.withColumn(
            "size_bytes", F.octet_length("content").cast("bigint")
        )

    entries_df = list_entries(spark, location.removesuffix(_SINGLE_DELIVERY_GLOB))
    top_level_df = entries_df.where(
        F.isnotnull("size_bytes") & F.col("file_name").endswith(".csv")
    )
    if location.endswith(_SINGLE_DELIVERY_GLOB):
        return top_level_df
    # A subfolder with the same name as the location must still count as a separate delivery.
    delivery_name = F.expr(
        "IF(file_name = folder, concat(folder, '/'), file_name)"
    ).alias("folder")
    nested_df = list_folders(
        entries_df.where("size_bytes IS NULL").select(delivery_name, "path"),
        recursive=True,
    )
    return materialize(
        nested_df.where("size_bytes IS NOT NULL").unionByName(top_level_df)
    )


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep each delivery's top-level ``*.csv`` files and derive ``table_name`` from the file name."""
    file_name = F.col("file_name")
    csv_files_df = files_df.where(file_name.endswith(".csv") & ~file_name.contains("/"))
    return csv_files_df.withColumn(
        "table_name", F.regexp_replace(file_name, r"\.csv\z", "")
    )


def list_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """List the CSV files at a location. Raise ``MissingInputError`` if there are none."""
    files_df = filter_csv_files(list_files(spark, location))
    if files_df.isEmpty():
        raise MissingInputError(f"There is no CSV file in {location}")
    return files_df


def read_file_heads(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV file, with enough ``text`` to parse its header and tell whether any records follow."""
    if "content" not in files_df.columns:
        files_df = _flat_map_rows(
            files_df, ["path"], lambda path: [(read_file_head(path),)], "content string"
        )
    return files_df.select(
        *_FILE_METADATA_COLUMNS, strip_byte_order_mark("content").alias("text")
    )


def read_splits(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the full ``text`` of CSV files as record-aligned splits that can be processed in parallel.

    ``piece`` is 0 for a file's first split and increases in file order. Text that is not valid UTF-8 is null.
    """
    if "content" in files_df.columns:
        return _split_inline_contents(files_df, split_bytes)
    ranges_df = _compute_split_ranges(files_df, split_bytes)
    splits_df = _flat_map_rows(
        ranges_df,
        ["path", "piece", "end"],
        lambda *args: [(read_text(*args),)],
        "content string",
    )
    text = F.when(F.col("piece") == 0, strip_byte_order_mark("content")).otherwise(
        F.col("content")
    )
    return splits_df.select(*_FILE_METADATA_COLUMNS, "piece", text.alias("text"))


def _split_inline_contents(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split each row's ``content`` within its input partition, so the table is scanned once and never shuffled."""
    text = strip_byte_order_mark("content")
    chunks = split_into_chunks(text, split_bytes // _TYPICAL_RECORD_BYTES + 1)
    splits = F.when(F.octet_length("content") > split_bytes, chunks).otherwise(
        F.array(text)
    )
    return files_df.select(
        *_FILE_METADATA_COLUMNS, F.posexplode(splits).alias("piece", "text")
    )


def _compute_split_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Compute byte ranges from ``piece`` to ``end`` that cover each file's records and start on record boundaries.

    Whether a line break ends a record depends on all preceding quotes, so fixed-size ranges are scanned in parallel
    for both initial states: outside and inside quotes. Each range preserves, toggles or resets the state, so the
    actual state is the last reset value with all later toggles applied. Data after an unterminated quote is not read.
    """

    def scan_range(path: str, start: int, file_size: int) -> list[tuple]:
        return [
            (
                [(0, False)] * 2
                if file_size <= split_bytes
                else scan_quote_states(path, start, start + split_bytes)
            )
        ]

    ranges_df = files_df.withColumn(
        "start",
        F.expr(f"explode(sequence(0, greatest(size_bytes - 1, 0), {split_bytes}L))"),
    )
    result_type = "struct<first_record: bigint, ends_in_quotes: boolean>"
    scanned_df = _flat_map_rows(
        ranges_df,
        ["path", "start", "size_bytes"],
        scan_range,
        f"outside {result_type}, inside {result_type}",
    )

    window = Window.partitionBy("path").orderBy("start")
    end_if_outside, end_if_inside = (
        F.col(f"{state}.ends_in_quotes").cast("int") for state in ("outside", "inside")
    )
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + F.col("turns")),
        ignorenulls=True,
    ).over(window)
    starts_in_quotes = F.lag("ends_inside", default=False).over(window)
    full_file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_split_end = F.when(
        F.col("never_closes"), F.col("start") + split_bytes
    ).otherwise(F.col("size_bytes"))
    return (
        scanned_df.withColumn(
            "turns", F.count_if(end_if_outside > end_if_inside).over(window)
        )
        .withColumn(
            "ends_inside", (F.coalesce(last_reset, F.lit(0)) + F.col("turns")) % 2 == 1
        )
        .withColumn("never_closes", F.last("ends_inside").over(full_file_window))
        .withColumn(
            "piece",
            F.when(starts_in_quotes, F.col("inside"))
            .otherwise(F.col("outside"))
            .first_record,
        )
        .where("piece = 0 OR piece < size_bytes")
        .withColumn(
            "end",
            F.coalesce(
                F.lead("piece").over(window),
                F.greatest(last_split_end, F.col("piece") + 1),
            ),
        )
        .select(*_FILE_METADATA_COLUMNS, "path", "piece", "end")
    )


def _flat_map_rows(
    df: DataFrame,
    input_columns: list[str],
    func: Callable[..., Iterable[tuple]],
    result_schema: str,
) -> DataFrame:
    """Emit each row once per tuple ``func`` returns, with its values appended. Buffers one call's result at a time."""
    schema = StructType([*df.schema, *StructType.fromDDL(result_schema)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            output_rows = [
                dict(zip(arrow_schema.names, [*row.values(), *result]))
                for result in func(*map(row.get, input_columns))
            ]
            if output_rows:
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return repartition_for_parallelism(df, input_columns).mapInArrow(
        map_batches, schema
    )
