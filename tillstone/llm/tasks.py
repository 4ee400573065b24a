"""Run this package's Python code inside Spark tasks, transferring rows as Arrow batches."""

import io
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import tillstone
from tillstone.functions import ColumnOrName
from tillstone.sources.scratch import create_scratch_folder

# Number of rows held as Python objects at a time.
_ROW_BATCH_SIZE = 256

# Each batch has several off-heap copies, so Spark's 64 MB default is too large for batches of full documents.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

_shipped_to: set[str] = set()
_lock = threading.Lock()


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was loaded from an archive Spark already distributes."""
    package_dir = Path(tillstone.__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_path = create_scratch_folder(spark, "code") / "tillstone-tasks.zip"
        archive_path.create(buffer.getvalue())
        sc.addPyFile(archive_path.qualified())
        _shipped_to.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors, and lower the Arrow batch size unless it is already configured."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)


def _columns_to_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
        yield from zip(
            *(column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns)
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        yield from _columns_to_tuples(batch.columns)


def apply_row_udf(func: Callable, return_type: str, *columns: ColumnOrName) -> Column:
    """Return a column that evaluates ``func(*values)`` for each row using an Arrow UDF."""
    _prepare_session(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*values) for values in _columns_to_tuples(arrays)], arrow_type
        )

    return F.arrow_udf(apply_to_batch, data_type)(*columns)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and stream the rows it yields into a DataFrame."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_partition(batches):
        rows = func(batches)
        while row_batch := list(islice(rows, _ROW_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*row_batch)), schema=arrow_schema)

    return map_batches(df, apply_to_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Call ``mapInArrow`` after making this library importable on executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)
