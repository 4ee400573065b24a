"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, ends the lineage of its plan and has a known size, which lets Spark
choose join strategies safely. Each application works in a folder of its own and removes it when it ends.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstone.errors import ConfigurationError
from tillstone.sources.filesystem import Location, OwnedFolder

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and ensure one is set for MLlib. Only local mode may leave it unconfigured."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillstone-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a unique temporary folder that is deleted when the application exits."""
    with _lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
        if cache_key not in _application_folders:
            folder = Location(spark, checkpoint_folder).new_subfolder("tillstone")
            folder.remove_at_exit()
            _application_folders[cache_key] = folder.qualified()
    return Location(spark, _application_folders[cache_key]).new_subfolder(prefix)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that reusing or iterating on it does not recompute it."""
    folder = create_scratch_folder(df.sparkSession, "table")
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    df.write.parquet(folder.path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize one iteration of a shuffle-heavy loop, triggering GC first so shuffle files do not accumulate.

    Spark only cleans up a completed shuffle when the driver JVM runs garbage collection.
    """
    df.sparkSession._jvm.System.gc()
    return materialize(df)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that this thread materializes inside the block as soon as the block exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield
