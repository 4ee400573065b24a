"""Read tables as file streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstone.errors import MissingInputError
from tillstone.sources.deliveries import filter_csv_files, find_landing_table
from tillstone.sources.layouts import get_stream_schema
from tillstone.sources.literals import create_literal_df
from tillstone.sources.scratch import scratch_scope
from tillstone.sources.store import TableStore
from tillstone.sources.tables import find_table

# Approximate input size of each micro-batch when processing a backlog.
BATCH_BYTES = 64 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

CommitMetadata = Mapping[str, object]


@dataclass(frozen=True)
class StreamSource:
    """A streaming file source with its input location, trigger and batch size settings.

    If ``poll_seconds`` is set, the query runs until stopped. Otherwise, it processes the available data and exits.
    """

    spark: SparkSession
    location: str
    poll_seconds: int | None = None
    batch_bytes: int = BATCH_BYTES

    def _reader(self) -> DataStreamReader:
        # By default Spark ignores files a week older than the newest, which could skip a retail store's late files.
        return self.spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=self.batch_bytes
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a table's Parquet files as a stream using its declared schema."""
        path = find_table(self.spark, self.location, table_name, formats=["parquet"])
        if path is None:
            raise MissingInputError(f"Missing from {self.location}: {table_name}")
        # A glob pattern lets the path match either a single file or a directory.
        parent_dir, _, basename = path.rpartition("/")
        return (
            self._reader()
            .schema(get_stream_schema(table_name))
            .parquet(f"{parent_dir}/{{{basename}}}")
        )

    def read_deliveries(self, table_name: str) -> DataFrame:
        """Stream a table's CSV files from ``landing_files`` if it exists, otherwise from per-delivery directories."""
        if find_landing_table(self.spark, self.location):
            return filter_csv_files(
                self.read("landing_files").filter(
                    F.col("file_name") == f"{table_name}.csv"
                )
            )
        # Stream only file metadata. The contents are read later in chunks.
        reader = self._reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.load(f"{self.location}/*/{table_name}.csv").selectExpr(
            "split_part(path, '/', -2) AS folder",
            "split_part(path, '/', -1) AS file_name",
            "0L AS file_id",
            "length AS size_bytes",
            "path",
        )
        return filter_csv_files(files_df)

    def run(
        self,
        stream_df: DataFrame,
        store: TableStore,
        table_name: str,
        process_batch: Callable[[DataFrame, CommitMetadata], None],
    ) -> DataFrame:
        """Call ``process_batch(batch_df, metadata)`` for each micro-batch, then return the stored table.

        ``process_batch`` must write its changes and the commit metadata in a single commit. The metadata records
        the batch ID, so an already committed batch is skipped if Spark replays it after a failure.
        """
        batch_id_key = f"{table_name}_batch"

        @scratch_scope()
        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > store.marks.get(batch_id_key, -1):
                process_batch(batch_df, {batch_id_key: batch_id})
            else:
                # Spark commits the state of a streaming aggregation only when its output is consumed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch_once)
        )
        query = writer.option(
            "checkpointLocation", (store.root / "_checkpoints" / table_name).path
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if table_name not in store:
            process_batch(
                create_literal_df(self.spark, [], stream_df.schema.toDDL()), {}
            )
        return store.read(table_name)
