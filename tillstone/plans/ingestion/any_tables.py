"""Restartable ingestion that does not require a predefined list of tables.

The data and load ledger are stored alongside the namespace's reports. Each raw table is a view over its current files.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.amounts import zero_if_null
from tillstone.operators import loading, profiling
from tillstone.operators.joins import union_all
from tillstone.parallel import run_concurrently, iter_row_batches
from tillstone.plans.report import log_matching_rows
from tillstone.sources.catalog import RawNamespace
from tillstone.sources.deliveries import list_folders
from tillstone.sources.filesystem import Location
from tillstone.sources.literals import create_literal_df
from tillstone.sources.scratch import materialize
from tillstone.sources.store import Replace, TableStore

# Sentinel delivery folder for exports. It cannot collide with a real folder name.
EXPORT_PATH = "/export"

_VOLUME_SCHEMA = (
    "table_name string, row_count bigint, empty_fields bigint, char_count bigint"
)


def get_raw_store(namespace: RawNamespace) -> TableStore:
    """Return the store that holds the namespace's raw data and load ledger."""
    return TableStore(namespace.spark, namespace.report_folder() + "/raw")


def export_if_missing(
    namespace: RawNamespace, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Export the tables to CSV unless already exported, and list their part files as a single delivery."""
    spark = namespace.spark
    store = TableStore(namespace.spark, namespace.report_folder() + "/export")
    if not store.tables():
        store.commit({name: Replace(df, "csv") for name, df in tables.items()})
    folders = [
        (name, Location(spark, path).qualified())
        for name in store.tables()
        for path in store.folders(name)
    ]
    part_files = list_folders(
        create_literal_df(spark, folders, "table_name string, path string"),
        recursive=False,
    )
    metadata_cols = {
        "folder": F.lit(EXPORT_PATH),
        "file_name": F.expr("table_name || '.csv'"),
        "file_id": F.xxhash64("file_name"),
    }
    return materialize(
        part_files.filter(F.col("file_name").endswith(".csv")).withColumns(
            metadata_cols
        )
    )


def _publish_and_measure(
    namespace: RawNamespace, store: TableStore, table_names: DataFrame
) -> DataFrame:
    volume_dfs = [create_literal_df(namespace.spark, [], _VOLUME_SCHEMA)]
    for batch in iter_row_batches(table_names, loading.TABLES_PER_BATCH):
        tables = [
            row.table_name
            for row in batch
            if loading.stored_name(row.table_name) in store
        ]
        run_concurrently(
            namespace.spark,
            tables,
            lambda table: namespace.point_at(table, _get_table_folders(store, table)),
        )
        if tables:
            table_dfs = {
                table: store.read(loading.stored_name(table)) for table in tables
            }
            volume_dfs.append(materialize(profiling.measure_text_volume(table_dfs)))
    return union_all(volume_dfs)


def _get_table_folders(store: TableStore, table: str) -> list[str]:
    return store.folders(loading.stored_name(table))


def load(namespace: RawNamespace, files: DataFrame) -> DataFrame:
    """Load new files, and return each table's delivery count, rejected file count and data volume."""
    store = get_raw_store(namespace)
    loading.load_all_new_files(store, files)
    is_loaded = F.isnull("reject_reason")
    logical_file_key = F.struct(
        "folder", F.when(F.col("folder") != EXPORT_PATH, F.col("file_id"))
    )
    load_stats = materialize(
        store.read(loading.LEDGER)
        .groupBy("table_name")
        .agg(
            F.count_distinct(F.when(is_loaded, F.col("folder"))).alias(
                "deliveries_loaded"
            ),
            F.count_distinct(F.when(~is_loaded, logical_file_key)).alias(
                "files_rejected"
            ),
        )
    )
    volumes = _publish_and_measure(namespace, store, load_stats.select("table_name"))
    summary = load_stats.join(volumes, "table_name", "left").withColumns(
        {c: zero_if_null(c) for c in volumes.columns[1:]}
    )
    store.commit(
        {
            loading.ROWS_LOADED: Replace(
                profiling.sum_with_grand_total(summary, ["row_count"])
            )
        }
    )
    log_matching_rows(
        store, loading.LEDGER, logging.WARNING, "reject_reason IS NOT NULL"
    )
    return summary
