"""Tests for the table store and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df_from_columns
from tillstone.errors import CommitConflictError, MissingInputError, ConfigurationError
from tillstone.sources import store as stores
from tillstone.sources.scratch import get_checkpoint_folder, materialize, scratch_scope
from tillstone.sources.store import Append, Replace, TableStore, Upsert


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path))
    store.commit(
        {"t": Replace(create_df_from_columns(spark, id=[1, 2], text=["a", "b"]))},
        {"step": 1},
    )
    return store


def test_failed_commit_publishes_no_tables(spark, store, tmp_path):
    failing_df = spark.range(1).select(F.raise_error("stop").cast("int").alias("id"))
    with pytest.raises(PySparkException):
        store.commit(
            {"t": Replace(spark.range(5)), "other": Replace(failing_df)}, {"step": 2}
        )

    reopened = TableStore(spark, str(tmp_path))
    assert (reopened.tables(), reopened.marks) == (["t"], {"step": 1})
    assert_rows_equal(reopened.read("t"), [(1, "a"), (2, "b")])
    with pytest.raises(MissingInputError):
        reopened.read("other")


def test_replace_retains_old_files_for_readers_and_lists_them_as_unused(spark, store):
    snapshot_df = store.read("t")
    old_folders = store.folders("t")
    store.commit({"t": Replace(spark.range(1))})
    assert_rows_equal(store.read("t"), [(0,)])
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b")])
    assert store.unused_paths() == [
        *old_folders,
        f"{store.root.path}/_commits/000000000001.json",
    ]


def test_upserts_update_insert_and_delete_rows_and_compact_at_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    initial_folders = store.folders("t")
    changes_df = create_df_from_columns(
        spark, id=[1, 2, 3], text=["x", None, "c"], _removed=[False, True, False]
    )
    store.commit({"t": Upsert(changes_df, ["id"])})
    assert_rows_equal(store.read("t"), [(1, "x"), (3, "c")])
    store.commit({"t": Append(create_df_from_columns(spark, text=["back"], id=[2]))})
    assert_rows_equal(store.read("t"), [(1, "x"), (2, "back"), (3, "c")])
    assert store.folders("t") == initial_folders

    store.commit(
        {"t": Upsert(create_df_from_columns(spark, id=[1], text=["y"]), ["id"])}
    )
    assert_rows_equal(
        spark.read.parquet(*store.folders("t")), [(1, "y"), (2, "back"), (3, "c")]
    )


def test_small_changes_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    monkeypatch.setattr(stores, "MAX_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    base_df = spark.range(100_000).selectExpr("id", "0L AS round")
    store.commit({"appended": Replace(base_df), "upserted": Replace(base_df)})
    initial_folders = store.folders("appended") + store.folders("upserted")
    for batch_id in range(1, 8):
        changes_df = create_df_from_columns(
            spark, id=[0, batch_id], round=[batch_id] * 2, _removed=[False, True]
        )
        store.commit(
            {
                "appended": Append(changes_df.drop("_removed")),
                "upserted": Upsert(changes_df, ["id"]),
            }
        )

    assert store.folders("appended")[:1] + store.folders("upserted") == initial_folders
    assert len(store.folders("appended")) <= 3
    assert (store.read("appended").count(), store.read("upserted").count()) == (
        100_014,
        99_993,
    )
    assert_rows_equal(store.read("upserted").filter("id <= 8"), [(0, 7), (8, 0)])


def test_concurrent_writer_raises_commit_conflict(spark, store, tmp_path):
    TableStore(spark, str(tmp_path)).commit({})
    with pytest.raises(CommitConflictError):
        store.commit({})


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
