"""Commit multiple tables atomically, so that an interrupted job leaves the previous versions readable.

Spark writes each change to a new folder. A small commit file then lists the folders that make up each table,
and readers see only those in the latest commit. No data is overwritten or deleted: ``unused_paths`` tells
a retention policy what it may remove. A store supports one writer at a time.

For external tools, the text file ``<table>/CURRENT`` lists the subfolders that make up a CSV table.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.errors import CommitConflictError, MissingInputError
from tillstone.functions import quoted
from tillstone.parallel import run_concurrently
from tillstone.sources.csv_files import CURRENT, read_csv, write_csv
from tillstone.sources.filesystem import Location
from tillstone.sources.scratch import create_scratch_folder

DELETE_FLAG_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_COMMITS_FOLDER = "_commits"

# Upserts are merged on read. When pending upserts or appended folders exceed these limits, the newest are compacted.
MAX_PENDING_UPSERTS = 16
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, as Parquet or CSV."""

    rows: DataFrame
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or replace one row per non-null key. A row whose ``DELETE_FLAG_COLUMN`` is true deletes its key."""

    rows: DataFrame
    key: Sequence[str]


class Drop:
    """Drop the table from the store without deleting its files."""


Change = Replace | Append | Upsert | Drop


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    file_format: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)


def _commit_file_path(version: int) -> str:
    return f"{_COMMITS_FOLDER}/{version:012d}.json"


def _get_latest_records(upserts: DataFrame, key: Sequence[str]) -> DataFrame:
    is_latest = F.col(_VERSION_COLUMN) == F.max(_VERSION_COLUMN).over(
        Window.partitionBy(*key)
    )
    return (
        upserts.withColumn("_is_latest", is_latest)
        .filter("_is_latest")
        .drop("_is_latest")
    )


class TableStore:
    """The tables under one folder, as of the latest commit. Defaults to a temporary folder scoped to the session.

    ``marks`` holds small metadata values that are committed with the tables, such as a stream's last batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, folder) if folder else create_scratch_folder(spark, "store")
        )
        commit_files = [
            name
            for name in (self.root / _COMMITS_FOLDER).names()
            if name.endswith(".json")
        ]
        latest_commit = (
            json.loads((self.root / _COMMITS_FOLDER / commit_files[-1]).read_text())
            if commit_files
            else {}
        )
        self.version: int = latest_commit.get("version", 0)
        self.marks: dict = latest_commit.get("marks", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in latest_commit.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def has_marks(self, marks: Mapping[str, object]) -> bool:
        """Return whether the commit metadata contains all of the given key-value pairs."""
        return all(
            name in self.marks and self.marks[name] == value
            for name, value in marks.items()
        )

    def tables(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._tables[name].schema)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for non-Spark readers. Pending upserts are not included."""
        return self._paths(self._tables[name].folders)

    def unused_paths(self) -> list[str]:
        """List superseded versions, uncommitted writes and old commit files. Call only while no job is writing."""
        referenced = {
            folder
            for table in self._tables.values()
            for folder in table.folders + table.upserts
        }
        referenced.add(_commit_file_path(self.version))
        existing = (
            f"{name}/{entry}"
            for name in [*self.tables(), _COMMITS_FOLDER]
            for entry in (self.root / name).names()
        )
        return self._paths([path for path in existing if path not in referenced])

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        if name not in self:
            raise MissingInputError(
                f"No table {name} has been published in {self.root.path}"
            )
        return self._read(self._tables[name])

    def get(self, name: str) -> DataFrame | None:
        """Like ``read``, but return None if the table is not in the store."""
        return self.read(name) if name in self else None

    def commit(
        self, changes: Mapping[str, Change], marks: Mapping[str, object] | None = None
    ) -> None:
        """Write all changes, then commit them atomically with ``marks``. If any write fails, nothing is committed."""
        changed_tables = run_concurrently(
            self.spark, changes, lambda name: self._apply(name, changes[name])
        )
        tables = {
            name: table
            for name, table in (self._tables | changed_tables).items()
            if table
        }
        marks = {**self.marks, **(marks or {})}
        version = self.version + 1
        commit_json = json.dumps(
            {"version": version, "marks": marks, "tables": tables}, default=asdict
        )
        if not (self.root / _commit_file_path(version)).create(commit_json):
            raise CommitConflictError(f"Another job has written to {self.root.path}")
        previous_tables, self._tables, self.marks, self.version = (
            self._tables,
            tables,
            marks,
            version,
        )
        for name in changed_tables:
            if any(
                name in snapshot and snapshot[name].file_format == "csv"
                for snapshot in (previous_tables, tables)
            ):
                self._point_at_export(name)

    def _point_at_export(self, name: str) -> None:
        """Write the table's CSV folder names to ``CURRENT``, or clear it if they no longer represent the full table."""
        table = self._tables.get(name)
        folders = (
            table.folders
            if table and table.file_format == "csv" and not table.upserts
            else []
        )
        (self.root / name / CURRENT).write(
            "".join(f"{folder.rpartition('/')[2]}\n" for folder in folders)
        )

    def _paths(self, folders: list[str]) -> list[str]:
        return [(self.root / folder).path for folder in folders]

    def _read(self, table: _TableMetadata) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if table.file_format == "csv":
            base_df = read_csv(self.spark, self._paths(table.folders), schema)
        else:
            base_df = self.spark.read.schema(schema).parquet(
                *self._paths(table.folders)
            )
        if not table.upserts:
            return base_df
        upserts_df = self._upserts(table)
        unchanged_df = base_df.join(upserts_df, table.key, "left_anti")
        upserted_df = (
            _get_latest_records(upserts_df, table.key)
            if len(table.upserts) > 1
            else upserts_df
        ).filter(f"{DELETE_FLAG_COLUMN} IS NOT TRUE")
        return unchanged_df.select(schema.names).union(upserted_df.select(schema.names))

    def _upserts(self, table: _TableMetadata) -> DataFrame:
        schema = (
            StructType.fromJson(table.schema)
            .add(DELETE_FLAG_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
        )
        return self.spark.read.schema(schema).parquet(*self._paths(table.upserts))

    def _apply(self, name: str, change: Change) -> _TableMetadata | None:
        table = self._tables.get(name)
        if isinstance(change, Drop):
            return None
        if isinstance(change, Replace):
            return self._write(name, change)
        if table is None:
            df = change.rows
            if DELETE_FLAG_COLUMN in df.columns:
                df = df.filter(f"{DELETE_FLAG_COLUMN} IS NOT TRUE").drop(
                    DELETE_FLAG_COLUMN
                )
            return self._write(name, Replace(df))

        df = change.rows.select(
            *(
                F.col(quoted(column.name)).cast(column.dataType)
                for column in self.schema(name)
            ),
            *(
                [DELETE_FLAG_COLUMN]
                if DELETE_FLAG_COLUMN in change.rows.columns
                else []
            ),
        )
        if isinstance(change, Append) and not table.upserts:
            table = replace(
                table,
                folders=table.folders
                + self._write(name, Replace(df, table.file_format)).folders,
            )
            return (
                self._merge_appends(name, table)
                if len(table.folders) > MAX_FOLDERS
                else table
            )

        key = list(change.key) if isinstance(change, Upsert) else table.key
        delta = self._write(
            name, Replace(df.withColumn(_VERSION_COLUMN, F.lit(self.version + 1)))
        )
        table = replace(table, key=key, upserts=table.upserts + delta.folders)
        return (
            self._merge_upserts(name, table)
            if len(table.upserts) > MAX_PENDING_UPSERTS
            else table
        )

    def _settled(self, layers: list[list[str]]) -> int:
        """Count the oldest folder layers that compaction skips: those larger than all newer layers combined.

        A row is thus rewritten only when its layer would at least double. The newest two layers are always compacted.
        """
        sizes = [
            sum((self.root / folder).size() for folder in layer) for layer in layers
        ]
        return next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

    def _merge_appends(self, name: str, table: _TableMetadata) -> _TableMetadata:
        num_skipped = self._settled([[folder] for folder in table.folders])
        df = self._read(replace(table, folders=table.folders[num_skipped:]))
        compacted = self._write(name, Replace(df, table.file_format))
        return replace(table, folders=table.folders[:num_skipped] + compacted.folders)

    def _merge_upserts(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Compact pending upserts, sorting by key so that selective key lookups can skip most files."""
        num_skipped = self._settled(
            [table.folders, *([folder] for folder in table.upserts)]
        )
        if not num_skipped:
            return self._write(
                name, Replace(self._read(table).orderBy(table.key), table.file_format)
            )
        df = _get_latest_records(
            self._upserts(replace(table, upserts=table.upserts[num_skipped - 1 :])),
            table.key,
        )
        compacted = self._write(name, Replace(df.orderBy(table.key)))
        return replace(
            table, upserts=table.upserts[: num_skipped - 1] + compacted.folders
        )

    def _write(self, name: str, content: Replace) -> _TableMetadata:
        folder = f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        path = (self.root / folder).path
        if content.file_format == "csv":
            write_csv(content.rows, path)
        else:
            content.rows.write.parquet(path, partitionBy=list(content.partition_by))
        return _TableMetadata(
            content.rows.schema.jsonValue(), content.file_format, [folder]
        )
