"""Shared utilities for file writers: deterministic range partitioning and atomic file writes."""

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import TillstoneError
from tillstone.functions import ColumnOrName
from tillstone.sources.file_access import resolve_filesystem

# When no shard size is given, target this many shards, subject to the size limits below.
_TARGET_SHARD_COUNT = 48
_MIN_SHARD_BYTES, _MAX_SHARD_BYTES = 2**20, 2**32
_SAMPLES_PER_SHARD = 32


class CorruptFileError(TillstoneError):
    """Raised when a file does not match its checksums or the manifest."""


@dataclass(frozen=True)
class Shards:
    """Contiguous ranges of the composite integer key (``id``, ``tie``). Null ids sort first.

    Spark's built-in range partitioning samples randomly, so its boundaries would differ between runs on the same data.
    """

    cuts: list[dict[str, int | None]]

    @classmethod
    def balanced(cls, row_sizes: DataFrame, shard_bytes: int | None = None) -> "Shards":
        """Compute deterministic ranges of roughly equal total ``size`` from rows of (``id``, ``tie``, ``size``).

        Rows are sampled by key hash with probability proportional to size. Only a few dozen samples per shard are
        collected to the driver, and evenly spaced samples become the range boundaries.
        """
        total_bytes = row_sizes.agg(F.sum("size")).first()[0] or 0
        shard_bytes = shard_bytes or min(
            max(total_bytes // _TARGET_SHARD_COUNT, _MIN_SHARD_BYTES), _MAX_SHARD_BYTES
        )
        sample_interval = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
        sampled_df = row_sizes.filter(
            F.pmod(F.xxhash64("id", "tie"), F.lit(sample_interval)) < F.col("size")
        )
        samples = sampled_df.select("id", "tie", "size").distinct().toArrow()
        boundaries, current_bytes = [], 0
        for row in samples.sort_by(
            [("id", "ascending"), ("tie", "ascending")], null_placement="at_start"
        ).to_pylist():
            if current_bytes >= shard_bytes:
                boundaries.append({"id": row["id"], "tie": row["tie"]})
                current_bytes = 0
            current_bytes += max(row["size"], sample_interval)
        return cls(boundaries)

    def sort(self, df: DataFrame, *then_by: ColumnOrName) -> DataFrame:
        """Range-partition and sort rows by key, so that partition n holds range n."""
        boundaries = F.from_json(
            F.lit(json.dumps(self.cuts)), "array<struct<id: bigint, tie: bigint>>"
        )
        key = F.struct("id", "tie")
        binary_search_steps = F.lit(
            [2**power for power in range(len(self.cuts).bit_length(), -1, -1)]
        )
        partition_id = F.aggregate(
            binary_search_steps,
            F.lit(0),
            lambda acc, step: F.when(
                F.get(boundaries, acc + step - 1) <= key, acc + step
            ).otherwise(acc),
        )
        return df.repartitionById(
            len(self.cuts) + 1, partition_id
        ).sortWithinPartitions("id", "tie", *then_by)


class DraftFile:
    """Context manager that writes to a temporary file and renames it to its final ``name`` on success.

    The final name includes a content digest, which makes task retries idempotent: a retry writes the same bytes to
    the same name, and files listed in an earlier manifest never change.
    """

    def __init__(self, folder: str, shard: int, number: int, suffix: str):
        self._filesystem, self._folder = resolve_filesystem(folder)
        self._stem = f"part-{shard:06d}-{number:05d}"
        self._suffix = suffix
        self._draft = f"{self._folder}/{self._stem}.{uuid.uuid4().hex}.draft"
        self._digest = hashlib.sha256()
        self.size = 0

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()

    @property
    def name(self) -> str:
        return f"{self._stem}-{self.sha256:.16}{self._suffix}"

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def __enter__(self) -> "DraftFile":
        self._filesystem.create_dir(self._folder)
        self._stream = self._filesystem.open_output_stream(
            self._draft, compression=None, buffer_size=2**20
        )
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type:
            self._filesystem.delete_file(self._draft)
        else:
            self._filesystem.move(self._draft, f"{self._folder}/{self.name}")
