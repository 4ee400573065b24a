"""Write pages as byte-for-byte deterministic WARC archives, and read them back.

Records are range-partitioned and sorted by page id. Each task writes its partition as gzip files with one member
per record, and rolls over to a new file at the compressed size limit. Files are written under temporary names and
renamed when complete. They become part of the archive once the manifest that lists them is committed.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm.shards import CorruptFileError, DraftFile, Shards
from tillstone.llm.tasks import map_partitions, iter_rows
from tillstone.llm.warc_records import Capture, decode_records, encode_record
from tillstone.operators.joins import skew_join
from tillstone.parallel import repartition_for_parallelism
from tillstone.sources.file_access import open_file
from tillstone.sources.scratch import materialize, scratch_scope
from tillstone.sources.store import Replace, TableStore

MANIFEST_TABLE = "warc_manifest"

_DATA_DIR = "warc"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_TYPICAL_HEADER_BYTES = 512
_MANIFEST_SCHEMA = """
    file_name string, size_bytes bigint, sha256 string, records bigint, first_page_id bigint, last_page_id bigint
"""
_RECORD_SCHEMA = """
    page_id bigint, url string, record_id string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary, file_name string
"""


def _find_original_captures(digests: DataFrame) -> DataFrame:
    """Map each key with a duplicated payload to its ``original``, the first capture of that payload."""
    capture = F.struct(F.isnull("id").alias("lacks_id"), "id", "tie", "url")
    digest_stats = digests.groupBy("digest").agg(
        F.min(capture).alias("original"), F.count("*").alias("captures")
    )
    joined = skew_join(
        digests.select("id", "tie", "digest"),
        digest_stats.filter("captures > 1"),
        "digest",
    )
    return joined.select("id", "tie", "original").distinct()


def _encode_gzip_members(
    rows: Iterable[tuple], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield (page id, gzipped record) pairs. Within a key, the row referencing the original must come first."""
    for (page_id, tiebreaker), key_rows in groupby(rows, itemgetter(0, 1)):
        original, copy_counter = None, count()
        for _, _, url, payload, original_ref in key_rows:
            if original_ref:
                original = Capture(
                    original_ref["id"], original_ref["tie"], original_ref["url"]
                )
                continue
            capture = Capture(page_id, tiebreaker, url, next(copy_counter))
            record = encode_record(
                capture, payload, date, None if capture == original else original
            )
            yield page_id, zlib.compress(record, wbits=_GZIP_WBITS)


def _write_files(
    members: Iterator[tuple[int | None, bytes]], folder: str, file_bytes: int
) -> Iterator[tuple]:
    """Write one shard and yield a manifest row for each file."""
    shard_id = TaskContext.get().partitionId()
    file_counter = count()
    page_id, member = next(members, (None, None))
    while member:
        first_id, record_count = page_id, 0
        with DraftFile(folder, shard_id, next(file_counter), ".warc.gz") as file:
            while member and (
                not record_count or file.size + len(member) <= file_bytes
            ):
                file.write(member)
                last_id, record_count = page_id, record_count + 1
                page_id, member = next(members, (None, None))
        yield file.name, file.size, file.sha256, record_count, first_id, last_id


def write_warc(
    pages: DataFrame,
    store: TableStore,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    file_bytes: int = 10**9,
    shard_bytes: int | None = None,
) -> None:
    """Overwrite the store's archive with one record per row (``page_id``, ``url``, ``html``), sorted by page id.

    Identical html of at least ``min_revisit_bytes`` is deduplicated: the row with the smallest page id becomes a
    response record and the others become revisit records. A file exceeds ``file_bytes`` only if it holds a single
    record. Each task gets about ``shard_bytes`` of html, by default derived from the input size. The html is
    shuffled once, and never by its digest.

    Null html is an empty payload, and a null or empty url is written as ``about:blank`` and read as null.
    Invalid URL characters are percent-encoded. Rows with a null page id are written first, and can be the original
    only for other such rows. Duplicate rows each get a record, and ties are broken by a hash of the row.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("id"),
        F.xxhash64("url", payload).alias("tie"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    folder = (store.root / _DATA_DIR).qualified()
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches):
        return _write_files(
            _encode_gzip_members(iter_rows(batches), date), folder, file_bytes
        )

    with scratch_scope():
        payload_stats = {
            "size": F.length("payload"),
            "digest": F.unhex(F.sha2("payload", 256)),
        }
        digests = materialize(rows.withColumns(payload_stats).drop("payload"))
        shards = Shards.balanced(
            digests.withColumn("size", F.col("size") + _TYPICAL_HEADER_BYTES),
            shard_bytes,
        )
        originals = _find_original_captures(
            digests.filter(F.col("size") >= min_revisit_bytes)
        )
        sorted_rows = shards.sort(
            rows.unionByName(originals, allowMissingColumns=True), F.isnull("original")
        )
        store.commit(
            {
                MANIFEST_TABLE: Replace(
                    map_partitions(sorted_rows, write_partition, _MANIFEST_SCHEMA)
                )
            }
        )


def _read_file(url: str, size_bytes: int, expected_records: int) -> Iterator[tuple]:
    with open_file(url) as file:
        try:
            if file.size() != size_bytes:
                raise CorruptFileError("its size is not the one in the manifest")
            for record in decode_records(gzip.GzipFile(fileobj=file, mode="rb")):
                expected_records -= 1
                yield record
            if expected_records:
                raise CorruptFileError(
                    "its number of records is not the one in the manifest"
                )
        except (
            CorruptFileError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
            KeyError,
            ValueError,
        ) as error:
            raise CorruptFileError(f"{url} is damaged: {error}") from error


def read_warc(store: TableStore) -> DataFrame:
    """Read the files in the manifest into rows with the ``warc_records.Record`` fields and ``file_name``.

    Files are streamed in parallel. The read fails if a file is missing, truncated or modified.
    """
    folder = (store.root / _DATA_DIR).qualified()

    def read_partition(batches):
        for name, size_bytes, record_count in iter_rows(batches):
            yield from (
                (*record, name)
                for record in _read_file(f"{folder}/{name}", size_bytes, record_count)
            )

    files = store.read(MANIFEST_TABLE).select("file_name", "size_bytes", "records")
    return map_partitions(
        repartition_for_parallelism(files, ["file_name"]),
        read_partition,
        _RECORD_SCHEMA,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages (``page_id``, ``url``, ``html``) from WARC records, resolving revisits by payload digest."""
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    payloads = responses.select("payload_digest", "payload")
    resolved = responses.unionByName(skew_join(revisits, payloads, "payload_digest"))
    return resolved.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )
