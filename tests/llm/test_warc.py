"""Tests for WARC archives: lossless round trips, deterministic output and commits."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, collect_sorted_rows
from tillstone.llm import warc
from tillstone.llm.shards import DraftFile, Shards
from tillstone.llm.warc_records import Capture, encode_record
from tillstone.sources.filesystem import Location
from tillstone.sources.store import TableStore

DUPLICATE_PAYLOAD = "é" * 50
PAGES = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "\r\n\r\nWARC/1.1\r\n",
            prose(0, 30_000),
            *(prose(n, 60) for n in range(100)),
        ],
        start=-3,
    ),
    *((page_id, DUPLICATE_PAYLOAD) for page_id in [None, 200, 200, *range(201, 260)]),
    *((page_id, "x" * 99) for page_id in (300, 301)),
]


def create_pages_df(spark, rows=PAGES):
    return documents(spark, rows, "page_id", "html").selectExpr(
        "*", "'http://example.com/' || page_id AS url"
    )


def write(df, folder) -> TableStore:
    store = TableStore(df.sparkSession, str(folder))
    warc.write_warc(df, store, file_bytes=10_000, shard_bytes=50_000)
    return store


def read_warc_bytes(folder) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("warc/*"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    write(create_pages_df(spark), folder)
    return folder


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, folder):
    records_df = warc.read_warc(TableStore(spark, str(folder)))
    assert_rows_equal(
        warc.restore_pages(records_df),
        collect_sorted_rows(
            create_pages_df(spark).fillna("", "html"), "page_id", "url", "html"
        ),
    )
    revisits_df = records_df.filter("record_type = 'revisit'")[
        "page_id", "refers_to", "payload_bytes", "payload_digest"
    ]
    digest = hashlib.sha256(DUPLICATE_PAYLOAD.encode()).hexdigest()
    assert_rows_equal(
        revisits_df,
        [(page_id, 200, 100, digest) for page_id in [None, *range(200, 260)]],
    )
    assert records_df.select("record_id").distinct().count() == len(PAGES)


def test_files_are_sorted_and_rolled_by_size_with_one_gzip_member_per_record(
    spark, folder
):
    manifest = (
        TableStore(spark, str(folder))
        .read(warc.MANIFEST_TABLE)
        .orderBy("file_name")
        .collect()
    )
    assert [row.file_name for row in manifest] == list(read_warc_bytes(folder))
    boundary_ids = [
        page_id for row in manifest for page_id in (row.first_page_id, row.last_page_id)
    ]
    assert (
        boundary_ids == [None, *sorted(boundary_ids[1:])]
        and len({row.file_name[:11] for row in manifest}) > 2
    )
    for row, content in zip(manifest, read_warc_bytes(folder).values()):
        assert hashlib.sha256(content).hexdigest() == row.sha256 and (
            len(content) <= 10_000 or row.records == 1
        )
        for _ in range(row.records):
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(content).startswith(
                b"WARC/1.1\r\nWARC-Type: re"
            )
            content = decompressor.unused_data
        assert not content


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, folder, tmp_path
):
    write(create_pages_df(spark, PAGES[::-1]).repartition(3), tmp_path)
    assert read_warc_bytes(tmp_path) == read_warc_bytes(folder)


def test_url_encoding_prevents_header_injection():
    record = encode_record(
        Capture(1, 0, "http://example.com/a b\r\nPage-ID: 2"),
        b"",
        "1970-01-01T00:00:00Z",
    )
    assert b"WARC-Target-URI: http://example.com/a%20b%0D%0APage-ID:%202\r\n" in record


def test_read_ignores_uncommitted_manifest_and_detects_corrupted_files(
    spark, tmp_path, monkeypatch
):
    write(create_pages_df(spark, []), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create", lambda *_: 1 / 0)
        write(create_pages_df(spark, [(1, "hello")]), tmp_path)
    assert warc.read_warc(TableStore(spark, str(tmp_path))).isEmpty()

    store = write(create_pages_df(spark, [(1, "hello")]), tmp_path)
    (file,) = tmp_path.glob("warc/*")
    # Deliberately corrupt the payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"hello", b"hallo"), 6)
    )
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_warc(store).collect()


def test_failed_task_leaves_no_output_file(tmp_path):
    with pytest.raises(ZeroDivisionError), DraftFile(
        f"file:{tmp_path}", 0, 0, ".gz"
    ) as file:
        file.write(bytes([1 // 0]))
    assert list(tmp_path.iterdir()) == []


def test_skewed_key_is_distributed_across_shards(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 7L, id) AS id", "id AS tie", "100 AS size"
    )
    shards_df = (
        Shards.balanced(skewed_df, 300_000)
        .sort(skewed_df)
        .selectExpr("spark_partition_id() AS shard")
    )
    shard_sizes_df = shards_df.groupBy("shard").count()
    assert max(size for _, size in collect_sorted_rows(shard_sizes_df)) < 6_000
