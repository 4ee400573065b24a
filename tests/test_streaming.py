"""Test that streaming jobs match the batch result regardless of arrival order, batch size and crashes."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    write_files,
)
from tests.untidy import format_csv, generate_dirty_tables
from tillstone.sources.store import TableStore
from tillstone.streaming import jobs

STREAMED_TABLES = {
    jobs.stream_raw_load: ["landing_files"],
    jobs.stream_daily_sales: ["shop_orders"],
    jobs.stream_customer_ticket: ["shop_orders"],
    jobs.stream_status_counts: ["order_updates"],
    jobs.stream_monthly_demand: ["order_items"],
    jobs.stream_interactions: ["order_items"],
    jobs.stream_payment_match: ["shop_orders", "payments"],
    jobs.stream_similar_products: ["order_items"],
}


def run_with_interruptions(spark, job, folder):
    """Start on empty folders, then feed shuffled rows in three files, with a lost checkpoint commit in between."""
    tables = generate_dirty_tables()
    output = folder / "output"
    for table, rows in tables.items():
        if table in STREAMED_TABLES[job]:
            random.Random(table).shuffle(rows)
            (folder / f"{table}.parquet").mkdir()
        else:
            pq.write_table(create_arrow_table(table, rows), folder / f"{table}.parquet")

    def write_batch(row_slice: slice) -> None:
        for table in STREAMED_TABLES[job]:
            file = folder / f"{table}.parquet" / f"{row_slice.stop}.parquet"
            pq.write_table(create_arrow_table(table, tables[table][row_slice]), file)

    def process_available():
        return job(spark, str(folder), output=str(output), batch_bytes=1)

    process_available()
    write_batch(slice(60))
    write_batch(slice(60, -8))
    process_available()
    # Simulate a crash after the second batch is stored but before it is committed to the checkpoint.
    for commit_file in [
        *output.glob("_checkpoints/*/commits/1"),
        *output.glob("_checkpoints/*/commits/.1.crc"),
    ]:
        commit_file.unlink()
    process_available()
    write_batch(slice(-8, None))
    return process_available(), TableStore(spark, str(output))


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                run_with_interruptions, spark, job, tmp_path_factory.mktemp("stream")
            )
            for job in STREAMED_TABLES
        }


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_interrupted_stream_matches_batch_result(finished, untidy_shop, job):
    result_df, store = finished[job].result()
    assert_matches_sql(result_df, job, untidy_shop)
    assert [
        batch_id for key, batch_id in store.marks.items() if key.endswith("_batch")
    ] == [2]


def test_csv_deliveries_are_loaded_incrementally(spark, tmp_path):
    for day in (2, 1):
        delivery = {
            f"day {day}/order_items.csv": format_csv("order_items", [{"id": day}])
        }
        loaded_df = jobs.stream_raw_load(
            spark, write_files(tmp_path / "in", delivery), output=str(tmp_path / "raw")
        )
    assert collect_sorted_rows(loaded_df, "folder", "id") == [
        ("day 1", "1"),
        ("day 2", "2"),
    ]


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    input_folder = tmp_path / "shop_orders.parquet"
    output = str(tmp_path / "output")
    input_folder.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_customer_ticket,
            spark,
            str(tmp_path),
            output=output,
            poll_seconds=1,
        )
        for batch_number in (1, 2):
            order = {"id": batch_number, "customer_id": 7, "total": str(batch_number)}
            pq.write_table(
                create_arrow_table("shop_orders", [order]), tmp_path / "next"
            )
            (tmp_path / "next").rename(input_folder / f"{batch_number}.parquet")
            deadline = time.monotonic() + 120
            while (
                TableStore(spark, output).version < batch_number
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_rows(future.result(), "order_count", "avg_ticket") == [
        (2, 1.5)
    ]
