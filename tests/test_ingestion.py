"""Tests for ingesting CSV files from disk. All file contents, including the corrupt ones, are synthetic."""

import logging
import random
import uuid
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_table_df,
    collect_sorted_rows,
    create_df_from_columns,
    write_files,
)
from tests.untidy import EDGE_CASE_TEXTS, format_csv, generate_dirty_tables
from tillstone.errors import LoadError, MissingInputError, DuplicateKeyError
from tillstone.operators import records
from tillstone.plans.customers.jobs import customer_metrics
from tillstone.sources import deliveries, file_access
from tillstone.sources.csv_files import read_csv, write_csv
from tillstone.sources.csv_tables import read_csv_table

SALE = {
    "orders": [
        {
            "id": 1,
            "customer_id": 9,
            "status": "paid",
            "total": "5.50",
            "placed_at": "2025-01-02 10:00:00",
        }
    ],
    "order_items": [{"id": 1, "order_id": 1, "product_variant_id": 3, "quantity": "2"}],
    "product_variants": [{"id": 3, "product_id": 4}],
    "products": [{"id": 4, "name": "Rope", "category_id": 6}],
}


def make_delivery_files(folder: str, tables: dict[str, list[dict]]) -> dict[str, str]:
    return {
        f"{folder}/{table}.csv": format_csv(table, rows)
        for table, rows in tables.items()
    }


@pytest.fixture(scope="module")
def untidy_folders(tmp_path_factory) -> str:
    files = {
        f"{file['folder']}/{file['file_name']}": file["content"]
        for file in generate_dirty_tables()["landing_files"]
    }
    return write_files(tmp_path_factory.mktemp("deliveries") / "with space", files)


@pytest.fixture
def namespace() -> str:
    return f"raw_{uuid.uuid4().hex}"


@pytest.mark.parametrize("piece_bytes", [3, 16])
def test_split_boundaries_do_not_affect_records_or_file_validity(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)
    fields = [
        "",
        "é",
        'a"b',
        '""',
        '"\n"',
        '"x\n\n,y"',
        '"\r\n""\n"""',
        '",\n,"',
        "\N{BYTE ORDER MARK}",
    ]
    tokens = [
        field + delimiter for field in fields for delimiter in (",", "\n", "\r\n")
    ] * 3 + ['"', "\N{BYTE ORDER MARK}"]
    contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randrange(25)))
        for i in range(150)
    }
    on_disk_df = deliveries.list_csv_files(spark, write_files(tmp_path, contents))
    in_memory_df = on_disk_df.join(
        create_df_from_columns(
            spark, file_name=list(contents), content=list(contents.values())
        ),
        "file_name",
    )

    def collect_records_by_file(files_df, split_bytes) -> dict[str, list | None]:
        parsed_df = records.parse_records(deliveries.read_splits(files_df, split_bytes))
        rows = collect_sorted_rows(
            parsed_df.fillna(""),
            "file_name",
            "piece",
            "position",
            "problem",
            F.coalesce("fields", F.array()),
        )
        invalid_files = {row[0] for row in rows if row[3]}
        return {
            name: (
                None
                if name in invalid_files
                else [row[4] for row in rows if row[0] == name]
            )
            for name in contents
        }

    unsplit_records = collect_records_by_file(in_memory_df, 10**6)
    assert collect_records_by_file(on_disk_df, piece_bytes) == unsplit_records
    assert collect_records_by_file(in_memory_df, piece_bytes) == unsplit_records
    assert_rows_equal(
        records.parse_headers(on_disk_df),
        collect_sorted_rows(records.parse_headers(in_memory_df)),
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        '\\"',
        "\r",
        "\n",
        "a\r\n",
        "\0",
        "\N{BYTE ORDER MARK}x",
        "null",
        "x" * 100_000,
    ]
    values += [
        "".join(chars)
        for chars in product(
            ['"', ",", "\r", "\n", "\\", " ", "#", "\0", "a"], repeat=4
        )
    ]
    write_csv(
        create_df_from_columns(spark, first=values, last=values), str(tmp_path / "two")
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "two")).fillna(""),
        [(value or "", value or "") for value in values],
    )
    write_csv(create_df_from_columns(spark, only=values), str(tmp_path / "one"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "one")).fillna(""),
        [(value or "",) for value in values],
    )


def test_read_csv_fails_on_wrong_field_count(spark, tmp_path):
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        read_csv(spark, write_files(tmp_path, {"t.csv": "a,b\n1\n"})).collect()


@pytest.mark.parametrize("value", ['a "b", c', "a\r\nb\n\rc"])
def test_csv_table_with_embedded_quotes_or_newlines_is_split_across_tasks(
    spark, tmp_path, value
):
    record = '7.0,"' + value.replace('"', '""') + '",\r\n'
    folder = write_files(
        tmp_path, {"t.csv": "\ufeffid,note,other_id\r\n" + record * 100, "_SUCCESS": ""}
    )
    df = read_csv_table(spark, folder, piece_bytes=200)
    assert collect_sorted_rows(df) == [(7, value, None)] * 100
    assert len(df.inputFiles()) > 1


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("id,a,b\n1,2,3\n2,2", "wrong_field_count"),
        ('id,a,b\n1,2,"3\n2,2,2\n', "broken_quoting"),
        ("id,a,b\n7.5,2,3\n", "id is 7.5"),
        ("id,b,a\n", "unexpected_header"),
    ],
)
def test_malformed_csv_table_raises_error_with_file_name(spark, tmp_path, text, fault):
    with pytest.raises(LoadError, match=f"2.csv: {fault}"):
        read_csv_table(
            spark, write_files(tmp_path, {"1.csv": "id,a,b\n1,2,3\n", "2.csv": text})
        )


def test_long_record_boundaries_depend_on_quoting_not_size(spark, tmp_path):
    value = "line\n" * 60_000
    contents = {
        "closed.csv": f'"{value}"\n"{value}"\n1\n',
        "open.csv": f'x\n"{value}',
        "open_header.csv": f'"{value}',
    }
    files_df = deliveries.list_csv_files(spark, write_files(tmp_path, contents))
    splits_df = deliveries.read_splits(files_df, 10_000)
    summary_df = records.describe_files(records.parse_records(splits_df)).select(
        "table_name", "problem", "record_count"
    )
    assert_rows_equal(
        summary_df,
        [
            ("closed", None, 2),
            ("open", "broken_quoting", 1),
            ("open_header", "broken_header", 0),
        ],
    )
    assert splits_df.filter("table_name != 'closed' AND length(text) > 20000").isEmpty()
    assert collect_sorted_rows(
        records.parse_headers(files_df), "problem", "has_records"
    )[0] == ("broken_header", True)


def test_oversized_record_raises_error_with_file_name(tmp_path, monkeypatch):
    monkeypatch.setattr(file_access, "_MAX_TEXT_BYTES", 10)
    with pytest.raises(OverflowError, match="t.csv has a record"):
        file_access.read_text(
            f"file:{write_files(tmp_path, {'t.csv': 'x' * 11})}/t.csv", 0, 11
        )


def test_record_numbers_are_independent_of_split_size(spark, tmp_path):
    files_df = deliveries.list_csv_files(
        spark, write_files(tmp_path, {"t.csv": "x\n1\n\n2\n3\n\n\n4\n"})
    )
    for piece_bytes in (3, 1000):
        records_df = records.parse_records(
            deliveries.read_splits(files_df, piece_bytes)
        ).filter("NOT is_header")
        assert collect_sorted_rows(
            records.with_record_numbers(records_df), "record_no", "fields"
        ) == [(n, [str(n)]) for n in range(1, 5)]


@pytest.mark.parametrize("piece_bytes", [3, 1000])
def test_detects_single_malformed_record_at_any_position(spark, piece_bytes):
    cases = [
        ("a,b\n1\n1,2\n1,2\n", None, 3, 1, 2),
        ("a,b\n1,2\n1,2,3\n1,2", None, 3, 2, 3),
        ("a,b\n1,2\n1,2\n1\n\n", None, 3, 1, 2),
        ("a,b\n\n\r\na,b\n\n\na,b\n", None, 2, 2, 2),
        ('a,b\n1,2\n"1"x,2\n1,2\n', "broken_quoting", 2, 2, 2),
        ("a,b\n\n", None, 0, None, None),
        ("\n1,2\n", "empty_header", 1, 2, 2),
        ("", "empty_file", 0, None, None),
        (None, "unreadable", 0, None, None),
    ]
    rows = [
        {"file_id": file_id, "file_name": "t.csv", "content": case[0]}
        for file_id, case in enumerate(cases)
    ]
    splits_df = deliveries.read_splits(
        deliveries.filter_csv_files(create_table_df(spark, "landing_files", rows)),
        piece_bytes,
    )
    summary_df = records.describe_files(records.parse_records(splits_df))
    stats_df = summary_df.select(
        "file_id", "problem", "record_count", "min_width", "max_width"
    )
    assert_rows_equal(
        stats_df, [(file_id, *case[1:]) for file_id, case in enumerate(cases)]
    )
