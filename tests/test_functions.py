"""Tests for column expressions. The malformed values and corrupted CSV text are synthetic."""

import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df_from_columns
from tillstone.functions import csv_text
from tillstone.functions.amounts import rounded_mean
from tillstone.functions.dates import shift_month
from tillstone.functions.parsing import as_money, as_number, as_time
from tillstone.functions.text import fold_case, name_key


def evaluate_expression(spark, expression, texts) -> dict:
    result = (
        create_df_from_columns(spark, text=list(texts))
        .select("text", expression("text").alias("result"))
        .toArrow()
    )
    return dict(zip(result["text"].to_pylist(), result["result"].to_pylist()))


def test_as_number_requires_exact_format(spark):
    valid_cases = {
        "2.0": 2,
        " 3 ": 3,
        "-0.125": Decimal("-0.125"),
        "007": 7,
        "9" * 12: 10**12 - 1,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            "12,50",
            "NaN",
            "1e3",
            "+1",
            ".5",
            "5.",
            "1.2345",
            "9" * 13,
            "\t1",
            "1\n",
            "٣",
            None,
        ]
    )
    assert (
        evaluate_expression(spark, as_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_as_money_allows_at_most_two_decimal_places(spark):
    assert evaluate_expression(spark, as_money, ["1.25", "1.250"]) == {
        "1.25": Decimal("1.25"),
        "1.250": None,
    }


def test_as_time_requires_valid_and_complete_timestamps(spark):
    valid_cases = {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "1900-01-01 00:00:00": datetime(1900, 1, 1),
    }
    invalid_cases = dict.fromkeys(
        [
            "2025-02-29 00:00:00",
            "2025-01-01",
            "2025-01-01T00:00:00",
            "2025-01-01 24:00:00",
            "2200-01-01 00:00:00",
        ]
    )
    assert (
        evaluate_expression(spark, as_time, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_fold_case_matches_unicode_case_folding(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point))[0] != "C"
    ]
    texts = [
        "".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ] + ["ΟΔΟΣ ΣΟΣ"]
    assert evaluate_expression(spark, fold_case, texts) == {
        text: text.casefold() for text in texts
    }


def test_name_key_preserves_accents_and_internal_whitespace(spark):
    expected = {
        "\t CAFÉ  Pot\N{NO-BREAK SPACE}\n": "café  pot",
        "cafe": "cafe",
        " \N{EM SPACE}": None,
        None: None,
    }
    assert evaluate_expression(spark, name_key, expected) == expected


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("100.00", 20_001, "0.00"),
        ("10000000000.00", 2 * 10**12 + 1, "0.00"),
        ("10.00", 3, "3.33"),
        ("1.00", 0, None),
    ],
)
def test_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, total, count, mean
):
    result_df = spark.range(1).select(
        rounded_mean(F.lit(total).cast("decimal(28,2)"), F.lit(count).cast("bigint"))
    )
    assert result_df.first()[0] == (mean and Decimal(mean))


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2026, 1, 1), -3) == date(2025, 10, 1)
    assert shift_month(date(2025, 12, 31), 1) == date(2026, 1, 1)


def parse_csv_reference(text: str) -> list[list[str] | None]:
    """Parse non-empty CSV records with a sequential scan. A trailing None indicates malformed quoting."""
    records, offset = [], 0

    def is_field_end(position: int) -> bool:
        return position == len(text) or text.startswith((",", "\n", "\r\n"), position)

    while offset < len(text):
        record_start, fields = offset, []
        while True:
            value = ""
            if text.startswith('"', offset):
                offset += 1
                while text.startswith('""', offset) or not text.startswith('"', offset):
                    if offset == len(text):
                        return [*records, None]
                    value = value + text[offset]
                    offset = offset + (2 if text[offset] == '"' else 1)
                offset += 1
                if not is_field_end(offset):
                    return [*records, None]
            while not is_field_end(offset):
                value, offset = value + text[offset], offset + 1
            fields.append(value)
            if not text.startswith(",", offset):
                break
            offset += 1
        records += [fields] if offset > record_start else []
        offset += 2 if text.startswith("\r\n", offset) else 1
    return records


def split_all(text):
    return F.transform(
        F.array_remove(csv_text.split_records(text), ""), csv_text.split_fields
    )


def test_csv_splitting_matches_reference_parser_on_random_text(spark):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        '",',
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "\\",
        "🌊",
        "\0",
        "\N{LINE SEPARATOR}",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)}
    assert evaluate_expression(spark, split_all, texts) == {
        text: parse_csv_reference(text) for text in texts
    }


def test_csv_splitting_handles_very_long_fields_and_records(spark):
    text = '"' + 'x""\n' * 200_000 + '"' + ',"y"' * 50_000
    assert evaluate_expression(spark, split_all, [text])[text] == [
        ['x"\n' * 200_000] + ["y"] * 50_000
    ]
