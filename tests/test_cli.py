"""Tests for the command-line interface."""

from datetime import date

from tillstone.cli import build_parser, main
from tillstone.registry import JOBS
from tillstone.sources.csv_files import read_csv


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [parser.parse_args([name, "somewhere"]).job for name in JOBS] == list(JOBS)


def test_options_are_parsed_as_job_parameter_types():
    argv = "demand_backtest somewhere --window 6 --test-start 2025-07-01 --statuses paid draft".split()
    args = build_parser().parse_args(argv)
    assert (args.window, args.test_start, args.statuses) == (
        6,
        date(2025, 7, 1),
        ["paid", "draft"],
    )


def test_result_is_printed_or_saved(spark, untidy_shop, tmp_path, capsys):
    assert (
        main(
            [
                "weekday_store_sales",
                untidy_shop,
                "--order-by",
                "weekday_number:desc",
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert "Domingo" in capsys.readouterr().out
    output_path = str(tmp_path / "lists.csv")
    options = ["--product-ids", "1", "3", "--count", "2", "--save", output_path]
    assert main(["catalogue_recommendations", untidy_shop, *options]) == 0
    assert read_csv(spark, output_path).count() == 4


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, untidy_shop, capsys
):
    assert main(["similar_products", untidy_shop, "--product-name", "Unheard of"]) == 1
    assert "No bought product is named 'Unheard of'" in capsys.readouterr().err
