"""Tests that every job with reference SQL matches it on sample, dirty and empty tables.

Also checks that no query plan, including those of intermediate writes, contains an unscalable operator.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_sql,
    assert_scalable,
    scalable_writes,
    write_tables,
)
from tillstone.crosscheck import build_duckdb_sql
from tillstone.errors import MissingInputError, ProductLookupError
from tillstone.registry import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_duckdb_sql(job)]
CASES = [(name, shop) for shop in ("untidy", "samples") for name in JOBS_WITH_SQL] + [
    (name, "empty") for name in JOBS
]

EMPTY_INPUT_ERRORS = {
    "product_demand_forecast": ProductLookupError,
    "similar_products": ProductLookupError,
    "dashboard_refresh": ProductLookupError,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, samples, untidy_shop, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures. Query planning dominates runtime on tables this small."""
    empty_tables_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    input_dirs = {
        "untidy": untidy_shop,
        "samples": str(samples / "sf0.01"),
        "empty": empty_tables_dir,
    }

    def run_case(name: str, shop: str) -> None:
        job, input_dir = JOBS[name], input_dirs[shop]
        if shop == "empty" and name in EMPTY_INPUT_ERRORS:
            with pytest.raises(EMPTY_INPUT_ERRORS[name]):
                job(spark, input_dir)
            return
        result_df = job(spark, input_dir)
        if name in JOBS_WITH_SQL:
            assert_matches_sql(result_df, job, input_dir)
        else:
            assert result_df.isEmpty()
        assert_scalable(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    with scalable_writes():
        yield {
            (case["name"], case["shop"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "shop"), CASES)
def test_job_returns_expected_rows(outcomes, name, shop):
    outcomes[name, shop].result()
