"""Tests for shuffle volume and per-task data size, which determine whether operators scale to large tables."""

from collections.abc import Iterator

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tillstone.operators import cube, groups, shortlists, similarity
from tillstone.operators.recommendations import recommend_for_customers
from tillstone.plans.reporting.jobs import sales_cube
from tillstone.sources.tables import read_sales


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, so small tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def collect_shuffle_metrics(df, metric: str) -> list[int]:
    """Execute a DataFrame and return the given metric for each shuffle in its plan."""

    def walk_plan(node) -> Iterator[int]:
        name = node.nodeName()
        if name == "Exchange":
            yield node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        if name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.toArrow()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def create_purchases_df(session, customers: int, each: int, products: int):
    columns = [
        f"id DIV {each} AS customer_id",
        f"pmod(xxhash64(id), {products}) AS product_id",
    ]
    return session.createDataFrame(
        session.range(customers * each).selectExpr(columns).distinct().toArrow()
    )


def test_recommendations_do_not_shuffle_purchase_neighbour_pairs(session):
    purchases_df = create_purchases_df(session, customers=4_000, each=10, products=300)
    assert (
        max(
            collect_shuffle_metrics(
                recommend_for_customers(purchases_df), "shuffleRecordsWritten"
            )
        )
        <= 2 * purchases_df.count()
    )


def test_product_similarity_does_not_shuffle_pairs(session):
    purchases_df = create_purchases_df(session, customers=10, each=300, products=1_000)
    assert (
        sum(
            collect_shuffle_metrics(
                similarity.compute_product_similarity(purchases_df), "dataSize"
            )
        )
        < 1_000 * purchases_df.count()
    )


def test_stored_scores_are_pruned_to_exact_top_k_before_shuffle(session, monkeypatch):
    monkeypatch.setattr(shortlists, "PAIRS_AT_ONCE", 20_000)
    columns = [
        "id DIV 1100 AS product_id",
        "id % 1100 AS other_product_id",
        "(1 + pmod(hash(id), 200)) / 200",
    ]
    pairs_df = (
        session.range(1_100**2, numPartitions=4)
        .selectExpr(columns)
        .filter("product_id < other_product_id")
    )
    scores_df = pairs_df.toDF(*pairs_df.columns[:2], "similarity")
    products_df = session.range(1_100).toDF("product_id")
    ranking_df = similarity.rank_from_scores(scores_df, products_df, products_df, 5)
    assert (
        max(collect_shuffle_metrics(ranking_df, "shuffleRecordsWritten"))
        <= 4 * 5 * 1_100
    )
    subset_filter = "product_id % 2 = 0"
    assert_rows_equal(
        ranking_df.filter(subset_filter),
        collect_sorted_rows(
            similarity.rank_from_scores(
                scores_df, products_df, products_df.filter(subset_filter), 5
            )
        ),
    )


def test_weighted_similarity_does_not_shuffle_pairs(session):
    cells_df = create_purchases_df(
        session, customers=10, each=300, products=1_000
    ).selectExpr("*", "customer_id + 1 AS units")
    assert (
        sum(
            collect_shuffle_metrics(
                similarity.compute_weighted_similarity(cells_df, "units"), "dataSize"
            )
        )
        < 1_000 * cells_df.count()
    )


def test_cube_scales_partitions_with_line_count_and_fully_counts_oversized_orders(
    session, untidy_shop, monkeypatch
):
    num_partitions = session.sparkContext.defaultParallelism + 10
    monkeypatch.setattr(
        cube,
        "LINES_PER_TASK",
        read_sales(session, untidy_shop).items.count() / (num_partitions - 0.5),
    )
    monkeypatch.setattr(groups, "GIANT_SIZE", 3)
    result_df = sales_cube(session, untidy_shop)
    assert (
        collect_shuffle_metrics(result_df, "numPartitions").count(num_partitions) == 3
    )
    assert_matches_sql(result_df, sales_cube, untidy_shop)
