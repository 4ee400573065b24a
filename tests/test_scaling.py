"""Tests for query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_sorted_rows, scalable_writes
from tillstone.operators.increments import get_matching_rows
from tillstone.operators.joins import skew_join
from tillstone.operators.lines import get_baskets
from tillstone.operators.ranking import number_rows, top_per_group
from tillstone.operators.similarity import find_nearest_neighbours
from tillstone.plans.demand.jobs import monthly_demand
from tillstone.sources.scratch import materialize
from tillstone.sources.store import Replace, TableStore, Upsert
from tillstone.sources.tables import SalesTables


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and low skew thresholds, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def create_skewed_df(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 2 = 0, 0, id % 1000)")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(without_broadcasts):
    skewed_df = create_skewed_df(without_broadcasts, 100_000)
    key_counts_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        )

    assert "skew=true" not in get_aggregation_plan(skewed_df.join(key_counts_df, "key"))
    assert "skew=true" in get_aggregation_plan(
        skew_join(skewed_df, key_counts_df, "key")
    )


def test_skewed_order_is_split_even_when_lines_are_grouped_by_order(without_broadcasts):
    ids_df = without_broadcasts.range(1000).selectExpr("id", "id AS product_id")
    items_df = create_skewed_df(without_broadcasts, 100_000).selectExpr(
        "key AS order_id", "id % 997 AS product_variant_id"
    )
    catalogue_df = F.broadcast(ids_df)
    assert "skew=true" in get_executed_plan(
        get_baskets(
            SalesTables(ids_df, items_df, catalogue_df, catalogue_df), statuses=None
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_regular_join_without_aqe(without_broadcasts, how):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = create_skewed_df(without_broadcasts, 100).withColumn(
        "key", F.nullif("key", F.lit(7))
    )
    right_df = without_broadcasts.range(-6, 40).selectExpr(
        "id DIV 2 AS key", "id AS other"
    )
    assert_rows_equal(
        skew_join(left_df, right_df, "key", how),
        collect_sorted_rows(left_df.join(right_df, "key", how)),
    )


def test_skew_join_salts_hot_key_across_tasks_without_aqe(without_broadcasts):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = skew_join(
        create_skewed_df(without_broadcasts, 8_000),
        without_broadcasts.range(1000).toDF("key"),
        "key",
    )
    rows_per_task_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert rows_per_task_df.agg(F.max("count")).first()[0] < 2_000


def test_skew_join_matches_keys_of_different_integer_types(spark):
    assert (
        skew_join(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id"
        ).count()
        == 3
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(create_skewed_df(spark, 1000), ["key"], ["id"], 3)
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_number_rows_handles_skewed_group_spanning_range_partitions(without_broadcasts):
    numbered_df = number_rows(
        create_skewed_df(without_broadcasts, 5000), ["key"], ["id"], "number"
    )
    expected = [
        (n, n % 1000, n // 1000 + 1) if n % 2 else (n, 0, n // 2 + 1)
        for n in range(5000)
    ]
    assert_rows_equal(numbered_df, expected)


def test_monthly_demand_uses_column_pruning_and_predicate_pushdown(
    without_broadcasts, untidy_shop
):
    plan = get_executed_plan(monthly_demand(without_broadcasts, untidy_shop))
    assert (
        "ReadSchema: struct<order_id:bigint,product_variant_id:bigint,quantity:string>"
        in plan
    )
    assert "ReadSchema: struct<id:bigint,status:string,placed_at:string>" in plan
    assert "PushedFilters: [In(status, [confirmed,paid])" in plan


def test_nearest_neighbours_avoid_quadratic_work_when_one_customer_buys_all_products(
    spark,
):
    products_df = spark.range(200_000).toDF("product_id")
    neighbours_df = find_nearest_neighbours(
        products_df.withColumn("customer_id", F.lit(1)), 2
    )
    assert_rows_equal(
        neighbours_df.groupBy("other_product_id").count(),
        [(0, 199_999), (1, 199_999), (2, 2)],
    )


def test_nearest_neighbours_avoid_quadratic_work_when_fifty_customers_buy_all_products(
    spark,
):
    purchases_df = spark.range(50 * 20_000).selectExpr(
        "id % 50 AS customer_id", "id DIV 50 AS product_id"
    )
    assert_rows_equal(
        find_nearest_neighbours(purchases_df, 1).groupBy("other_product_id").count(),
        [(0, 19_999), (1, 1)],
    )


def test_batch_key_range_is_pushed_down_to_stored_table_scans(
    without_broadcasts, tmp_path
):
    store = TableStore(without_broadcasts, str(tmp_path))
    batch_df = without_broadcasts.range(5, 8)
    store.commit({"t": Replace(without_broadcasts.range(100_000))})
    store.commit({"t": Upsert(batch_df, ["id"])})
    plan = get_executed_plan(get_matching_rows(store.read("t"), batch_df, ["id"]))
    scans = re.findall("PushedFilters: .*", plan)
    assert scans and all(
        "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in scan for scan in scans
    )


def test_plan_check_covers_intermediate_tables(spark):
    with scalable_writes(), pytest.raises(AssertionError):
        materialize(
            spark.range(3)
            .selectExpr("id AS number", "0L AS id")
            .join(spark.range(3), "id")
        )
