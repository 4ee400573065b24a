"""Tests for reconciling delivered records with stored rows. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_plan_nodes, create_df_from_columns
from tillstone.operators.reconciliation import compare_records

TABLE_SCHEMAS = {
    "notes": ("id", "title", "owner_id"),
    "drafts": ("id", "title", "owner_id"),
}


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and low skew thresholds, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    return session


def create_delivered_notes_df(spark, *records: tuple[str, str]):
    folders, lines = zip(*records)
    return create_df_from_columns(
        spark,
        folder=folders,
        table_name=["notes"] * len(lines),
        fields=[line.split(",") for line in lines],
    )


def test_unmatched_stored_rows_are_shuffled_only_once(session):
    stored_df = session.range(10_000).selectExpr("id", "'a' AS title", "id AS owner_id")
    result_df = compare_records(
        create_delivered_notes_df(session, ("d1", "7,a,7")),
        {"notes": stored_df},
        TABLE_SCHEMAS,
    )
    assert [row.state for row in result_df.collect()] == ["equal"]
    shuffles = [
        node for node in get_plan_nodes(result_df) if node.nodeName() == "Exchange"
    ]
    assert (
        10_000
        <= sum(
            node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
        )
        < 10_100
    )


def test_heavily_duplicated_stored_row_uses_skew_hash_join_and_counts_once(session):
    ids_df = session.range(400_000, numPartitions=8)
    stored_df = ids_df.select(
        F.least("id", F.lit(7)).alias("id"),
        F.lit("a").alias("title"),
        F.lit(1).alias("owner_id"),
    )
    result_df = compare_records(
        create_delivered_notes_df(session, ("d1", "7,a,1")),
        {"notes": stored_df},
        TABLE_SCHEMAS,
    )
    assert result_df.collect() == [("notes", "7", 1, 1, "d1", "equal", None)]
    assert "ShuffledHashJoin(skew=true)" in [
        node.nodeName() for node in get_plan_nodes(result_df)
    ]


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_null_duplicate_and_malformed_ids_are_compared_as_strings(session, id_type):
    notes_df = create_df_from_columns(
        session,
        id=[1, 1, 2, 3, 3, None, 9],
        title=[*"aabcde", None],
        owner_id=[5, 5, None, 5, 6, 5, 5],
    )
    stored_df = notes_df.withColumn("id", F.col("id").cast(id_type))
    lines = ["1,a,5", "01,a,5", " 1,a,5", "x,a,5", "2,b,", "3,c,5", ",e,5", "4,a,5"]
    delivered_df = create_delivered_notes_df(
        session, *(("d1", line) for line in lines), ("d2", "1,a,5"), ("d3", "2,b ,")
    )
    expected = [
        ("notes", "1", 2, 1, "d2", "equal", None),
        ("notes", "2", 2, 2, "d3", "differs", "title"),
        ("notes", "3", 2, 2, "d1", "differs", "title,owner_id"),
        ("notes", "", 1, 1, "d1", "equal", None),
        *(
            ("notes", record_id, 1, 1, "d1", "absent", None)
            for record_id in ("01", " 1", "x", "4")
        ),
    ]
    drafts_df = create_df_from_columns(session, id=[4], title=["a"], owner_id=[5])
    assert_rows_equal(
        compare_records(
            delivered_df, {"notes": stored_df, "drafts": drafts_df}, TABLE_SCHEMAS
        ),
        expected,
    )


def test_handles_empty_input_on_either_side(session):
    stored_df = create_df_from_columns(session, id=[1], title=["a"], owner_id=[5])
    delivered_df = create_delivered_notes_df(session, ("d1", "1,a,5"))
    assert_rows_equal(
        compare_records(delivered_df.limit(0), {"notes": stored_df}, TABLE_SCHEMAS), []
    )
    assert_rows_equal(
        compare_records(
            delivered_df, {"notes": stored_df.limit(0)}, TABLE_SCHEMAS
        ).select("state"),
        [("absent",)],
    )
