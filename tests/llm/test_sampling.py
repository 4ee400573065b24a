"""Tests for sampling training data with heavily duplicated texts."""

from tests.support import collect_sorted_rows
from tillstone.llm.sampling import sample_per_label


def test_duplicates_do_not_displace_other_texts_with_same_label(spark):
    texts_df = spark.range(1_050).selectExpr(
        "string(id) AS text", "if(id < 50, 'rare', 'common') AS label"
    )
    duplicates_df = (
        texts_df.filter("text IN ('0', '50')").crossJoin(spark.range(20_000)).drop("id")
    )
    sample = collect_sorted_rows(
        sample_per_label(texts_df.union(duplicates_df), "text", 100),
        "label",
        "weight",
        "text",
    )
    assert [weight for label, weight, _ in sample if label == "rare"] == [1.0] * 50
    assert sample == collect_sorted_rows(
        sample_per_label(texts_df, "text", 100), "label", "weight", "text"
    )
