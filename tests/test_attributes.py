"""Tests for attribute typo correction. The misspelled values are synthetic."""

import random

from tests.support import assert_matches_sql, write_tables
from tillstone.plans.quality.jobs import attribute_typo_repair


def test_corrections_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(0)
    long_text = "".join(map(str, range(400)))
    value_counts = {
        "".join(rng.choices("aé🌊", k=rng.randrange(1, 7))): rng.choice(
            [1, 1, 2, 10, 20]
        )
        for _ in range(300)
    }
    value_counts |= {
        long_text: 10,
        long_text[1:]: 1,
        long_text[:-1] + "x": 1,
        "x" + long_text + "x": 1,
    }
    attribute_values = [
        {"product_variant_id": variant_id, "attribute_id": 1, "value": value}
        for value, count in value_counts.items()
        for variant_id in range(count)
    ]
    attribute_defs = [{"id": 1, "data_type": "text"}]
    input_dir = write_tables(
        tmp_path,
        {
            "variant_attribute_values": attribute_values,
            "attribute_defs": attribute_defs,
        },
    )
    corrections_df = attribute_typo_repair(spark, input_dir)
    assert_matches_sql(corrections_df, attribute_typo_repair, input_dir)
    assert (
        corrections_df.filter(corrections_df.corrected_value == long_text).count() == 2
    )
