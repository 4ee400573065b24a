"""Parse, validate and pivot variant attributes, which arrive as one free-text row per variant and attribute."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstone.functions.parsing import as_number
from tillstone.operators.joins import skew_join
from tillstone.operators.ranking import first_per_group
from tillstone.parallel import iter_row_batches
from tillstone.sources.scratch import materialize

# Placeholder values that are treated as missing.
PLACEHOLDERS = ("", "n/d", "a definir")

# Split attributes across tables, because planning and writing slow down as a table gets wider.
ATTRIBUTES_PER_TABLE = 500

VARIANT_ATTRIBUTE_KEY = ["product_variant_id", "attribute_id"]


def normalize_value() -> Column:
    """Trim and lowercase the ``value`` column, replacing placeholders with null."""
    text = F.lower(F.trim("value"))
    return F.when(~text.isin(*PLACEHOLDERS), text)


def parse_attributes(values: DataFrame, definitions: DataFrame) -> DataFrame:
    """Parse each variant's known attributes into typed columns, populated only when ``state`` is ``ok``.

    The other states are ``conflict`` (multiple distinct valid values), ``missing`` and ``invalid``. Conflicts are
    detected by comparing the min and max valid values, which avoids collecting them.
    """
    data_type = F.col("data_type")
    text = F.col("text")
    typed_columns = {
        "number_value": F.when(data_type == "number", as_number(text)),
        "boolean_value": F.when(
            (data_type == "boolean") & text.isin("true", "false"), text == "true"
        ),
        "text_value": F.when(
            data_type.isNull() | ~data_type.isin("number", "boolean"), text
        ),
    }
    parsed = skew_join(
        values.select(*VARIANT_ATTRIBUTE_KEY, normalize_value().alias("text")),
        definitions.selectExpr(
            "id AS attribute_id", "name AS attribute_name", "data_type"
        ),
        "attribute_id",
    ).withColumns(typed_columns)
    valid_value = F.when(
        F.greatest(*(F.isnotnull(name) for name in typed_columns)),
        F.struct(*typed_columns),
    )
    value_ranges = parsed.groupBy(*VARIANT_ATTRIBUTE_KEY, "attribute_name").agg(
        F.min(valid_value).alias("least"),
        F.max(valid_value).alias("greatest"),
        F.count(text).alias("filled"),
    )
    is_consistent = F.col("least") == F.col("greatest")
    state = (
        F.when(is_consistent, "ok")
        .when(~is_consistent, "conflict")
        .when(F.col("filled") == 0, "missing")
        .otherwise("invalid")
    )
    return value_ranges.select(
        *VARIANT_ATTRIBUTE_KEY,
        "attribute_name",
        state.alias("state"),
        *(
            F.when(is_consistent, F.col("least")[name]).alias(name)
            for name in typed_columns
        ),
    )


def get_rejected_values(values: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the raw rows with invalid or conflicting values or unknown attributes, adding a ``reject_reason``."""
    with_state = skew_join(
        values,
        parsed.select(*VARIANT_ATTRIBUTE_KEY, "state"),
        VARIANT_ATTRIBUTE_KEY,
        "left",
    )
    reason = F.coalesce("state", F.lit("unknown_attribute"))
    return with_state.filter(~reason.isin("ok", "missing")).select(
        *values.columns, reason.alias("reject_reason")
    )


def _build_wide_table(parsed: DataFrame, attributes: Sequence[Row]) -> DataFrame:
    """Pivot a batch of attributes into one column each. The batch must be contiguous in id order."""
    names = {
        row.id: re.sub(r"[\W_]+", "_", (row.name or "").lower()).strip("_")
        for row in attributes
    }
    name_counts = Counter(["", "product_variant_id", *names.values()])

    def build_column(attribute: Row) -> Column:
        name = names[attribute.id]
        data_type = (
            attribute.data_type
            if attribute.data_type in ("number", "boolean")
            else "text"
        )
        value = F.expr(f"try_element_at(attributes, {attribute.id}L).{data_type}_value")
        return value.alias(
            name if name_counts[name] == 1 else f"{name}__{attribute.id}"
        )

    in_batch = F.col("attribute_id").between(
        min(names, default=0), max(names, default=0)
    )
    entry = F.when(
        in_batch,
        F.struct(
            "attribute_id", F.struct("number_value", "boolean_value", "text_value")
        ),
    )
    variants = parsed.groupBy("product_variant_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("attributes")
    )
    return variants.select("product_variant_id", *map(build_column, attributes))


def pivot_attributes(parsed: DataFrame, definitions: DataFrame) -> list[DataFrame]:
    """Pivot every attribute into a column, split across one or more wide tables with one row per variant.

    Each column is named after its attribute, suffixed with its id if the name is not unique within the table.
    """
    batches = iter_row_batches(
        definitions.select("id", "name", "data_type").orderBy("id"),
        ATTRIBUTES_PER_TABLE,
    )
    return [_build_wide_table(parsed, attributes) for attributes in batches] or [
        _build_wide_table(parsed, [])
    ]


def _generate_wildcard_patterns(spellings: DataFrame) -> DataFrame:
    """Explode each spelling into all patterns formed by substituting or inserting a single wildcard.

    Two distinct spellings have edit distance 1 if and only if they share a pattern. Patterns are hashed
    to keep rows small for long values.
    """
    value = F.col("value")
    position = F.col("position")
    patterns = spellings.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(value)))
    )
    patterns = patterns.withColumn("width", F.explode(F.lit([0, 1]))).filter(
        position + F.col("width") <= F.length(value)
    )
    pattern_hash = F.unhex(
        F.sha1(F.overlay(value, F.lit(""), position + 1, F.col("width")))
    )
    return patterns.select(
        "attribute_id",
        "value",
        "variant_count",
        "position",
        pattern_hash.alias("remainder"),
    )


def _with_candidate_count_bounds(spellings: DataFrame) -> DataFrame:
    """Add the min (``rarest``) and max (``commonest``) counts among each spelling's single-edit candidates.

    A single edit leaves the first or last half of the shorter spelling unchanged, so halves serve as blocking keys.
    """
    lengths = spellings.selectExpr(
        "*", "explode(array(length(value), length(value) - 1)) AS shorter"
    )
    half_hashes = "array(xxhash64(left(value, shorter div 2), 0), xxhash64(right(value, shorter div 2), 1))"
    halves = lengths.selectExpr("*", f"explode({half_hashes}) AS half")
    blocking_key = ["attribute_id", "shorter", "half"]
    bounds = halves.groupBy(blocking_key).agg(
        F.min("variant_count").alias("rarest"),
        F.max("variant_count").alias("commonest"),
    )
    per_spelling = skew_join(halves, bounds, blocking_key).groupBy(spellings.columns)
    return materialize(
        per_spelling.agg(
            F.min("rarest").alias("rarest"), F.max("commonest").alias("commonest")
        )
    )


def find_typo_corrections(
    values: DataFrame, definitions: DataFrame, min_ratio: int = 10
) -> DataFrame:
    """Map each rare spelling to the most frequent spelling of the same attribute at edit distance 1.

    A correction must be at least ``min_ratio`` times as frequent. To avoid pairwise comparisons, each wildcard
    pattern keeps only its most frequent spelling. Patterns are generated only for spellings that share a half with
    a candidate that meets the ratio, which prunes most long values.
    """
    eligible_attributes = definitions.filter(
        "data_type IN ('text', 'boolean')"
    ).selectExpr("id AS attribute_id")
    normalized = values.select(
        *VARIANT_ATTRIBUTE_KEY, normalize_value().alias("value")
    ).dropna()
    spellings = materialize(
        skew_join(normalized, eligible_attributes, "attribute_id", "left_semi")
        .groupBy("attribute_id", "value")
        .agg(F.count_distinct("product_variant_id").alias("variant_count"))
    )
    count = F.col("variant_count")
    with_bounds = _with_candidate_count_bounds(spellings)
    rare_patterns = _generate_wildcard_patterns(
        with_bounds.filter(count * min_ratio <= F.col("commonest"))
    )
    common_patterns = _generate_wildcard_patterns(
        with_bounds.filter(count >= F.col("rarest") * min_ratio)
    ).withColumnsRenamed(
        {"value": "corrected_value", "variant_count": "corrected_count"}
    )
    pattern_key = ["attribute_id", "position", "remainder"]
    order_by = [F.desc("corrected_count"), "corrected_value"]
    matches = skew_join(
        rare_patterns,
        first_per_group(common_patterns, pattern_key, order_by),
        pattern_key,
    ).filter(
        (F.col("corrected_count") >= count * min_ratio)
        & (F.col("corrected_value") != F.col("value"))
    )
    corrections = first_per_group(matches, ["attribute_id", "value"], order_by)
    return corrections.select(
        "attribute_id", "value", "variant_count", "corrected_value"
    )
