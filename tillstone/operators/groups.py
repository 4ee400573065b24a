"""Count product co-occurrences within groups, such as orders. For customers, which are far larger, see ``tiles``.

A group of n products has about n^2/2 pairs, so pairs are not exploded into rows. This is a row-wise sparse matrix
multiplication (Gustavson, 1978): each product receives the member lists of its groups, and the task that aggregates
them emits only the partners that may qualify. Groups are never truncated or sampled. To handle skew:

* ``Giants`` removes the largest (hot) groups and encodes them as a bitmask on each product. Counting the hot
  groups that two products share then takes one bitwise AND and one bit count.
* ``with_partners`` splits the remaining large groups into slices of bounded size.
* ``count_shared_groups`` salts hot products to spread their lists over several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.joins import skew_join
from tillstone.operators.partner_counts import PartnerFilter, count_partners

# Target number of products per slice of a large group.
SLICE_SIZE = 256

# A hot group has more products than this, and is assigned one bit of a signed 64-bit mask.
GIANT_SIZE = 1024
MASK_BITS = 63

# Hot group limit for callers whose cost grows with the number of distinct masks.
MAX_HOT_GROUPS = 10

# A product in more groups than this has its partner lists aggregated across several tasks.
LISTS_PER_TASK = 4096


@dataclass(frozen=True)
class Giants:
    """The ``ids`` of the hot groups, each assigned one mask bit, and their total number of ``rows``."""

    group: str
    ids: tuple = ()
    rows: int = 0

    @classmethod
    def find(
        cls, members: DataFrame, group_col: str, limit: int = MAX_HOT_GROUPS
    ) -> "Giants":
        """Find up to ``limit`` of the largest groups with more than ``GIANT_SIZE`` rows."""
        large_groups = (
            members.groupBy(group_col).count().filter(F.col("count") > GIANT_SIZE)
        )
        hot_groups = large_groups.orderBy(F.desc("count"), group_col).take(
            min(limit, MASK_BITS)
        )
        return cls(
            group_col,
            tuple(row[group_col] for row in hot_groups),
            sum(row["count"] for row in hot_groups),
        )

    def summarize_products(self, members: DataFrame, size: str) -> DataFrame:
        """Return each ``product_id`` with its group count (named by ``size``) and hot group bitmask (``giants``)."""
        bits = (
            F.when(F.col(self.group) == group_id, 1 << position)
            for position, group_id in enumerate(self.ids)
        )
        mask = F.bit_or(F.coalesce(*bits, F.lit(0))).cast(
            "smallint" if len(self.ids) < 16 else "bigint"
        )
        return members.groupBy("product_id").agg(
            F.count("*").alias(size), mask.alias("giants")
        )

    def removed_from(self, members: DataFrame) -> DataFrame:
        """Filter out the rows that belong to hot groups."""
        return (
            members.filter(~F.col(self.group).isin(*self.ids)) if self.ids else members
        )


def count_shared_hot_groups(mask_col: str, other_mask_col: str) -> Column:
    """Count the hot groups that contain both products, given their bitmasks."""
    return F.bit_count(F.col(mask_col).bitwiseAND(F.col(other_mask_col))).cast("bigint")


def with_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except ``keep`` with ``other_``."""
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def with_partners(
    members: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    size_source: DataFrame | None = None,
) -> DataFrame:
    """Repeat each row per slice of its group, adding ``partners``: arrays of the slice's ids, masks and ``fields``.

    Large groups are hashed into slices of about ``SLICE_SIZE`` products, and a task holds two slices at a time.
    Pass ``size_source`` to compute group sizes from a DataFrame that has the same groups as ``members`` but is
    cheaper to read.
    """
    sizing_df = members if size_source is None else size_source
    sizes = sizing_df.groupBy(*group_cols).count()
    large_groups = sizes.filter(F.col("count") > SLICE_SIZE).select(
        *group_cols, F.ceil(F.col("count") / SLICE_SIZE).alias("slices")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    replicated = skew_join(members, large_groups, group_cols, "left").select(
        *group_cols,
        F.struct(*(name for name in members.columns if name not in group_cols)).alias(
            "member"
        ),
        F.pmod(F.hash("product_id"), num_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("visited"),
    )

    # The partner lists are far larger than the input rows, so use every core even for a small input.
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        len(sizing_df.inputFiles()),
    )
    tile_keys = [*group_cols, "low", "high"]
    tiles = (
        replicated.selectExpr(
            "*", "least(own, visited) AS low", "greatest(own, visited) AS high"
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE own = low) AS lows"),
            F.expr("collect_list(member) FILTER (WHERE own != low) AS highs"),
        )
        .filter("size(lows) + size(highs) > 1")
    )
    partner_cols = ("product_id", "giants", *fields)
    list_exprs = {
        f"{side}_list": F.struct(
            *(F.col(side)[name].alias(name) for name in partner_cols)
        )
        for side in ("lows", "highs")
    }
    partners_expr = (
        "IF(low != high AND position < size(lows), highs_list, lows_list) AS partners"
    )
    exploded = tiles.withColumns(list_exprs).selectExpr(
        "*", "posexplode(concat(lows, highs)) AS (position, member)"
    )
    return exploded.selectExpr(*group_cols, "member.*", partners_expr)


def count_shared_groups(
    df: DataFrame, group_col: str, partner_filter: PartnerFilter
) -> DataFrame:
    """Count the groups ``shared`` by each product and its partners, whose columns are named ``other_*``.

    ``df`` is the output of ``with_partners``. All columns except ``group_col`` and ``partners`` describe the product.
    Counts are exact and include hot groups. The result contains every pair that passes ``partner_filter`` and shares
    a non-hot group. It may also contain pairs that fail the filter, so callers must reapply its limits.
    """
    keys = [name for name in df.columns if name not in (group_col, "partners")]
    partner_cols = {
        f"other_{name}": F.col("partners")[name][0]
        for name in df.schema["partners"].dataType.names
    }
    measures = {"shared": F.lit(0).cast("bigint")}
    schema = (
        df.withColumns({**partner_cols, **measures})
        .select(*keys, *partner_cols, *measures)
        .schema.toNullable()
    )

    num_buckets = F.ceil(F.col(partner_filter.size) / LISTS_PER_TASK)
    salted = df.withColumns(
        {"is_split": num_buckets > 1, "part": F.pmod(F.hash(group_col), num_buckets)}
    )
    sorted_df = salted.repartition(*keys, "part").sortWithinPartitions(
        "product_id", *keys
    )
    counts = sorted_df.mapInArrow(
        lambda batches: (
            count_partners(batch, keys, partner_filter) for batch in batches
        ),
        schema,
    )
    totals = counts.groupBy(*keys, *partner_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return totals.withColumn(
        "shared", F.col("shared") + count_shared_hot_groups("giants", "other_giants")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each product pair in both directions, in a single pass over the input."""
    product_cols = [name for name in pairs.columns if f"other_{name}" in pairs.columns]
    partner_cols = [f"other_{name}" for name in product_cols]
    pair_cols = product_cols + partner_cols
    directions = (
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(source_cols, pair_cols, strict=True)
            )
        )
        for source_cols in (product_cols + partner_cols, partner_cols + product_cols)
    )
    return pairs.select(
        F.inline(F.array(*directions)),
        *(name for name in pairs.columns if name not in pair_cols),
    )
