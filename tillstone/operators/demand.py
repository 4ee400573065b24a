"""Monthly demand time series, keyed by columns such as ``product_id``.

Order lines are first aggregated by key and month. A series has at most 3,600 months, so window partitions
stay small regardless of how many lines a best seller has.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstone.defaults import TEST_END, TEST_START, VALID_STATUSES
from tillstone.errors import InsufficientHistoryError
from tillstone.functions.amounts import zero_if_null, sum_or_zero
from tillstone.functions.dates import month_diff
from tillstone.functions.text import name_key
from tillstone.operators.graphs import find_ancestors
from tillstone.operators.lines import Statuses, get_sale_lines
from tillstone.operators.ranking import first_per_group
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import SalesTables

Keys = Sequence[str]

BY_PRODUCT = ("product_id",)
BY_CATEGORY = ("category_id",)


@dataclass(frozen=True)
class Holdout:
    """The test period from ``start`` to ``end``, inclusive. Earlier months are used for training."""

    start: date = TEST_START
    end: date = TEST_END

    def __post_init__(self):
        if self.start.day != 1 or self.end.day != 1 or self.start > self.end:
            raise ValueError(
                "Test months are given by their first day, the earlier month first"
            )

    @property
    def months(self) -> int:
        """The number of test months."""
        return (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )

    def covers(self, month_col: str = "month") -> Column:
        """Return whether the month is in the test period."""
        return F.col(month_col).between(self.start, self.end)

    def follows(self, month_col: str = "month") -> Column:
        """Return whether the month is in the training period."""
        return F.col(month_col) < self.start


def series_window(keys: Keys) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month")


def aggregate_monthly_totals(lines: DataFrame, keys: Keys) -> DataFrame:
    """Sum quantity as ``actual`` for each non-null key and ``month`` that has order lines."""
    return lines.groupBy(*keys, "month").agg(F.sum("quantity").alias("actual")).dropna()


def fill_gaps(totals: DataFrame, keys: Keys, until: Column | None = None) -> DataFrame:
    """Fill the missing months in each series with an ``actual`` of 0, extending it to ``until`` if that is later."""
    last_month = F.col("month") if until is None else F.greatest("month", until)
    spans = totals.withColumn("_last", last_month).withColumn(
        "_next", F.lead("month").over(series_window(keys))
    )
    gap_months = F.coalesce(
        month_diff("month", "_next") - 1, month_diff("month", "_last")
    )
    return spans.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), gap_months))
    ).select(
        *keys,
        F.add_months("month", "_offset").alias("month"),
        F.when(F.col("_offset") == 0, F.col("actual")).otherwise(0).alias("actual"),
    )


def build_monthly_series(lines: DataFrame, keys: Keys) -> DataFrame:
    """Build a gap-filled monthly series for each key, from its first sale to its last."""
    return fill_gaps(aggregate_monthly_totals(lines, keys), keys)


def build_product_series(
    sales: SalesTables, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Build a gap-filled monthly series for each product with sales."""
    return build_monthly_series(get_sale_lines(sales, statuses), BY_PRODUCT)


def build_pooled_series(
    sales: SalesTables, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Aggregate all the given sales into a single series with no key columns, and materialize it eagerly."""
    return materialize(build_monthly_series(get_sale_lines(sales, statuses), []))


def build_series_to_date(lines: DataFrame, keys: Keys) -> DataFrame:
    """Build gap-filled series that all extend to the latest month with any sale."""
    totals = materialize(aggregate_monthly_totals(lines, keys))
    return fill_gaps(totals, keys, until=totals.select(F.max("month")).scalar())


def require_months(series: DataFrame, keys: Keys, start: date, end: date) -> None:
    """Raise unless every gap-filled series covers all months from ``start`` to ``end``."""
    spans = series.groupBy(*keys).agg(
        F.min("month").alias("starts"), F.max("month").alias("ends")
    )
    incomplete = spans.filter(
        F.isnull("starts") | (F.col("starts") > start) | (F.col("ends") < end)
    ).first()
    if incomplete:
        key_label = "".join(f" of {key} {incomplete[key]}" for key in keys)
        span = (
            f"runs from {incomplete.starts:%Y-%m} to {incomplete.ends:%Y-%m}"
            if incomplete.starts
            else "is empty"
        )
        raise InsufficientHistoryError(
            f"The series{key_label} {span}, but must cover {start:%Y-%m} to {end:%Y-%m}"
        )


def split_by_time(series: DataFrame, keys: Keys, holdout: Holdout) -> DataFrame:
    """Label months ``train`` or ``test``, drop later months, and flag series that cover the full test period."""
    full_window = Window.partitionBy(*keys)
    covers_test = (F.min("month").over(full_window) <= holdout.start) & (
        F.max("month").over(full_window) >= holdout.end
    )
    split = F.when(holdout.follows(), "train").when(holdout.covers(), "test")
    return series.withColumns({"split": split, "covers_test": covers_test}).filter(
        "split IS NOT NULL"
    )


def get_last_months(series: DataFrame, keys: Keys, num_months: int) -> DataFrame:
    """Return the last ``num_months`` months of each series, with ``months_back`` counted from its final month."""
    months_back = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("month"))) - 1
    )
    return series.withColumn("months_back", months_back).filter(
        F.col("months_back") < num_months
    )


def aggregate_demand_by_name(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate products sold, lines and units by ``name_key``. Names are normalized once per product, not per line."""
    product_totals = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    totals_with_names = product_totals.join(
        products.selectExpr("id AS product_id", "name"), "product_id"
    )
    return (
        totals_with_names.groupBy(name_key("name").alias("name_key"))
        .agg(
            F.count("*").alias("products_sold"),
            F.sum("lines").alias("line_count"),
            F.sum("units").cast("decimal(28,3)").alias("total_quantity"),
        )
        .dropna()
    )


def roll_up_category_demand(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum units sold per category, both directly and including all descendant categories."""
    direct_totals = lines.groupBy(F.col("category_id").alias("node")).agg(
        F.sum("quantity").alias("units")
    )
    ancestors = find_ancestors(
        categories.selectExpr("id AS node", "parent_category_id AS parent")
    )
    direct_units = F.max(F.when(F.col("node") == F.col("ancestor"), F.col("units")))
    subtrees = (
        ancestors.join(direct_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_size"),
            zero_if_null(direct_units).alias("own_quantity"),
            sum_or_zero("units").cast("decimal(28,3)").alias("subtree_quantity"),
        )
    )
    return categories.selectExpr("id AS category_id", "name AS category_name").join(
        subtrees, "category_id"
    )


def detect_level_shifts(
    series: DataFrame, keys: Keys, min_months: int = 3
) -> DataFrame:
    """Find the single change point in the mean that minimizes squared error for each non-constant, gap-filled series.

    Both segments span at least ``min_months``. Splitting n months after the first k reduces the error by
    contrast^2 / (n k (n - k)), where contrast is n times the prefix sum minus k times the total. The contrast is
    exact, so equal errors compare as equal and ties resolve to the earliest month.
    """
    preceding_window = series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    full_window = Window.partitionBy(*keys)
    actual = F.col("actual")
    scaled_actual = (actual * 1000).cast("decimal(22,0)")
    splits = series.select(
        *keys,
        "month",
        F.count("*").over(preceding_window).cast("smallint").alias("k"),
        F.count("*").over(full_window).cast("smallint").alias("n"),
        F.sum(scaled_actual).over(preceding_window).alias("before"),
        F.sum(scaled_actual).over(full_window).alias("total"),
        F.var_pop(scaled_actual).over(full_window).alias("variance"),
        (F.min(actual).over(full_window) < F.max(actual).over(full_window)).alias(
            "varies"
        ),
    ).filter(f"varies AND k >= {min_months} AND n - k >= {min_months}")
    k, n, prefix_sum, total = map(F.col, ["k", "n", "before", "total"])
    contrast = n * prefix_sum - k * total
    divisor = k.cast("int") * (n - k)
    contrast_sq = F.try_multiply(contrast, contrast)
    exact_gain = ((contrast_sq - contrast_sq % divisor) / divisor).cast("double") + (
        contrast_sq % divisor
    ).cast("double") / divisor
    gain = F.when(F.abs(contrast) < 10**15, exact_gain).otherwise(
        contrast.cast("double") ** 2 / divisor
    )
    return first_per_group(
        splits.withColumn("gain", gain), keys, [F.desc("gain"), "month"]
    ).select(
        *keys,
        F.col("month").alias("shift_month"),
        (prefix_sum.cast("double") / k / 1000).alias("mean_before"),
        ((total - prefix_sum).cast("double") / (n - k) / 1000).alias("mean_after"),
        F.try_divide(F.col("gain") / n / n, "variance").alias("explained_share"),
    )
