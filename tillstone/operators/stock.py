"""Compare stock on hand with forecast demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import FORECAST_WINDOW, VALID_STATUSES
from tillstone.functions.amounts import zero_if_null
from tillstone.functions.parsing import as_number, as_time
from tillstone.operators.demand import BY_PRODUCT, aggregate_monthly_totals
from tillstone.operators.lines import Statuses, get_sale_lines
from tillstone.operators.ranking import first_per_group
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import SalesTables


def compute_stock_on_hand(stock_levels: DataFrame, variants: DataFrame) -> DataFrame:
    """Sum the latest valid stock count of each variant and location by product. Ties use the smaller count."""
    valid_counts = stock_levels.select(
        "product_variant_id",
        "location_id",
        as_time("updated_at").alias("counted_at"),
        as_number("quantity_on_hand").alias("units"),
    ).dropna()
    latest_counts = first_per_group(
        valid_counts,
        ["product_variant_id", "location_id"],
        [F.desc("counted_at"), "units"],
    )
    with_product = latest_counts.join(
        variants.selectExpr("id AS product_variant_id", "product_id"),
        "product_variant_id",
    )
    return with_product.groupBy("product_id").agg(F.sum("units").alias("on_hand"))


def stock_cover(
    sales: SalesTables,
    stock_levels: DataFrame,
    window_months: int = FORECAST_WINDOW,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compute next month's moving-average forecast, stock on hand, months of cover and shortfall per product."""
    monthly_totals = materialize(
        aggregate_monthly_totals(get_sale_lines(sales, statuses), BY_PRODUCT)
    )
    recent_totals = monthly_totals.filter(
        F.col("month")
        > monthly_totals.select(F.add_months(F.max("month"), -window_months)).scalar()
    )
    demand = recent_totals.groupBy("product_id").agg(F.sum("actual").alias("sold"))
    products = sales.products.selectExpr("id AS product_id")
    product_metrics = products.join(demand, "product_id", "left").join(
        compute_stock_on_hand(stock_levels, sales.variants), "product_id", "left"
    )
    sold = zero_if_null("sold")
    on_hand = zero_if_null("on_hand")
    forecast = sold.cast("double") / window_months
    return product_metrics.select(
        "product_id",
        forecast.alias("forecast"),
        on_hand.alias("on_hand"),
        F.when(sold > 0, on_hand.cast("double") / forecast).alias("months_of_cover"),
        F.greatest(
            (sold - on_hand * window_months).cast("double") / window_months, F.lit(0.0)
        ).alias("shortfall"),
    )
