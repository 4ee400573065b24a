"""Build the datasets for each page of the executive dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import DEFAULT_TOP_K
from tillstone.errors import ProductLookupError
from tillstone.functions.dates import shift_month
from tillstone.operators import (
    demand,
    forecasting,
    matrix,
    products,
    profiling,
    recommendations,
    similarity,
)
from tillstone.operators.demand import Holdout
from tillstone.operators.lines import Statuses
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import SalesTables

Page = dict[str, DataFrame]


def build_forecast_page(
    sales: SalesTables, product_name: str, holdout: Holdout, statuses: Statuses
) -> Page:
    """Build the history and backtest for a product name. Requires all holdout months and the preceding month."""
    series = demand.build_pooled_series(
        products.filter_sales_by_product_name(sales, product_name), statuses
    )
    demand.require_months(series, [], shift_month(holdout.start, -1), holdout.end)
    forecasts = forecasting.backtest(series, [], holdout)
    return {
        "monthly_history": series,
        "forecast_errors": forecasts,
        "forecast_vs_actual": forecasting.unpivot_forecasts(forecasts, []),
    }


def build_recommendation_page(
    purchases: DataFrame, catalogue: DataFrame, product_name: str
) -> Page:
    """Build the similar-product ranking, and a preview and statistics of the purchase matrix.

    If several purchased products share the name, the one with the lowest id is used.
    """
    target = products.resolve_product(
        catalogue, product_name, among=purchases, on_ambiguous="first"
    )
    similar_products = similarity.find_similar_products(
        purchases, target, DEFAULT_TOP_K
    )
    ranking = materialize(
        recommendations.with_product_names(
            similar_products, catalogue, "product_id", "product_name"
        )
    )
    if ranking.isEmpty():
        raise ProductLookupError(
            f"No product other than {product_name!r} has been bought"
        )
    cells = purchases.withColumn("purchased", F.lit(1).cast("tinyint"))
    return {
        "similar_products": ranking,
        "matrix_preview": matrix.get_top_left_block(
            cells, "customer_id", "product_id", "purchased"
        ),
        "matrix_size": matrix.compute_matrix_stats(purchases),
    }


def build_quality_page(sales: SalesTables) -> Page:
    """Build the row counts per input table and the order counts per status."""
    return {
        "input_row_counts": profiling.count_rows(sales.by_name()),
        "status_counts": profiling.status_counts(sales.orders),
    }


def executive_summary(datasets: Page) -> DataFrame:
    """Build a single row of key metrics from the forecast and recommendation pages."""
    top_product = (
        datasets["similar_products"]
        .filter("rank = 1")
        .select(F.struct("product_id", "product_name", "similarity"))
    )
    metrics = forecasting.compute_forecast_metrics(
        datasets["forecast_errors"], []
    ).withColumns(
        {
            "best": top_product.scalar(),
            "products_scored": datasets["matrix_size"].select("product_count").scalar(),
        }
    )
    # Remove floating-point error first, so that a total ending in exactly .5 rounds half to even.
    rounded_units = F.bround(F.round("total_forecast", 9)).cast("bigint")
    return metrics.select(
        "total_forecast",
        rounded_units.alias("forecast_units"),
        "mae",
        F.col("best.product_id").alias("top_product_id"),
        F.col("best.product_name").alias("top_product_name"),
        F.col("best.similarity").alias("top_similarity"),
        "products_scored",
    )
