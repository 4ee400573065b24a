"""Jobs that compute dashboard metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import (
    FORECAST_PRODUCT,
    RECOMMENDATION_PRODUCT,
    TEST_END,
    TEST_START,
    VALID_STATUSES,
)
from tillstone.operators import cube, sketches
from tillstone.operators.checks import validate_sales
from tillstone.operators.demand import Holdout
from tillstone.operators.lines import Statuses, get_purchases
from tillstone.parallel import run_concurrently
from tillstone.plans.recommendation.saved import is_reusable, read_saved_purchases
from tillstone.plans.reporting import dashboard
from tillstone.sources.scratch import materialize, create_scratch_folder
from tillstone.sources.store import Replace, TableStore
from tillstone.sources.tables import read_sales, read_table


def dashboard_refresh(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    interactions: str | None = None,
    forecast_product: str = FORECAST_PRODUCT,
    recommendation_product: str = RECOMMENDATION_PRODUCT,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Atomically publish all executive dashboard datasets and return the summary metrics.

    Reuses purchases from the store at ``interactions`` if they were saved for these statuses. Fails on duplicate
    order, variant or product ids.
    """
    sales = read_sales(spark, location)
    interactions_store = TableStore(spark, interactions)

    def build_forecast() -> dashboard.Page:
        return dashboard.build_forecast_page(
            sales, forecast_product, Holdout(test_start, test_end), statuses
        )

    def build_recommendation() -> dashboard.Page:
        purchases = (
            read_saved_purchases(interactions_store)
            if is_reusable(interactions_store, statuses)
            else materialize(get_purchases(sales, statuses))
        )
        return dashboard.build_recommendation_page(
            purchases, sales.products, recommendation_product
        )

    def build_quality() -> dashboard.Page:
        return dashboard.build_quality_page(validate_sales(sales))

    pages = run_concurrently(
        spark,
        [build_quality, build_forecast, build_recommendation],
        lambda build: build(),
    )
    datasets = {name: df for page in pages.values() for name, df in page.items()}
    datasets["executive_summary"] = dashboard.executive_summary(datasets)
    store = TableStore(spark, output)
    store.commit({name: Replace(df) for name, df in datasets.items()})
    return store.read("executive_summary")


def sales_cube(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Aggregate units, revenue, orders and buyers into a cube over month, channel and category."""
    return cube.sales_cube(read_sales(spark, location), statuses)


def approx_category_buyers(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Estimate each category's distinct buyers per month, per year and overall.

    The published ``buyer_sketches`` support the same estimate for any month range; see ``category_buyers_between``.
    """
    store = TableStore(spark, output)
    store.commit(
        {
            "buyer_sketches": Replace(
                sketches.build_monthly_buyer_sketches(
                    read_sales(spark, location), statuses
                )
            )
        }
    )
    return sketches.estimate_buyers_per_period(store.read("buyer_sketches"))


def category_buyers_between(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    first_month: date = TEST_START,
    last_month: date = TEST_END,
) -> DataFrame:
    """Estimate each category's distinct buyers over a range of months, from the sketches stored in ``output``.

    The sales tables are read only if ``approx_category_buyers`` has not stored its sketches there yet.
    """
    output = output or create_scratch_folder(spark, "sketches").path
    if "buyer_sketches" not in TableStore(spark, output):
        approx_category_buyers(spark, location, output=output)
    return sketches.estimate_buyers_between(
        TableStore(spark, output).read("buyer_sketches"), first_month, last_month
    )


def approx_ticket_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of order totals per channel and year to show their distribution."""
    return sketches.estimate_ticket_percentiles(read_table(spark, location, "orders"))


def approx_best_sellers(
    spark: SparkSession, location: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the variants that appear on at least ``min_share`` of all order lines, with estimated counts."""
    return sketches.estimate_best_sellers(
        read_table(spark, location, "order_items"), min_share
    )
