"""Model training jobs. Those with a holdout publish their predictions and a table of evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import DEFAULT_TOP_K, TEST_END, TEST_START, VALID_STATUSES
from tillstone.functions.parsing import as_money
from tillstone.models import (
    demand,
    elasticity,
    factor_search,
    factors,
    repurchase,
    segments,
)
from tillstone.operators.demand import BY_PRODUCT, Holdout, aggregate_monthly_totals
from tillstone.operators.lines import (
    Statuses,
    get_first_purchases,
    get_purchases,
    get_sale_lines,
)
from tillstone.parallel import run_concurrently
from tillstone.plans.report import log_matching_rows
from tillstone.sources.scratch import materialize
from tillstone.sources.store import Replace, TableStore
from tillstone.sources.tables import read_sales, read_table


def _publish(
    store: TableStore, name: str, predictions: DataFrame, metrics: DataFrame
) -> DataFrame:
    store.commit({name: Replace(predictions), f"{name}_quality": Replace(metrics)})
    log_matching_rows(store, f"{name}_quality")
    return store.read(name)


def learned_demand_forecast(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Train one regression model on all products, and forecast the test period alongside a moving-average baseline."""
    totals = aggregate_monthly_totals(
        get_sale_lines(read_sales(spark, location), statuses), BY_PRODUCT
    )
    forecasts = demand.forecast_with_regression(totals, Holdout(test_start, test_end))
    return _publish(
        TableStore(spark, output),
        "learned_forecasts",
        forecasts,
        demand.evaluate_forecasts(forecasts),
    )


def latent_factor_recommendations(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    count: int = DEFAULT_TOP_K,
    rank: int = factors.DEFAULT_RANK,
    test_start: date = TEST_START,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Fit latent factors on purchases before ``test_start``, and recommend new products to each customer.

    The hit rate on all later purchases is reported alongside that of a popularity baseline.
    """
    purchases = materialize(get_first_purchases(read_sales(spark, location), statuses))
    train = purchases.filter(purchases.month < test_start).drop("month")
    test = purchases.filter(purchases.month >= test_start)
    methods = {
        "factors": lambda: factor_search.recommend_top_products(
            *factors.fit_factors(train, rank), train, count
        ),
        "most_bought": lambda: factors.recommend_popular_products(train, count),
    }
    recommendations = run_concurrently(
        spark, methods, lambda method: materialize(methods[method]())
    )
    hit_rates = factors.compute_hit_rates(recommendations, train, test)
    return _publish(
        TableStore(spark, output),
        "factor_recommendations",
        recommendations["factors"],
        hit_rates,
    )


def customer_segments(
    spark: SparkSession,
    location: str,
    *,
    count: int = segments.NUM_SEGMENTS,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Cluster customers into ``count`` segments by the mix of categories they buy from."""
    sales = read_sales(spark, location)
    profiles = materialize(
        segments.build_category_profiles(get_purchases(sales, statuses), sales.products)
    )
    return segments.segment_customers(profiles, count)


def repurchase_scores(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    training_periods: int = repurchase.TRAINING_PERIODS,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Predict each customer's probability of ordering in the test period from earlier orders.

    Features always cover a customer's full history. Training labels come from the last
    ``training_periods`` periods before the test period, each the same length as the test period.
    """
    orders = read_table(spark, location, "orders")
    scores = repurchase.predict_repurchase(
        orders, Holdout(test_start, test_end), statuses, training_periods
    )
    return _publish(
        TableStore(spark, output),
        "repurchase_scores",
        scores,
        repurchase.evaluate_scores(scores),
    )


def price_elasticity(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Estimate each category's price elasticity: the percentage change in monthly demand per 1% change in price."""
    price = as_money("unit_price").alias("unit_price")
    lines = get_sale_lines(
        read_sales(spark, location), statuses, item=[price], product=["category_id"]
    )
    return elasticity.estimate_price_elasticities(lines)
