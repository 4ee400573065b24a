"""Jobs that measure and forecast demand, defined as the monthly units sold in valid orders.

``test_start`` and ``test_end`` are the first days of the first and last test months.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.defaults import (
    FORECAST_PRODUCT,
    FORECAST_WINDOW,
    TEST_END,
    TEST_START,
    VALID_STATUSES,
)
from tillstone.functions.dates import shift_month
from tillstone.operators import demand, forecasting, products, stock
from tillstone.operators.checks import validate_sales
from tillstone.operators.demand import BY_CATEGORY, BY_PRODUCT, Holdout
from tillstone.operators.lines import Statuses, get_sale_lines
from tillstone.sources.layouts import DEMAND_COLUMNS
from tillstone.sources.tables import (
    read_sales,
    read_sales_with_table,
    read_table,
    read_tables,
)


def product_name_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Map each product name to its ids and variants to identify ambiguous names."""
    return products.build_name_lookup(
        *read_tables(spark, location, "products", "product_variants")
    )


def products_by_name(
    spark: SparkSession, location: str, *, product_name: str = FORECAST_PRODUCT
) -> DataFrame:
    """Find all products with the given name, ignoring case and surrounding whitespace."""
    matches = products.filter_by_name(
        read_table(spark, location, "products"), product_name
    )
    return matches.selectExpr("id AS product_id", "name", "is_active")


def variants_by_name(
    spark: SparkSession, location: str, *, product_name: str = FORECAST_PRODUCT
) -> DataFrame:
    """List the active and inactive variants whose sales are aggregated under a product name."""
    catalogue, variants = read_tables(spark, location, "products", "product_variants")
    matches = products.get_product_variants(
        variants, products.filter_by_name(catalogue, product_name)
    )
    return matches.selectExpr(
        "id AS product_variant_id", "product_id", "sku", "is_active"
    )


def demand_lines(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """List the order lines that count as demand, with their date, month and product."""
    sales = validate_sales(read_sales(spark, location), DEMAND_COLUMNS)
    lines = get_sale_lines(
        sales, statuses, order=["status"], product=[F.col("name").alias("product_name")]
    )
    return lines.select(
        "order_date",
        "month",
        "product_id",
        "product_name",
        "product_variant_id",
        "order_id",
        "status",
        "quantity",
    )


def demand_summary(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Aggregate order line counts and units sold by product name, combining products that share a name."""
    sales = read_sales(spark, location)
    return demand.aggregate_demand_by_name(
        get_sale_lines(sales, statuses), sales.products
    )


def category_tree_demand(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Roll up units sold through a category hierarchy of any depth."""
    sales, categories = read_sales_with_table(spark, location, "categories")
    return demand.roll_up_category_demand(
        get_sale_lines(sales, statuses, product=BY_CATEGORY), categories
    )


def monthly_demand(
    spark: SparkSession, location: str, *, statuses: Statuses = VALID_STATUSES
) -> DataFrame:
    """Build each product's monthly time series from its first sale to its last, zero-filling missing months."""
    return demand.build_product_series(read_sales(spark, location), statuses)


def recent_demand(
    spark: SparkSession,
    location: str,
    *,
    months: int = 12,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Return the most recent months of demand, relative to the end of each product's series."""
    return demand.get_last_months(
        monthly_demand(spark, location, statuses=statuses), BY_PRODUCT, months
    )


def train_test_split(
    spark: SparkSession,
    location: str,
    *,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Split each product's series chronologically into train and test sets, and flag series missing a test month."""
    series = monthly_demand(spark, location, statuses=statuses)
    return demand.split_by_time(series, BY_PRODUCT, Holdout(test_start, test_end))


def moving_average_forecast(
    spark: SparkSession,
    location: str,
    *,
    window: int = FORECAST_WINDOW,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compute walk-forward moving-average forecasts and their errors over each product's full history."""
    return forecasting.forecast_moving_average(
        monthly_demand(spark, location, statuses=statuses), BY_PRODUCT, window
    )


def product_demand_forecast(
    spark: SparkSession,
    location: str,
    *,
    product_name: str = FORECAST_PRODUCT,
    window: int = FORECAST_WINDOW,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Backtest the moving average on the combined demand of all products with the given name.

    Fails if the name is unknown, a test month is missing, or less than a full window precedes the test period.
    """
    sales = validate_sales(read_sales(spark, location), DEMAND_COLUMNS)
    holdout = Holdout(test_start, test_end)
    series = demand.build_pooled_series(
        products.filter_sales_by_product_name(sales, product_name), statuses
    )
    demand.require_months(series, [], shift_month(holdout.start, -window), holdout.end)
    forecasts = forecasting.forecast_moving_average(series, [], window).filter(
        holdout.covers()
    )
    return forecasts.withColumn(
        "mae", F.avg("absolute_error").over(Window.partitionBy())
    )


def demand_backtest(
    spark: SparkSession,
    location: str,
    *,
    window: int = FORECAST_WINDOW,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Evaluate the moving average on the test period for every product, regardless of history length."""
    series = demand.build_product_series(
        validate_sales(read_sales(spark, location), DEMAND_COLUMNS), statuses
    )
    forecasts = forecasting.backtest(
        series, BY_PRODUCT, Holdout(test_start, test_end), window
    )
    return forecasting.compute_forecast_metrics(forecasts, BY_PRODUCT)


def forecast_vs_actual(
    spark: SparkSession,
    location: str,
    *,
    window: int = FORECAST_WINDOW,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Return each product's forecast and actual demand for the test period, in long format for plotting."""
    series = monthly_demand(spark, location, statuses=statuses)
    forecasts = forecasting.backtest(
        series, BY_PRODUCT, Holdout(test_start, test_end), window
    )
    return forecasting.unpivot_forecasts(forecasts, BY_PRODUCT)


def forecast_window_selection(
    spark: SparkSession,
    location: str,
    *,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Select each product's moving-average window on the training period, and evaluate the selected window."""
    series = monthly_demand(spark, location, statuses=statuses)
    return forecasting.select_window(series, BY_PRODUCT, Holdout(test_start, test_end))


def seasonal_baseline_comparison(
    spark: SparkSession,
    location: str,
    *,
    window: int = FORECAST_WINDOW,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compare the seasonal naive baseline (same month last year) with the moving average, per category and year."""
    lines = get_sale_lines(read_sales(spark, location), statuses, product=BY_CATEGORY)
    return forecasting.compare_with_seasonal(
        demand.build_monthly_series(lines, BY_CATEGORY), BY_CATEGORY, window
    )


def smoothed_demand_forecast(
    spark: SparkSession,
    location: str,
    *,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Fit exponential smoothing on each product's training period, and forecast the test period."""
    series = monthly_demand(spark, location, statuses=statuses)
    return forecasting.forecast_exponential_smoothing(
        series, BY_PRODUCT, Holdout(test_start, test_end)
    )


def trend_season_forecast(
    spark: SparkSession,
    location: str,
    *,
    test_start: date = TEST_START,
    test_end: date = TEST_END,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Forecast each category's demand for the test period from its trend and annual seasonality."""
    lines = get_sale_lines(read_sales(spark, location), statuses, product=BY_CATEGORY)
    totals = demand.aggregate_monthly_totals(lines, BY_CATEGORY)
    return forecasting.forecast_seasonal_trend(
        totals, BY_CATEGORY, Holdout(test_start, test_end)
    )


def next_quarter_forecast(
    spark: SparkSession,
    location: str,
    *,
    horizon: int = 3,
    window: int = FORECAST_WINDOW,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Forecast each product's demand for ``horizon`` months beyond the end of the data."""
    series = demand.build_series_to_date(
        get_sale_lines(read_sales(spark, location), statuses), BY_PRODUCT
    )
    return forecasting.forecast_ahead(series, BY_PRODUCT, horizon, window)


def stock_cover(
    spark: SparkSession,
    location: str,
    *,
    window: int = FORECAST_WINDOW,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Compare each product's stock with next month's forecast to identify likely stockouts."""
    return stock.stock_cover(
        *read_sales_with_table(spark, location, "stock_levels"), window, statuses
    )


def demand_level_shifts(
    spark: SparkSession,
    location: str,
    *,
    min_months: int = 3,
    statuses: Statuses = VALID_STATUSES,
) -> DataFrame:
    """Detect the month of each product's largest level shift in demand. Moving averages lag behind such shifts."""
    series = demand.build_series_to_date(
        get_sale_lines(read_sales(spark, location), statuses), BY_PRODUCT
    )
    return demand.detect_level_shifts(series, BY_PRODUCT, min_months)
