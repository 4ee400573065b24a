"""A global linear demand model for all products, benchmarked against the moving-average baseline.

The model combines a product's trailing means, with a separate weight on the yearly mean for each month of the year.
It has no intercept, so it scales to both best sellers and slow movers, and it caps a single outlier month,
so that one bulk order does not inflate a year of forecasts.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.defaults import FORECAST_WINDOW
from tillstone.functions.dates import month_diff
from tillstone.operators.demand import BY_PRODUCT, Holdout, fill_gaps, series_window
from tillstone.operators.forecasting import SEASON_LENGTH
from tillstone.sources.scratch import materialize

# Lookback in months for each trailing-mean feature. The last feature has one weight per month of the year.
_FEATURE_MONTHS = {"quarter": 3, "last_month": 1, "half_year": 6, "year": SEASON_LENGTH}
_NUM_SHARED_FEATURES = len(_FEATURE_MONTHS) - 1

_IRLS_ITERATIONS = 5

# Shrinks the weights toward a plain moving average. It matters only when there is little training data.
_RIDGE_PENALTY = 10.0

# When computing features, cap each month at this multiple of the second-highest month of the past year.
_SPIKE_LIMIT = 1.0


def _build_features(totals: DataFrame, holdout: Holdout) -> DataFrame:
    """Build one row per product and month with a full baseline window. Features use earlier months only."""
    series = fill_gaps(
        totals.filter(F.col("month") <= holdout.end),
        BY_PRODUCT,
        until=F.lit(holdout.end),
    )
    window = series_window(BY_PRODUCT)
    lags = {
        f"lag_{n}": F.lag("actual", n, 0.0).over(window)
        for n in range(1, SEASON_LENGTH + 1)
    }
    lagged = series.withColumn("actual", F.col("actual").cast("double")).withColumns(
        {**lags, "age": F.row_number().over(window) - 1}
    )
    spike_limit = _SPIKE_LIMIT * F.greatest(
        F.sort_array(F.array(*lags), asc=False)[1], F.lit(0.0)
    )

    def build_mean_sql(months: int, template: str) -> str:
        return f"({' + '.join(map(template.format, list(lags)[:months]))}) / least(age, {months})"

    return (
        lagged.filter(F.col("age") >= FORECAST_WINDOW)
        .withColumn("spike_limit", spike_limit)
        .selectExpr(
            "product_id",
            "month",
            "month(month) - 1 AS season",
            "age",
            "actual",
            f"{build_mean_sql(FORECAST_WINDOW, '{}')} AS baseline",
            *(
                f"{build_mean_sql(months, 'least({}, spike_limit)')} AS {name}"
                for name, months in _FEATURE_MONTHS.items()
            ),
        )
    )


def _predict_demand(weights: np.ndarray) -> Column:
    seasonal_weight = F.lit(weights[_NUM_SHARED_FEATURES:].tolist())[F.col("season")]
    return sum(
        F.col(name) * weight
        for name, weight in zip(
            _FEATURE_MONTHS, [*weights[:_NUM_SHARED_FEATURES].tolist(), seasonal_weight]
        )
    )


def _fit_weights(train_df: DataFrame) -> np.ndarray:
    """Minimize absolute error with iteratively reweighted least squares (IRLS), starting from the moving average.

    Ordinary least squares would let one bulk order dominate the weights for every product. Spark aggregates the
    normal equations to one row per month of the year, regardless of the number of products.
    """
    identity = np.eye(_NUM_SHARED_FEATURES + SEASON_LENGTH)
    weights = prior_weights = identity[0]
    for _ in range(_IRLS_ITERATIONS):
        errors = train_df.withColumn(
            "error",
            F.greatest(F.abs(F.col("actual") - _predict_demand(weights)), F.lit(1.0)),
        )
        sums_sql = ", ".join(
            f"sum({a} * {b} / error)"
            for a, b in product(_FEATURE_MONTHS, [*_FEATURE_MONTHS, "actual"])
        )
        lhs = _RIDGE_PENALTY * identity
        rhs = _RIDGE_PENALTY * prior_weights
        for season, sums in sorted(
            errors.groupBy("season").agg(F.expr(f"array({sums_sql})")).collect()
        ):
            equations = np.reshape(sums, (len(_FEATURE_MONTHS), -1))
            indices = [*range(_NUM_SHARED_FEATURES), _NUM_SHARED_FEATURES + season]
            lhs[np.ix_(indices, indices)] += equations[:, :-1]
            rhs[indices] += equations[:, -1]
        weights = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
    return weights


def forecast_with_regression(totals: DataFrame, holdout: Holdout) -> DataFrame:
    """Forecast each holdout month one month ahead, for products with a full baseline window before the holdout."""
    features = materialize(_build_features(totals, holdout))
    forecast = F.greatest(
        _predict_demand(_fit_weights(features.filter(holdout.follows()))), F.lit(0.0)
    )
    age_at_start = F.col("age") - month_diff(F.lit(holdout.start), "month")
    test_df = features.filter(holdout.covers() & (age_at_start >= FORECAST_WINDOW))
    return test_df.select(
        "product_id", "month", "actual", "baseline", forecast.alias("forecast")
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error (MAE) of the model and of the baseline."""
    return forecasts.agg(
        F.count("*").alias("product_months"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("baseline"))).alias("baseline_mae"),
    )
