"""Forecast gap-free monthly time series in a single query plan.

Backtests are one step ahead: each month is predicted only from earlier actuals, which prevents data leakage.
Methods are compared on exact decimal errors, so floating-point rounding cannot affect ties.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstone.defaults import FORECAST_WINDOW
from tillstone.functions.dates import format_month, month_diff
from tillstone.operators.demand import Holdout, Keys, fill_gaps, series_window

SEASON_LENGTH = 12
CANDIDATE_WINDOWS = (1, 2, 3, 6, 12)
SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))

# Relative tolerance within which two sums of squared errors are considered equal.
_TIE_TOLERANCE = 1e-9


def _trailing_window(keys: Keys, window: int) -> WindowSpec:
    if window < 1:
        raise ValueError("A moving average needs a window of at least one month")
    return series_window(keys).rowsBetween(-window, -1)


def forecast_moving_average(
    series: DataFrame,
    keys: Keys,
    window: int = FORECAST_WINDOW,
    min_periods: int | None = None,
) -> DataFrame:
    """Forecast each month as the mean of the previous ``window`` months, and include the errors and inputs.

    Months with fewer than ``min_periods`` preceding months are dropped. By default, a full window is required.
    """
    window_spec = _trailing_window(keys, window)
    windowed = series.withColumns(
        {
            "_sum": F.sum("actual").over(window_spec),
            "_months": F.collect_list(format_month("month")).over(window_spec),
            "_values": F.collect_list(
                F.col("actual").cast("bigint").cast("string")
            ).over(window_spec),
            "_count": F.count("*").over(window_spec),
        }
    )
    error = (F.col("actual") * F.col("_count").cast("smallint") - F.col("_sum")).cast(
        "double"
    ) / F.col("_count")
    return windowed.filter(
        F.col("_count") >= max(window if min_periods is None else min_periods, 1)
    ).select(
        *keys,
        "month",
        (F.col("_sum").cast("double") / F.col("_count")).alias("forecast"),
        F.col("actual").cast("double"),
        error.alias("error"),
        F.abs(error).alias("absolute_error"),
        F.array_join("_months", ", ").alias("months_used"),
        F.array_join("_values", ", ").alias("values_used"),
    )


def backtest(
    series: DataFrame, keys: Keys, holdout: Holdout, window: int = FORECAST_WINDOW
) -> DataFrame:
    """Return moving-average forecasts for the test months, allowing partial windows."""
    return forecast_moving_average(series, keys, window, min_periods=1).filter(
        holdout.covers()
    )


def compute_forecast_metrics(forecasts: DataFrame, keys: Keys) -> DataFrame:
    """Compute the number of months scored, mean absolute error (MAE), and forecast and actual totals per series."""
    return forecasts.groupBy(*keys).agg(
        F.count("*").cast("int").alias("months_scored"),
        F.avg("absolute_error").alias("mae"),
        F.sum("forecast").alias("total_forecast"),
        F.sum("actual").alias("total_actual"),
    )


def unpivot_forecasts(forecasts: DataFrame, keys: Keys) -> DataFrame:
    """Unpivot forecasts and actuals into long format (two rows per month) for charting."""
    return forecasts.unpivot(
        [*keys, "month"], ["forecast", "actual"], "series", "units"
    )


def _scaled_error(keys: Keys, window: int, scale: int) -> Column:
    """Return the moving average's absolute error times ``scale``, which is exact if ``window`` divides ``scale``."""
    window_sum = F.sum("actual").over(_trailing_window(keys, window))
    return F.abs(F.col("actual") * scale - window_sum * (scale // window))


def select_window(
    series: DataFrame,
    keys: Keys,
    holdout: Holdout,
    windows: Sequence[int] = CANDIDATE_WINDOWS,
    baseline: int = FORECAST_WINDOW,
) -> DataFrame:
    """Select the best window per series on the training months, and evaluate it and the baseline on the test months.

    All windows are scored on the months that the longest window can predict. Ties go to the smaller window.
    """
    all_windows = sorted({*windows, baseline})
    scale = math.lcm(*all_windows)
    errors = series.select(
        *keys,
        "month",
        F.row_number().over(series_window(keys)).alias("position"),
        *(
            _scaled_error(keys, window, scale).alias(f"error_{window}")
            for window in all_windows
        ),
    ).filter(F.col("position") > all_windows[-1])

    def sum_errors(window: int, month_filter: Column) -> Column:
        return F.sum(F.when(month_filter, F.col(f"error_{window}")))

    def compute_mae(window: int, month_filter: Column) -> Column:
        return F.try_divide(
            sum_errors(window, month_filter).cast("double"),
            F.count_if(month_filter) * scale,
        )

    is_training = holdout.follows()
    is_test = holdout.covers()
    candidates = (
        F.struct(
            sum_errors(window, is_training).alias("error"),
            F.lit(window).alias("best_window"),
            compute_mae(window, is_training).alias("train_mae"),
            compute_mae(window, is_test).alias("test_mae"),
        )
        for window in windows
    )
    best_windows = errors.groupBy(*keys).agg(
        F.array_min(F.array(*candidates)).alias("best"),
        compute_mae(baseline, is_test).alias("baseline_test_mae"),
    )
    return (
        best_windows.select(*keys, "best.*", "baseline_test_mae")
        .filter("error IS NOT NULL")
        .drop("error")
    )


def compare_with_seasonal(
    series: DataFrame, keys: Keys, window: int = FORECAST_WINDOW
) -> DataFrame:
    """Compare the MAE of the moving-average and seasonal naive forecasts per series and year."""
    errors = series.select(
        *keys,
        F.year("month").alias("sale_year"),
        F.row_number().over(series_window(keys)).alias("position"),
        _scaled_error(keys, window, window).alias("average"),
        (
            F.abs(
                F.col("actual")
                - F.lag("actual", SEASON_LENGTH).over(series_window(keys))
            )
            * window
        ).alias("seasonal"),
    ).filter(F.col("position") > max(SEASON_LENGTH, window))
    divisor = F.count("*") * window
    return errors.groupBy(*keys, "sale_year").agg(
        F.count("*").cast("int").alias("months_scored"),
        (F.sum("average").cast("double") / divisor).alias("moving_average_mae"),
        (F.sum("seasonal").cast("double") / divisor).alias("seasonal_mae"),
        F.when(F.sum("seasonal") < F.sum("average"), "seasonal")
        .otherwise("moving_average")
        .alias("better_method"),
    )


def _collect_history(value: Column) -> Column:
    """Aggregate the non-null values of a series into an array in chronological order."""
    return F.sort_array(
        F.collect_list(
            F.when(value.isNotNull(), F.struct("month", value.alias("value")))
        )
    )["value"]


def forecast_ahead(
    series: DataFrame, keys: Keys, horizon: int, window: int = FORECAST_WINDOW
) -> DataFrame:
    """Forecast ``horizon`` months ahead recursively, feeding earlier forecasts back into the moving average."""

    def take_last(values: Column, count: int) -> Column:
        return F.slice(values, -F.least(F.size(values), F.lit(count)), count)

    def append_forecast(values: Column, _: Column) -> Column:
        recent = take_last(values, window)
        return F.array_append(
            values,
            F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x) / F.size(recent),
        )

    histories = series.groupBy(*keys).agg(
        F.max("month").alias("last_month"),
        _collect_history(F.col("actual").cast("double")).alias("values"),
    )
    extended = F.aggregate(
        F.array_repeat(F.lit(0), horizon),
        take_last(F.col("values"), window),
        append_forecast,
    )
    steps = histories.select(
        "*",
        F.posexplode(F.slice(extended, -horizon, horizon)).alias("step", "forecast"),
    )
    offset = F.col("step") + 1
    return steps.select(
        *keys,
        offset.alias("horizon"),
        F.add_months("last_month", offset).alias("month"),
        "forecast",
    )


def _smooth(values: Column, alpha: Column) -> Column:
    """Apply exponential smoothing to an array and return the final ``level`` and cumulative ``squared_error``."""

    def update_state(state: Column, actual: Column) -> Column:
        residual = actual - state["level"]
        return F.struct(
            (alpha * actual + (1 - alpha) * state["level"]).alias("level"),
            (state["squared_error"] + residual * residual).alias("squared_error"),
        )

    initial_state = F.struct(
        F.get(values, 0).alias("level"), F.lit(0.0).alias("squared_error")
    )
    return F.aggregate(F.slice(values, 2, F.size(values)), initial_state, update_state)


def forecast_exponential_smoothing(
    series: DataFrame,
    keys: Keys,
    holdout: Holdout,
    alphas: Sequence[float] = SMOOTHING_FACTORS,
    min_training_months: int = 3,
) -> DataFrame:
    """Forecast the test months by simple exponential smoothing, using the ``alpha`` with the lowest training error.

    Test actuals update the level but do not affect the choice of ``alpha``. Ties go to the smallest ``alpha``.
    """
    actual = F.col("actual").cast("double")
    histories = series.groupBy(*keys).agg(
        _collect_history(F.when(holdout.follows(), actual)).alias("training"),
        _collect_history(F.when(holdout.covers(), actual)).alias("test"),
    )
    candidates = F.lit(sorted(alphas))
    errors = F.transform(
        candidates, lambda alpha: _smooth(F.col("training"), alpha)["squared_error"]
    )
    tie_threshold = F.array_min("errors") + _TIE_TOLERANCE * (1 + F.array_min("errors"))
    fitted = (
        histories.filter(
            (F.size("training") >= min_training_months) & (F.size("test") > 0)
        )
        .withColumn("errors", errors)
        .withColumn(
            "alpha",
            F.filter(
                candidates, lambda _, index: F.col("errors")[index] <= tie_threshold
            )[0],
        )
    )
    prior_actuals = F.concat("training", F.slice("test", 1, F.col("step")))
    return fitted.select("*", F.posexplode("test").alias("step", "actual")).select(
        *keys,
        F.add_months(F.lit(holdout.start), "step").alias("month"),
        "alpha",
        _smooth(prior_actuals, F.col("alpha"))["level"].alias("forecast"),
        "actual",
    )


def forecast_seasonal_trend(
    totals: DataFrame,
    keys: Keys,
    holdout: Holdout,
    min_training_months: int = 2 * SEASON_LENGTH,
) -> DataFrame:
    """Forecast the test months by least squares, with one intercept per calendar month and a shared slope.

    The fit has a closed form: the slope is estimated from values centred within each calendar month, and each
    intercept is that month's mean adjusted for the trend. Series are gap-filled to the end of the test period,
    even if their sales stop earlier.
    """
    series = fill_gaps(
        totals.filter(F.col("month") <= holdout.end), keys, until=F.lit(holdout.end)
    )
    key_window = Window.partitionBy(*keys)
    month_window = Window.partitionBy(*keys, F.month("month"))
    time_index = month_diff(F.lit(holdout.start), "month")
    actual = F.col("actual").cast("double")
    is_training = holdout.follows()
    centred = series.withColumns(
        {
            "elapsed": time_index
            - F.avg(F.when(is_training, time_index)).over(month_window),
            "level": F.avg(F.when(is_training, actual)).over(month_window),
        }
    )
    elapsed, level = F.col("elapsed"), F.col("level")
    slope = F.try_divide(
        F.sum(F.when(is_training, elapsed * (actual - level))).over(key_window),
        F.sum(F.when(is_training, elapsed * elapsed)).over(key_window),
    )
    fitted = centred.withColumns(
        {"slope": slope, "training_months": F.count_if(is_training).over(key_window)}
    )
    test_rows = fitted.filter(
        holdout.covers() & (F.col("training_months") >= min_training_months)
    )
    return test_rows.select(
        *keys, "month", (level + F.col("slope") * elapsed).alias("forecast"), actual
    )
