"""Tests for time series and forecasts, using values that can be verified by hand."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_sorted_rows, create_df_from_columns
from tillstone.errors import InsufficientHistoryError
from tillstone.functions.dates import shift_month
from tillstone.operators import demand, forecasting
from tillstone.operators.demand import BY_PRODUCT, Holdout

OCTOBER = date(2025, 10, 1)
QUARTER = [date(2026, month, 1) for month in (1, 2, 3)]


def create_monthly_series(spark, values, start=OCTOBER):
    """Create a monthly series for one product beginning at ``start``. Months whose value is None are omitted."""
    months = [shift_month(start, offset) for offset in range(len(values))]
    series_df = create_df_from_columns(
        spark, product_id=[1] * len(values), month=months, actual=values
    ).dropna()
    return series_df.withColumn("actual", F.col("actual").cast("decimal(28,3)"))


def test_moving_average_uses_previous_three_actuals(spark):
    forecasts_df = forecasting.forecast_moving_average(
        create_monthly_series(spark, [25, 54, 19, 76, 55, 51]), BY_PRODUCT
    )
    assert collect_sorted_rows(
        forecasts_df,
        "month",
        F.round("forecast", 2),
        F.round("absolute_error", 2),
        "values_used",
    ) == [
        (QUARTER[0], 32.67, 43.33, "25, 54, 19"),
        (QUARTER[1], 49.67, 5.33, "54, 19, 76"),
        (QUARTER[2], 50.0, 1.0, "19, 76, 55"),
    ]
    metrics_df = forecasting.compute_forecast_metrics(forecasts_df, BY_PRODUCT)
    assert collect_sorted_rows(
        metrics_df, F.round("mae", 2), F.round("total_forecast", 2)
    ) == [(16.56, 132.33)]


def test_backtest_has_no_lookahead_bias(spark):
    def run_backtest(values):
        return collect_sorted_rows(
            forecasting.backtest(
                create_monthly_series(spark, values), BY_PRODUCT, Holdout()
            ),
            "month",
            "forecast",
        )

    baseline = run_backtest([1, 2, 3, 4, 5, 6])
    with_spike = run_backtest([1, 2, 3, 4, 500, 6])
    assert baseline[:2] == with_spike[:2] and baseline[2] != with_spike[2]


def test_fill_gaps_zero_fills_and_extends_series(spark):
    filled_df = demand.fill_gaps(
        create_monthly_series(spark, [1.5, None, None, -2.0]),
        BY_PRODUCT,
        until=F.lit(QUARTER[1]),
    )
    assert [actual for *_, actual in collect_sorted_rows(filled_df)] == [
        Decimal("1.5"),
        0,
        0,
        -2,
        0,
    ]


def test_short_history_raises_skips_or_uses_partial_window_depending_on_operator(spark):
    short_series_df = create_monthly_series(spark, [2, 4, 9], start=date(2025, 11, 1))
    with pytest.raises(
        InsufficientHistoryError, match="product_id 1 runs from 2025-11 to 2026-01"
    ):
        demand.require_months(short_series_df, BY_PRODUCT, OCTOBER, QUARTER[0])
    assert forecasting.forecast_moving_average(short_series_df, BY_PRODUCT).isEmpty()
    assert collect_sorted_rows(
        forecasting.backtest(short_series_df, BY_PRODUCT, Holdout()), "forecast"
    ) == [(3.0,)]


def test_multi_step_forecast_is_recursive(spark):
    forecasts_df = forecasting.forecast_ahead(
        create_monthly_series(spark, [90, 4, 8]), BY_PRODUCT, horizon=3, window=2
    )
    assert_rows_equal(
        forecasts_df,
        [(1, 1, QUARTER[0], 6.0), (1, 2, QUARTER[1], 7.0), (1, 3, QUARTER[2], 6.5)],
    )


def test_select_window_breaks_ties_by_smallest_window(spark):
    constant_series_df = create_monthly_series(
        spark, [0.1] * 16, start=date(2024, 10, 1)
    )
    assert_rows_equal(
        forecasting.select_window(constant_series_df, BY_PRODUCT, Holdout()),
        [(1, 1, 0.0, 0.0, 0.0)],
    )


def test_closed_form_seasonal_trend_matches_least_squares(spark):
    values = np.random.default_rng(0).integers(0, 50, size=32)
    design_matrix = np.column_stack([np.eye(12)[np.arange(32) % 12], np.arange(32)])
    expected = design_matrix[29:] @ np.linalg.lstsq(design_matrix[:29], values[:29])[0]
    forecasts_df = forecasting.forecast_seasonal_trend(
        create_monthly_series(spark, values, start=date(2023, 8, 1)),
        BY_PRODUCT,
        Holdout(),
    )
    assert_rows_equal(
        forecasts_df,
        zip([1] * 3, QUARTER, expected.tolist(), values[29:].astype(float).tolist()),
    )


def test_holdout_requires_month_start_dates():
    with pytest.raises(ValueError):
        Holdout(date(2026, 1, 1), date(2026, 3, 31))
