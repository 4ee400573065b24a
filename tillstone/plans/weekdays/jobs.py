"""Jobs that aggregate one channel's sales over a complete date dimension.

Without ``statuses``, all orders are included. With ``strict``, an unparseable timestamp or total raises an error.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import STORE_CHANNEL
from tillstone.operators import sales_calendar
from tillstone.operators.checks import validate_castable
from tillstone.operators.lines import Statuses
from tillstone.sources.tables import read_table


def _read_orders(spark: SparkSession, location: str, strict: bool) -> DataFrame:
    return validate_castable(
        read_table(spark, location, "orders"), ["placed_at", "total"], strict
    )


def date_dimension(
    spark: SparkSession, location: str, *, strict: bool = False
) -> DataFrame:
    """Build the date dimension from the first order date to the last, with weekday numbers and names."""
    return sales_calendar.build_calendar(
        validate_castable(read_table(spark, location, "orders"), ["placed_at"], strict)
    )


def daily_sales(
    spark: SparkSession,
    location: str,
    *,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    strict: bool = False
) -> DataFrame:
    """Aggregate a channel's orders and sales for each day with at least one order."""
    return sales_calendar.daily_sales(
        _read_orders(spark, location, strict), channel, statuses
    )


def daily_sales_filled(
    spark: SparkSession,
    location: str,
    *,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    strict: bool = False
) -> DataFrame:
    """Aggregate a channel's orders and sales for every calendar day, filling gaps with 0."""
    return sales_calendar.build_gap_filled_daily_sales(
        _read_orders(spark, location, strict), channel, statuses
    )


def weekday_store_sales(
    spark: SparkSession,
    location: str,
    *,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    strict: bool = False
) -> DataFrame:
    """Rank weekdays by mean daily sales, lowest first. Days without sales count as 0 and lower the mean."""
    gap_filled_sales = daily_sales_filled(
        spark, location, channel=channel, statuses=statuses, strict=strict
    )
    return sales_calendar.compute_weekday_averages(gap_filled_sales)


def weekday_sales_by_store(
    spark: SparkSession,
    location: str,
    *,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    strict: bool = False
) -> DataFrame:
    """Compute each store's mean daily sales per weekday, and flag its lowest-selling weekday."""
    return sales_calendar.compute_weekday_averages_by_store(
        _read_orders(spark, location, strict), channel, statuses
    )
