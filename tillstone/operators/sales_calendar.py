"""Sales on a gap-free calendar, so that a day without sales counts as zero instead of being skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.defaults import STORE_CHANNEL, WEEKDAY_NAMES
from tillstone.functions.amounts import rounded_mean, zero_if_null, sum_or_zero
from tillstone.functions.dates import weekday_name, iso_weekday
from tillstone.functions.parsing import parse_date, as_money, prevent_filter_pushdown
from tillstone.operators.lines import Statuses, filter_by_status
from tillstone.operators.ranking import top_rows


def build_calendar(
    orders: DataFrame, weekday_names: Sequence[str] = WEEKDAY_NAMES
) -> DataFrame:
    """Every ``calendar_date`` from the first order to the last, with its weekday."""
    days = orders.select(parse_date("placed_at").alias("day"))
    span = days.agg(
        F.min("day").alias("first"),
        F.datediff(F.max("day"), F.min("day")).alias("length"),
    )
    offsets = span.select(
        "first", F.explode(F.sequence(F.lit(0), "length")).alias("offset")
    )
    day = F.date_add("first", "offset")
    return offsets.select(
        day.alias("calendar_date"),
        iso_weekday(day).alias("weekday_number"),
        weekday_name(day, weekday_names).alias("weekday_name"),
    )


def daily_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """``order_count`` and ``sales`` for each ``sale_date`` on which a channel, in any case, has orders."""
    in_channel = filter_by_status(orders, statuses).filter(
        F.lower("channel") == channel.lower()
    )
    dated = in_channel.select(
        *by,
        "total",
        prevent_filter_pushdown(parse_date("placed_at")).alias("sale_date")
    )
    per_day = dated.filter("sale_date IS NOT NULL").groupBy(*by, "sale_date")
    return per_day.agg(
        F.count("*").alias("order_count"), sum_or_zero(as_money("total")).alias("sales")
    )


def build_gap_filled_daily_sales(
    orders: DataFrame,
    channel: str = STORE_CHANNEL,
    statuses: Statuses = None,
    weekday_names: Sequence[str] = WEEKDAY_NAMES,
) -> DataFrame:
    """``daily_sales`` for every day of the calendar, which spans the orders of all channels."""
    days = build_calendar(orders, weekday_names).withColumnRenamed(
        "calendar_date", "sale_date"
    )
    filled = days.join(daily_sales(orders, channel, statuses), "sale_date", "left")
    return filled.withColumns(
        {name: zero_if_null(name) for name in ("order_count", "sales")}
    )


def compute_weekday_averages(filled_days: DataFrame) -> DataFrame:
    """Mean daily sales per weekday, ranked from the weakest."""
    mean = rounded_mean(F.sum("sales"), F.count("*")).cast("decimal(28,2)")
    weekdays = filled_days.groupBy("weekday_number", "weekday_name")
    averages = weekdays.agg(
        F.count("*").alias("day_count"), mean.alias("avg_daily_sales")
    )
    return top_rows(averages, ["avg_daily_sales", "weekday_number"], len(WEEKDAY_NAMES))


def compute_weekday_averages_by_store(
    orders: DataFrame, channel: str = STORE_CHANNEL, statuses: Statuses = None
) -> DataFrame:
    """Mean daily sales per store and weekday, with the days that had no order and the store's worst weekday.

    No calendar is built per store. Counting the calendar's days per weekday once gives every divisor.
    """
    weekdays = (
        build_calendar(orders).groupBy("weekday_number").agg(F.count("*").alias("days"))
    )
    week = weekdays.select(F.collect_list(F.struct("weekday_number", "days")))
    store_days = daily_sales(
        orders.filter("location_id IS NOT NULL"), channel, statuses, by=["location_id"]
    )
    stores = (
        store_days.groupBy("location_id", iso_weekday("sale_date").alias("weekday"))
        .agg(
            F.struct(F.count("*").alias("days"), F.sum("sales").alias("sales")).alias(
                "trade"
            )
        )
        .groupBy("location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "trade"))).alias(
                "trades"
            )
        )
    )
    trade = F.try_element_at("trades", "weekday_number")
    averages = (
        stores.withColumn("week", week.scalar())
        .select("location_id", "trades", F.inline("week"))
        .select(
            "location_id",
            "weekday_number",
            rounded_mean(zero_if_null(trade["sales"]), "days")
            .cast("decimal(28,2)")
            .alias("avg_daily_sales"),
            (F.col("days") - zero_if_null(trade["days"])).alias("days_without_orders"),
        )
    )
    weakest_first = Window.partitionBy("location_id").orderBy(
        "avg_daily_sales", "weekday_number"
    )
    return averages.withColumn("is_worst", F.row_number().over(weakest_first) == 1)
