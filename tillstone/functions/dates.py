"""Calendar arithmetic. A month is always represented by its first day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName, to_column


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_column(date_col).cast("date"), "month")


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return F.weekday(date_col) + 1


def weekday_name(date_col: ColumnOrName, names: Sequence[str]) -> Column:
    """Return a date's weekday label from the seven ``names``, ordered Monday to Sunday."""
    return F.element_at(F.lit(list(names)), iso_weekday(date_col))


def shift_month(start_date: date, months: int) -> date:
    """Add ``months`` to ``start_date`` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
