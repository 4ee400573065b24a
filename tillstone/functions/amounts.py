"""Exact arithmetic on money and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName, to_column


def zero_if_null(col: ColumnOrName) -> Column:
    """Replace nulls with 0 of the same type."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return zero_if_null(F.sum(col))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimal places, or null if the count is 0.

    Decimal division already rounds, and rounding its result again can be off by a cent. Integer division on
    cents is exact for any count.
    """
    total, count = to_column(total), to_column(count)
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return F.when(
        count > 0,
        integer_divide(total * 200 + rounding_offset, count * 2)
        * F.lit(Decimal("0.01")),
    )
