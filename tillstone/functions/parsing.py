"""Parse exported strings into numbers and timestamps. Invalid values become null.

Spark's casts alone are too lenient for raw exports: they accept ``1e3`` and dates without a time, and they round
off extra decimal places. Each parser therefore validates the format first. Leading and trailing spaces are allowed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName, to_column

_NUMBER = r"-?[0-9]{1,12}(?:\.[0-9]{1,3})?"
_MONEY = r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"
_TIME = r"(?:19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression, ignoring leading and trailing spaces."""
    return to_column(text).rlike(rf"\A *(?:{pattern}) *\z")


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = to_column(text).cast("string")
    return F.when(matches_pattern(text, pattern), text.try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer id. Accepts ``7.0`` for 7, as exported by tools that store nullable ids as floats."""
    text = to_column(text)
    return F.when(
        matches_pattern(text, r"-?[0-9]++(?:\.0*+)?"),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def as_number(text: ColumnOrName) -> Column:
    """Parse a quantity or rate with up to 12 integer digits and 3 decimal places."""
    return _parse(text, _NUMBER, "decimal(18,3)")


def as_money(text: ColumnOrName) -> Column:
    """Parse a monetary amount with up to 12 integer digits and 2 decimal places."""
    return _parse(text, _MONEY, "decimal(18,2)")


def as_time(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` in the years 1900 to 2199 as a local timestamp without time zone.

    The year range limits every calendar in this library to 3,600 months or 109,573 days.
    """
    return _parse(text, _TIME, "timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a timestamp with ``as_time`` and return its date."""
    return as_time(text).cast("date")


def prevent_filter_pushdown(col: Column) -> Column:
    """Wrap a value in a no-op generator, for use in a ``select`` whose result is then filtered on it.

    Spark otherwise pushes the filter below the ``select`` and parses every string twice. The filter is not pushed
    below a generator, which cuts the time to scan a string column by about a third.
    """
    return F.explode(F.array(col))
