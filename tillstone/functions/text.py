"""Normalization functions for names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName, to_column

UNKNOWN = "UNKNOWN"

_WHITESPACE = r"\p{IsWhite_Space}"
_DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"
_LOWERCASE_CHEROKEE = "".join(
    map(chr, [*range(0x13F8, 0x13FE), *range(0xAB70, 0xABC0)])
)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return to_column(text).rlike(rf"\A{_WHITESPACE}*+\z")


def fold_case(text: ColumnOrName) -> Column:
    """Apply Unicode case folding, so that ``Straße`` matches ``STRASSE``.

    Uppercasing and then lowercasing folds nearly every letter. The special cases are the dotless i, which must be
    preserved, the capital sharp s, the final sigma, and Cherokee, which folds to uppercase.
    """

    def upper_then_lower(part: Column) -> Column:
        # Without an intermediate expression, Spark would optimize lower(upper(x)) to lower(x).
        return F.lower(F.replace(F.upper(part), F.lit("ẞ"), F.lit("SS")))

    parts = F.transform(F.split(text, _DOTLESS_I), upper_then_lower)
    return F.translate(
        F.array_join(parts, _DOTLESS_I),
        "ς" + _LOWERCASE_CHEROKEE,
        "σ" + _LOWERCASE_CHEROKEE.upper(),
    )


def name_key(name: ColumnOrName) -> Column:
    """Return the normalized match key for a product name, or null if it is blank. Accents are preserved."""
    return F.when(~is_blank(name), fold_case(strip_whitespace(name)))


def channel_label(channel: ColumnOrName) -> Column:
    """Return the lowercase sales channel used in reports, or ``UNKNOWN`` if it is null."""
    return F.coalesce(F.lower(channel), F.lit(UNKNOWN))
