"""Split CSV text into records and fields, preserving values exactly.

Commas separate fields, and records end at LF or CRLF. A field that starts with a quote may contain commas and
line breaks, and escapes quotes by doubling them. Backslashes and lone carriage returns are ordinary characters.

Spark's CSV reader is not used for deliveries because it silently repairs malformed quoting and rewrites line
breaks inside quotes, while a raw load must reject the former and preserve the latter. All regex repetitions
below are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions import ColumnOrName, to_column

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_PLAIN_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_LINE_END = r"\r?\n"

_RECORD_END = rf"(?:{_LINE_END}|\z)"
_UNQUOTED_RECORD = r'[^"\r\n]*+'
_RECORD_OR_REMAINDER = (
    f"(?s)((?:{_UNQUOTED_RECORD}|{_RECORD})(?={_RECORD_END})|.++){_RECORD_END}"
)


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    text = to_column(text)
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: ColumnOrName) -> Column:
    """Split text into records, keeping empty lines. On malformed quoting, the remaining text becomes one record."""
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.when(~to_column(text).contains('"'), lines).otherwise(
        F.regexp_extract_all(text, F.lit(_RECORD_OR_REMAINDER), 1)
    )


def split_into_chunks(text: ColumnOrName, chunk_size: int) -> Column:
    """Split text after every ``chunk_size`` records. Concatenating the chunks restores the original text."""
    record = f"(?:{_UNQUOTED_RECORD}{_LINE_END}|{_RECORD}{_LINE_END})"
    return F.regexp_extract_all(text, F.lit(f"(?s){record}{{1,{chunk_size}}}+|.++"), 0)


def first_record(text: ColumnOrName) -> Column:
    """Return the first element of ``split_records`` without splitting the rest of the text."""
    return F.regexp_extract(text, _RECORD_OR_REMAINDER, 1)


def has_multiple_records(text: ColumnOrName) -> Column:
    """Check whether anything other than line terminators follows the first record."""
    return ~to_column(text).rlike(rf"\A{_RECORD}(?:{_LINE_END})*+\z")


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into field values, or return null if its quoting is malformed."""
    record = to_column(record)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{_RECORD}\z"), F.transform(fields, _unquote)
    )
