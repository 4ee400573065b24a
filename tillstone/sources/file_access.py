"""Executor-side file access: list folders, scan byte ranges for CSV quote state and read byte ranges.

Tasks cannot use the session's Hadoop file systems, so they use Arrow's, which accept the same URLs.
"""

import codecs
import re
import sys

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum string size that Spark and Arrow support.
_MAX_TEXT_BYTES = 2**31 - 2**10

_SCAN_BYTES = 64 * 2**10

# A quote opens a quoted field at the start of a field, and is a literal character anywhere else.
_QUOTES = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_ALL_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTES)
_ONE_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTES)
_LINE_ENDS = re.compile(rb"(?:\r?\n)*+")


def resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URL to an Arrow file system and a path within it."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", url)
    base_url, path = re.fullmatch(
        "(.*?://[^/]*)(.*)", re.sub("^s3a:", "s3:", url), re.DOTALL
    ).groups()
    filesystem, bucket = fs.FileSystem.from_uri(base_url + "/")
    return filesystem, bucket.rstrip("/") + path


def open_file(url: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(url)
    return filesystem.open_input_file(path)


def list_folder(url: str, recursive: bool) -> dict[str, int | None]:
    """Map each entry's relative path to its size in bytes, or to None for a subfolder."""
    filesystem, path = resolve_filesystem(url)
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    return {entry.path.removeprefix(path + "/"): entry.size for entry in entries}


def _read(file: NativeFile, url: str, start: int, end: int) -> bytes:
    if end - start > _MAX_TEXT_BYTES:
        raise OverflowError(
            f"{url} has a record after byte {start} that is too long for Spark to hold"
        )
    return file.read_at(end - start, start)


def _find_next_line_start(file: NativeFile, offset: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, capped at ``limit``."""
    while 0 < offset < limit:
        newline_index = file.read_at(min(_SCAN_BYTES, limit - offset), offset - 1).find(
            b"\n"
        )
        if newline_index >= 0:
            return offset + newline_index
        offset += _SCAN_BYTES
    return min(offset, limit)


def _scan_quote_states(
    file: NativeFile, url: str, start: int, end: int
) -> list[tuple[int | None, bool]]:
    end = min(end, file.size())
    start = _find_next_line_start(file, start, end)
    if start == end:
        return [(None, False), (None, True)]
    lines = _read(file, url, start, _find_next_line_start(file, end, file.size()))
    outside_quotes = lines if start else lines.removeprefix(codecs.BOM_UTF8)
    inside_quotes = b'"' + lines
    continuation = _ONE_RECORD.match(inside_quotes)
    return [
        (start, not _ALL_QUOTES_CLOSED.fullmatch(outside_quotes)),
        (
            continuation and start + continuation.end() - 1,
            not _ALL_QUOTES_CLOSED.fullmatch(inside_quotes),
        ),
    ]


def scan_quote_states(url: str, start: int, end: int) -> list[tuple[int | None, bool]]:
    """Scan the lines that start in a byte range for the first record's offset and whether they end inside quotes.

    Both depend on all preceding text, so one result is returned per initial state: outside quotes, then inside.
    """
    with open_file(url) as file:
        return _scan_quote_states(file, url, start, end)


def _try_decode(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def read_text(url: str, start: int, end: int) -> str | None:
    """Read from ``start`` through the last line that begins before ``end``. Return None for invalid UTF-8."""
    with open_file(url) as file:
        return _try_decode(
            _read(file, url, start, _find_next_line_start(file, end, file.size()))
        )


def _find_header_end(file: NativeFile, url: str) -> int:
    """Return the header's end offset. For an unterminated quote, stop at the first line, which suffices to detect it."""
    first_line_end = _find_next_line_start(file, 1, file.size())
    (_, in_quotes), _ = _scan_quote_states(file, url, 0, 1)
    for start in range(first_line_end, file.size(), _SCAN_BYTES) if in_quotes else ():
        _, (second_record_start, in_quotes) = _scan_quote_states(
            file, url, start, start + _SCAN_BYTES
        )
        if second_record_start or not in_quotes:
            return second_record_start or file.size()
    return first_line_end


def read_file_head(url: str) -> str | None:
    """Return a file's first record, with ``...`` appended if anything other than line endings follows it."""
    with open_file(url) as file:
        offset = _find_header_end(file, url)
        header = _try_decode(_read(file, url, 0, offset))
        while skipped_bytes := _LINE_ENDS.match(
            chunk := file.read_at(_SCAN_BYTES, offset)
        ).end():
            offset += skipped_bytes
    return header and header + ("..." if chunk else "")
