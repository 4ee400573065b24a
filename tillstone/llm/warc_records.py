"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from tillstone.llm.shards import CorruptFileError

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Capture:
    """A record's identity. ``tie`` distinguishes rows with the same page id; ``copy`` numbers exact duplicates."""

    page_id: int | None
    tie: int
    url: str | None
    copy: int = 0

    @property
    def record_id(self) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{self.page_id}/{self.tie}/{self.copy}').urn}>"

    @property
    def target(self) -> str:
        return quote(self.url, _URL_SAFE_CHARS) if self.url else _PLACEHOLDER_URL


class Record(NamedTuple):
    """A decoded record. A revisit has no ``payload`` but carries the original payload's size and digest."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a response, or a revisit if ``original`` is given. Lengths and digests are computed from the payload."""
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": original.target,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    fields |= {
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def decode_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, validating each record's length and digests."""
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip():
            lines.append(line)
        fields = _parse_header_fields(lines)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise CorruptFileError("a record has no valid header")
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _digest(block) != fields["warc-block-digest"]
        ):
            raise CorruptFileError(
                f"the block of {fields['warc-record-id']} does not match its header"
            )
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_revisit = fields["warc-type"] == "revisit"
        if not is_revisit and _digest(payload) != fields["warc-payload-digest"]:
            raise CorruptFileError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
        yield Record(
            page_id=_parse_optional_int(fields.get("page-id")),
            url=(
                None
                if fields["warc-target-uri"] == _PLACEHOLDER_URL
                else fields["warc-target-uri"]
            ),
            record_id=fields["warc-record-id"],
            record_type=fields["warc-type"],
            refers_to=_parse_optional_int(fields.get("refers-to-page-id")),
            payload_bytes=(
                int(
                    _parse_header_fields(http_header.splitlines()[1:])["content-length"]
                )
                if is_revisit
                else len(payload)
            ),
            payload_digest=fields["warc-payload-digest"].removeprefix("sha256:"),
            payload=None if is_revisit else payload,
        )
