"""Serialize WARC 1.1 records with generated headers and digests, and parse them with integrity checks."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from cratehouse.runtime import register_module_by_value

register_module_by_value(__name__)

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Punctuation allowed unescaped in a URI. Everything else is percent-encoded, so a URL can't corrupt a header.
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
NO_URL = "about:blank"


class Capture(NamedTuple):
    """The id and URL that identify a page. Either may be None."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL, percent-encoded for use in a header."""
        return quote(self.url or NO_URL, safe=URI_PUNCTUATION)

    def record_id(self, payload_digest: str, duplicate_index: int = 0) -> str:
        """Derive a deterministic id from the content, so a revisit can reference a record written by another task."""
        return _record_id(
            f"{self.page_id} {self.url!a} {payload_digest} {duplicate_index}"
        )


class DamagedArchiveError(ValueError):
    """Raised when an archive doesn't match its declared lengths, its digests or its manifest."""


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name} {date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: cratehouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture,
    payload: bytes,
    date: str,
    original: Capture | None = None,
    duplicate_index: int = 0,
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit record with HTTP headers but no payload."""
    digest = compute_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed stream, loading one record at a time and verifying digests."""
    while first_line := stream.readline():
        _check_integrity(
            first_line == VERSION_LINE, "a record doesn't start with the version line"
        )
        headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers["content-length"]))
        _check_integrity(
            stream.read(len(BLANK_LINE)) == BLANK_LINE,
            "a record isn't as long as it says",
        )
        _check_integrity(
            headers["warc-block-digest"] == f"sha1:{compute_digest(block)}",
            "a block doesn't match its digest",
        )
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(BLANK_LINE)
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    is_response = headers["warc-type"] == "response"
    _check_integrity(
        not is_response or digest == compute_digest(payload),
        "a payload doesn't match its digest",
    )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_bytes": int(
            _fields(http_headers.split(b"\r\n")[1:])["content-length"]
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([VERSION_LINE, lines.encode(), BLANK_LINE, block, BLANK_LINE])


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _check_integrity(condition: bool, message: str) -> None:
    if not condition:
        raise DamagedArchiveError(f"The archive is damaged: {message}.")
