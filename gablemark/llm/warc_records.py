"""Encode and decode web archive records (WARC 1.1, ISO 28500).

Each record is compressed as a separate gzip member, so a file is a valid gzip stream that also supports random access
to any record by offset and length.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16
_MAX_HEAD_BYTES = 1 << 20


@dataclass(frozen=True)
class Capture:
    """Identifies a captured page in an archive. `digest` is the hex-encoded SHA-256 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{self.page_id} {self.digest} {self.url}').urn}>"
        )

    @property
    def uri(self) -> str:
        """The URL with invalid URI characters percent-encoded to prevent header injection."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else "about:blank"


def encode_capture(
    capture: Capture, payload: bytes, original: Capture | None, date: str, level: int
) -> bytes:
    """Encode a response record, or a revisit with only the HTTP headers if given an `original` with the same payload."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _encode_record(
        headers, http_headers + _BLANK_LINE + (b"" if original else payload), level
    )


def encode_info(file_name: str, date: str, level: int) -> bytes:
    """Encode the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, file_name).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: gablemark\r\nformat: WARC File Format 1.1\r\n", level
    )


def format_date(timestamp: datetime) -> str:
    """Format a UTC timestamp as a WARC-Date value."""
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def decode(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's headers, keyed by lowercase name, and its payload. Raises zlib.error or ValueError if corrupt.

    For an HTTP message, the payload is the body exactly as stored. Otherwise, it is the entire content block.
    """
    return _parse_record(zlib.decompress(gzip_member, _GZIP))


def scan(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield each record's compressed length, headers and payload, buffering one record at a time. See `decode`."""
    pending = b""
    while pending := pending or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        record = bytearray()
        compressed_length = 0
        while not decompressor.eof:
            if not (data := pending or file.read(_READ_BYTES)):
                raise ValueError("The file ends within a record.")
            record += decompressor.decompress(data)
            pending = decompressor.unused_data
            compressed_length += len(data) - len(pending)
            if len(record) > _MAX_HEAD_BYTES and len(record) > _parse_headers(record)[
                1
            ].stop + len(_BLANK_LINE):
                raise ValueError("The records are not compressed one by one.")
        yield compressed_length, *_parse_record(bytes(record))


def extract_metadata(headers: dict[str, str]) -> dict:
    """Extract `page_id`, `url`, `record_type` and `refers_to` from decoded headers. Missing fields are None."""
    raw_ids = (headers.get(name, "") for name in ("page-id", "refers-to-page-id"))
    page_id, refers_to = (
        int(raw_id) if re.fullmatch("-?[0-9]{1,19}", raw_id) else None
        for raw_id in raw_ids
    )
    # WARC 1.0 wraps the target URI in angle brackets.
    url = headers.get("warc-target-uri", "").strip("<>") or None
    return {
        "page_id": page_id,
        "url": url,
        "record_type": headers.get("warc-type"),
        "refers_to": refers_to,
    }


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    headers, block_slice = _parse_headers(record)
    if record[block_slice.stop :] != _BLANK_LINE:
        raise ValueError("These bytes are not one whole WARC record.")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    return headers, (
        re.split(rb"\r?\n\r?\n|\Z", record[block_slice], maxsplit=1)[1]
        if is_http
        else record[block_slice]
    )


def _parse_headers(record: bytes) -> tuple[dict[str, str], slice]:
    """Return a record's headers and the slice of its content block, as declared by Content-Length."""
    header_end = record.index(_BLANK_LINE, 0, _MAX_HEAD_BYTES)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", record[:header_end].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("These bytes do not begin like a WARC record.")
    block_start = header_end + len(_BLANK_LINE)
    return headers, slice(block_start, block_start + int(headers["content-length"]))


def _encode_record(headers: dict, block: bytes, level: int) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )
