"""Serialize and parse WARC 1.1 (ISO 28500) records. Each record is compressed as a separate gzip member."""

import base64
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Standard WARC profile for a revisit whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 3
GZIP_WBITS = 31


def record_id(name: str) -> str:
    """Derive a deterministic ID from ``name``, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL is safe to use in a header."""
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def format_digest_header(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest_header(header: str | None) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest header to lowercase hex. Return None for any other value."""
    algorithm, _, value = (header or "").lower().partition(":")
    if algorithm == "sha1" and re.fullmatch("[a-z2-7]{32}", value):
        return base64.b32decode(value, casefold=True).hex()
    return (
        value if algorithm == "sha1" and re.fullmatch("[0-9a-f]{40}", value) else None
    )


def build_http_headers(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return the HTTP body of a content block, or the whole block if it is not an HTTP message."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    separator = re.search(rb"\r?\n\r?\n", block)
    return block[separator.end() :] if separator else b""


def pack_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    encoded_headers = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join([encoded_headers, block, b"\r\n\r\n"]), COMPRESSION_LEVEL, GZIP_WBITS
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercase names) and content block. Raise ``ValueError`` on corrupt input."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        headers: dict[str, str] = {}
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and headers:
                headers[next(reversed(headers))] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name.lower()] = value.strip()
        content_length = int(headers.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off.")
        yield headers, block
