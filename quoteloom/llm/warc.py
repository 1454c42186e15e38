"""Read and write records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from quoteloom.llm.archive_files import read_up_to
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Values defined by the WARC specification.
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\d(?:\.\d)? +\d{3}")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with a ``sha1:`` prefix, as used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers (with the blank line; empty if not HTTP) and payload."""
    if not _STATUS_LINE_PATTERN.match(block):
        return b"", block
    blank_line = _BLANK_LINE_PATTERN.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def serialise(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record, omitting ``None`` headers and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (lower-case names) and block. Raise ``ValueError`` if corrupt."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        headers = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = read_up_to(stream, length)
        checksum = headers.get("warc-block-digest", "")
        if (
            len(block) != length
            or checksum.startswith("sha1:")
            and checksum != digest(block)
        ):
            raise ValueError(f"damaged WARC record {headers.get('warc-record-id')}")
        yield headers, block
