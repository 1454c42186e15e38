"""Reader for the legacy ARC format, versions 1 and 2.

Each record is a space-delimited header line followed by a content block, whose length in bytes is
the last header field. A ``filedesc://`` record declares the version of subsequent header lines.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from quoteloom.llm.archive_files import read_up_to
from quoteloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Old crawlers left spaces in URLs and content types, and wrote dates of non-standard lengths.
_SHARED_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,18}) (?P<type>[^\s;]*(?:; ?[^\s;]*)*)"
)
_VERSION_2_FIELDS = (
    rb" (?:\d+|-) \S+ \S+ \d+ \S+"  # result code, checksum, location, offset, file
)
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    2: re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
    1: re.compile(_SHARED_FIELDS + _LENGTH_FIELD),
}
_FILEDESC_PREFIX = b"filedesc:"
_MAX_HEADER_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """An ARC record, numbered from 0 per file. ``truncated`` means the file ended mid-record."""

    number: int
    version: int
    url: bytes
    ip: bytes
    content_type: bytes
    date: datetime
    block: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


class ArcReader:
    """Iterate over the ARC records in a stream, tracking unreadable data.

    After an invalid header line, reading resumes at the next valid one, and ``skipped_bytes``
    counts the discarded data. ``broken`` is set if decompression fails before the end.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_bytes = 0
        self.broken = False

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.broken = True

    def _records(self) -> Iterator[ArcRecord]:
        record_number, declared_version = 0, None
        while line := self._stream.readline(_MAX_HEADER_BYTES):
            if line.isspace():
                continue
            parsed = _parse_header(
                line, None if line.startswith(_FILEDESC_PREFIX) else declared_version
            )
            if not parsed:
                self.skipped_bytes += len(line)
                continue
            version, header, date = parsed
            length = int(header["length"])
            block = read_up_to(self._stream, length)
            fields = header.group("url", "ip", "type")
            record = ArcRecord(
                record_number, version, *fields, date, block, len(block) < length
            )
            if record.describes_file:
                declared_version = (
                    int(block[:1]) if block.startswith((b"1 ", b"2 ")) else version
                )
            yield record
            record_number += 1


def _parse_header(
    line: bytes, declared_version: int | None
) -> tuple[int, re.Match, datetime] | None:
    """Parse a header's version, fields and date, trying all versions if none is declared."""
    for version in [declared_version] if declared_version else _HEADER_PATTERNS:
        if (fields := _HEADER_PATTERNS[version].fullmatch(line)) and (
            date := _parse_date(fields["date"])
        ):
            return version, fields, date
    return None


def _parse_date(digits: bytes) -> datetime | None:
    text = digits.decode().ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{text[:8]}T{text[8:14]}")
    except ValueError:
        return None
