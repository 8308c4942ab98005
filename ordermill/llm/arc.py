"""Reader for versions 1 and 2 of the ARC file format, the predecessor of WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from ordermill.llm.archive_files import ArchiveError, read_up_to

FILEDESC_PREFIX = "filedesc:"

# Record header patterns by ARC version. Crawlers left spaces in URLs and content types.
_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}) (?P<content_type>.*?) "
HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>.+?) (?P<offset>\d+|-) (?P<filename>\S+) "
        + rb"(?P<length>\d{1,18})\r?\n"
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record, or a span of unparseable bytes with no ``url``. ``offset`` is in uncompressed bytes."""

    offset: int
    date: datetime
    content: bytes
    url: str | None = None
    ip: str | None = None
    content_type: str | None = None
    is_truncated: bool = False

    @property
    def describes_file(self) -> bool:
        return (self.url or "").startswith(FILEDESC_PREFIX)


def _parse_header(line: bytes, version: bytes) -> dict | None:
    # A filedesc header precedes its version number, so use the version 1 pattern, which matches both versions.
    match = HEADER_PATTERNS[
        b"1" if line.startswith(FILEDESC_PREFIX.encode()) else version
    ].fullmatch(line)
    if not match:
        return None
    try:
        date = datetime.fromisoformat(
            f"{match['date'][:8].decode()}T{match['date'][8:].decode()}"
        )
    except ValueError:
        return None
    text_fields = {
        name: match[name].decode(errors="surrogateescape")
        for name in ("url", "ip", "content_type")
    }
    return {**text_fields, "date": date, "length": int(match["length"])}


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an ARC file, or from concatenated ARC files that may differ in version.

    Content is read by its declared length and never scanned for headers. If an expected header is missing,
    the bytes up to the next header are yielded as an unparsed span with the previous record's date. A record
    cut off by EOF is marked as truncated.
    """
    version, offset, last_record = b"1", 0, None
    unparsed_lines: list[bytes] = []
    while True:
        line = stream.readline()
        header = _parse_header(line, version)
        if unparsed_lines and (header or not line):
            yield ArcRecord(
                offset - sum(map(len, unparsed_lines)),
                last_record.date,
                b"".join(unparsed_lines),
            )
            unparsed_lines = []
        if not line:
            return
        if (
            last_record is None
            and line.strip()
            and not (header and header["url"].startswith(FILEDESC_PREFIX))
        ):
            raise ArchiveError("an ARC file begins with its description")
        if header:
            length = header.pop("length")
            content = read_up_to(stream, length)
            last_record = ArcRecord(
                offset, content=content, is_truncated=len(content) < length, **header
            )
            if (
                last_record.describes_file
                and (version := content.partition(b" ")[0]) not in HEADER_PATTERNS
            ):
                raise ArchiveError(f"unknown ARC version {version[:20]!r}")
            yield last_record
            offset += len(content)
        elif unparsed_lines or line.strip():
            unparsed_lines.append(line)
        offset += len(line)
