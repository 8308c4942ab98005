"""Read and write WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from ordermill.llm.archive_files import ArchiveError, read_up_to

# Standard profile URI for revisit records whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE = "application/http;msgtype=response"
RECORD_END = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    separator = _BLANK_LINE.search(content)
    return (
        (content[: separator.end()], content[separator.end() :])
        if separator
        else (content, b"")
    )


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record with lowercase field names, validating lengths and SHA-1 block digests."""
    for first_line in stream:
        if not first_line.startswith(b"WARC/"):
            raise ArchiveError(f"a WARC record cannot begin with {first_line[:20]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        expected = fields.get("warc-block-digest", "")
        block = read_up_to(stream, int(length)) if length.isdecimal() else None
        if block is None or stream.read(len(RECORD_END)) != RECORD_END:
            raise ArchiveError(
                f"record {fields.get('warc-record-id')} does not have its declared length"
            )
        if (
            expected.startswith("sha1:")
            and len(expected) == len(actual := digest(block))
            and expected != actual
        ):
            raise ArchiveError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block
