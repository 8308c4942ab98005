"""Streaming archive I/O for Spark tasks, holding one record in memory at a time."""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

GZIP_MAGIC = b"\x1f\x8b"
READ_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when a file cannot be read in the expected archive format."""


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def relative_name(root: str, path: str) -> str:
    """Return ``path`` relative to ``root``, the directory, glob pattern or file path used to find it."""
    *directories, filename = re.split("/+", path)
    common_prefix = posixpath.commonprefix([re.split("/+", root), directories])
    return "/".join([*directories[len(common_prefix) :], filename])


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file. Format and decompression errors are re-raised with the file's path."""
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), READ_CHUNK_BYTES
    ) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream, mode="rb")
                if stream.peek(2).startswith(GZIP_MAGIC)
                else stream
            )
        except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ArchiveError(f"{path}: {error}") from error


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating if the declared length exceeds the file size."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_archive(path: str, records: Iterable[bytes], compression_level: int) -> int:
    """Write each record as a separate gzip member and return the record count.

    Output goes to a temporary file that is renamed on completion. A retried task overwrites the result with
    the same content, and a failed task leaves only a hidden temporary file.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(fs_path), f".attempt-{uuid.uuid4().hex}"
    )
    filesystem.create_dir(posixpath.dirname(fs_path))
    count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=READ_CHUNK_BYTES
    ) as stream:
        for record in records:
            stream.write(gzip.compress(record, compression_level, mtime=0))
            count += 1
    filesystem.move(temp_path, fs_path)
    return count
