"""Paths on any file system configured in Spark: HDFS, an object store or a local disk."""

from __future__ import annotations

import json
import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A Hadoop path wrapper for file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | StoragePath):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which is interpreted the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """List this folder's entries in sorted order, excluding those Spark ignores (``_x`` and ``.x``)."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, creating parent folders as needed. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(
                f"{target} already exists; is another run writing there?"
            )
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        self.create(json.dumps(content, indent=1).encode())

    def create(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = (
            StoragePath(self._spark, self._text.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)
