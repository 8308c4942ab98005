"""Atomic delivery of output files to downstream systems."""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.formats import (
    ControlTotalError,
    check_format,
    read_files,
    write_files,
)
from ordermill.sources.paths import StoragePath

log = logging.getLogger(__name__)

RECEIPT_FILE = "_receipt.json"


def check_name(name: str) -> str:
    """Reject delivery names that could allow path traversal or be interpreted as a glob pattern."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"{name!r} cannot name a delivery; use letters, digits, dots, hyphens and underscores"
        )
    return name


class Outbox:
    """An output folder for external consumers, with one subfolder of plain files per delivery.

    Each delivery is staged under ``_packing/``, given a receipt (a JSON manifest) and renamed into place.
    The data and receipt become visible atomically, so the visible subfolders serve as the delivery
    log. Requires a file system with atomic directory renames, such as HDFS.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | StoragePath,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self.folder = StoragePath(spark, folder)
        self.packing = self.folder / "_packing"
        self.file_format = check_format(file_format)

    def delivered(self) -> list[str]:
        return [
            name
            for name in self.folder.names()
            if (self.folder / name / RECEIPT_FILE).exists()
        ]

    def receipt(self, name: str) -> dict:
        receipt = (self.folder / name / RECEIPT_FILE).read_json()
        if receipt["file_format"] != self.file_format:
            raise ValueError(
                f"{self.folder} holds {receipt['file_format']}, not {self.file_format}"
            )
        return receipt

    def pack(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[StoragePath, int]:
        """Write ``df`` to a staging folder, verify the row count, and return the folder and count."""
        staging_path = self.packing / uuid.uuid4().hex
        written_count = write_files(df, staging_path, self.file_format, partition_by)
        read_count = read_files(
            self._spark, [staging_path], df.schema, self.file_format
        ).count()
        if read_count != written_count:
            raise ControlTotalError(
                f"{written_count} rows were written to {staging_path}, but {read_count} were read back"
            )
        return staging_path, written_count

    def seal(self, parcel: StoragePath, **receipt) -> None:
        """Write a receipt to the staging folder ``parcel`` unless one already exists."""
        if not (parcel / RECEIPT_FILE).exists():
            (parcel / RECEIPT_FILE).create_json(
                {"file_format": self.file_format, **receipt}
            )

    def send(self, parcel: StoragePath, name: str, **receipt) -> None:
        """Publish the staging folder ``parcel`` as the delivery ``name``."""
        self.seal(parcel, **receipt)
        parcel.move_to(self.folder / name)
        log.info("delivered %s", self.folder / name)

    def read(self, schema: StructType, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named deliveries, or all of them by default."""
        folders = [
            self.folder / name
            for name in (self.delivered() if names is None else names)
        ]
        return read_files(self._spark, folders, schema, self.file_format)
