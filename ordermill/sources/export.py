"""Full-refresh exports, written as plain files that any tool can read."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.formats import read_files, write_files
from ordermill.sources.outbox import RECEIPT_FILE
from ordermill.sources.scratch import Output, resolve_output_folder

log = logging.getLogger(__name__)


class Export:
    """An export folder whose ``current`` subfolder contains only the files of the last completed run.

    Each run is staged under ``_packing/`` and committed with two renames: one archives the previous export to
    ``_replaced/`` and one publishes the new files. The first is rolled back if the second fails, or on the next open
    if the process dies between them. Nothing is deleted and other content is untouched. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, output: Output, job_name: str = "export"):
        self._spark = spark
        self.folder = resolve_output_folder(spark, output, job_name)
        self.current, self._replaced = (
            self.folder / "current",
            self.folder / "_replaced",
        )
        self._restore()

    @property
    def runs(self) -> int:
        """The number of completed runs."""
        if not self.current.exists():
            return 0
        if not (self.current / RECEIPT_FILE).exists():
            raise FileExistsError(
                f"{self.current} is not an export, so it is not replaced"
            )
        return (self.current / RECEIPT_FILE).read_json()["run"]

    def read(self) -> DataFrame:
        receipt = (self.current / RECEIPT_FILE).read_json()
        return read_files(
            self._spark,
            [self.current],
            StructType.fromJson(receipt["schema"]),
            receipt["file_format"],
        )

    def replace(self, df: DataFrame, file_format: str = "parquet") -> DataFrame:
        """Replace the current export with ``df`` and return a DataFrame that reads the written files."""
        completed_runs = self.runs
        staging_path = self.folder / "_packing" / uuid.uuid4().hex
        row_count = write_files(df, staging_path, file_format)
        (staging_path / RECEIPT_FILE).create_json(
            {
                "run": completed_runs + 1,
                "rows": row_count,
                "file_format": file_format,
                "schema": df.schema.jsonValue(),
            }
        )
        try:
            if completed_runs:
                self.current.move_to(self._replaced / f"{completed_runs:010d}")
            staging_path.move_to(self.current)
        finally:
            self._restore()
        log.info("%s now holds %d rows", self.current, row_count)
        return self.read()

    def _restore(self) -> None:
        if not self.current.exists() and (archived_runs := self._replaced.names()):
            (self._replaced / archived_runs[-1]).move_to(self.current)
