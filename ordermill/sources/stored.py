"""Versioned result tables with atomic overwrite, append and merge."""

from __future__ import annotations

import logging
import os
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.formats import (
    check_format,
    create_empty_df,
    read_files,
    write_files,
)
from ordermill.sources.paths import StoragePath

log = logging.getLogger(__name__)

PARTITION_COLUMN = "slice"
APPENDED_PREFIX = "appended-"


@dataclass(frozen=True)
class StagedWrite:
    """Files that are written but not yet committed. ``slices`` maps partition names to folders."""

    slices: dict[str, str]
    schema: StructType
    rows: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    file_format: str | None = None
    schema: dict | None = None
    slices: dict[str, str] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)


class StoredTable:
    """A file-based table made of named partitions (slices), such as months or loads.

    Spark writes each change to a new folder under ``data/``. A numbered manifest under ``_versions/``
    then commits the table's current list of folders together with the job's progress. A job that fails
    at any point therefore leaves the previous version readable, and its progress is always consistent
    with its data. Nothing is deleted; ``superseded`` lists the folders eligible for cleanup.

    An instance sees the snapshot it was opened at plus its own commits. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | StoragePath,
        file_format: str | None = None,
    ):
        self._spark = spark
        self.folder = StoragePath(spark, folder)
        self._version = self._latest_version()
        self.file_format = check_format(
            file_format or self._version.file_format or "parquet"
        )
        if self._version.file_format not in (None, self.file_format):
            raise ValueError(
                f"{self.folder} holds {self._version.file_format}, not {self.file_format}"
            )

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def slices(self) -> list[str]:
        return sorted(self._version.slices)

    @property
    def progress(self) -> dict:
        """The progress metadata that the writer committed with its changes."""
        return dict(self._version.progress)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the files of the named partitions."""
        if not self.exists:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        selected_partitions = set(self.slices if partitions is None else partitions)
        paths = [
            path
            for name, path in self._version.slices.items()
            if name in selected_partitions
        ]
        return self._read(paths, StructType.fromJson(self._version.schema))

    def draft(self, df: DataFrame, partition_by: Column | str = "all") -> StagedWrite:
        """Stage ``df`` without committing it, as a single named partition or partitioned by an expression.

        The expression must produce non-null values containing only letters, digits and hyphens.
        """
        path = f"data/{uuid.uuid4().hex}"
        if isinstance(partition_by, str):
            count = write_files(df, self.folder / path, self.file_format)
            return StagedWrite({partition_by: path}, df.schema, count)
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, partition_by.cast("string")
        ).hint("rebalance", PARTITION_COLUMN)
        count = write_files(
            partitioned_df, self.folder / path, self.file_format, [PARTITION_COLUMN]
        )
        names = (self.folder / path).names()
        return StagedWrite(
            {
                name.removeprefix(f"{PARTITION_COLUMN}="): f"{path}/{name}"
                for name in names
            },
            df.schema,
            count,
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._read(staged.slices.values(), staged.schema)

    def publish(
        self,
        staged: StagedWrite,
        drop: Collection[str] = (),
        progress: dict | None = None,
    ) -> StoredTable:
        """Atomically drop the partitions in ``drop``, commit the staged partitions and record ``progress``."""
        retained_partitions = {
            name: self._version.slices[name]
            for name in sorted(set(self.slices) - set(drop))
        }
        version = _Version(
            number=self._version.number + 1,
            file_format=self.file_format,
            schema=staged.schema.jsonValue(),
            slices={**retained_partitions, **staged.slices},
            progress={**self._version.progress, **(progress or {})},
        )
        self._version_file(version.number).create_json(vars(version))
        self._version = version
        log.info(
            "%s is at version %d, with %d rows newly written",
            self.folder,
            version.number,
            staged.rows,
        )
        return self

    def replace(self, df: DataFrame, partition_by: Column | str = "all") -> StoredTable:
        """Overwrite the whole table with ``df``."""
        return self.publish(self.draft(df, partition_by), drop=self.slices)

    def append(self, df: DataFrame, progress: dict | None = None) -> StoredTable:
        """Append ``df`` as a partition that sorts after earlier appends. Columns are matched by name."""
        staged = self.draft(
            self.conform(df), f"{APPENDED_PREFIX}{self._version.number + 1:010d}"
        )
        return self.publish(staged, progress=progress)

    def merge(
        self,
        changes: DataFrame,
        partition_by: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> StoredTable:
        """Rewrite only the partitions affected by ``changes``, using ``merge_fn(existing_rows, changes)``."""
        changes = self.conform(changes)
        if not self.exists:
            initial_df = merge_fn(create_empty_df(self._spark, changes.schema), changes)
            return self.publish(self.draft(initial_df, partition_by), progress=progress)
        affected_partitions = {
            row[0]
            for row in changes.select(partition_by.cast("string")).distinct().collect()
        }
        merged_df = merge_fn(self.read(affected_partitions), changes).select(
            changes.columns
        )
        return self.publish(
            self.draft(merged_df, partition_by),
            drop=affected_partitions,
            progress=progress,
        )

    def compact(self) -> StoredTable:
        """Compact all appended partitions except the latest into a single partition."""
        to_compact = [name for name in self.slices if name.startswith(APPENDED_PREFIX)][
            :-1
        ]
        return (
            self.publish(
                self.draft(self.read(to_compact), to_compact[-1]), drop=to_compact
            )
            if len(to_compact) > 1
            else self
        )

    def superseded(self) -> list[str]:
        """List data folders that this version does not reference, left by older versions or interrupted jobs.

        The result includes in-progress writes, so call this only when no job is writing.
        """
        if not self.exists:
            return []
        referenced_folders = {
            path.split("/")[1] for path in self._version.slices.values()
        }
        data_path = self.folder / "data"
        return [
            str(data_path / name)
            for name in data_path.names()
            if name not in referenced_folders
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast the columns of ``df`` to the table schema. Column names must match."""
        if not self.exists:
            return df
        schema = StructType.fromJson(self._version.schema)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{self.folder} has the columns {schema.names}, not {df.columns}"
            )
        return df.to(schema.toNullable())

    def _read(self, paths: Collection[str], schema: StructType) -> DataFrame:
        return read_files(
            self._spark,
            [self.folder / path for path in paths],
            schema,
            self.file_format,
        )

    def _version_file(self, number: int) -> StoragePath:
        return self.folder / f"_versions/{number:010d}.json"

    def _latest_version(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids listing them all."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._version_file(number).exists(),
        )
        return (
            _Version(**self._version_file(latest).read_json()) if latest else _Version()
        )
