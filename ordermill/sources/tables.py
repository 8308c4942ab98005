"""Resolve, read and validate the input tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from ordermill.sources.paths import StoragePath
from ordermill.sources.schemas import SCHEMAS

ERP_TABLES = frozenset({"sales_details", "fiscal_calendar"})
CRM_TABLES = frozenset({"funnel_facts"})
CATALOG_PREFIX = "catalog:"


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Locations:
    """Source configuration for input tables stored in multiple locations.

    A location is a folder containing ``<table>.parquet`` (a file or a folder of files), or
    ``catalog:<database>`` for tables in Spark's catalog.

    Attributes:
        web: location of the web shop tables.
        erp: location of the ERP lines and the fiscal calendar; defaults to ``web``.
        crm: location of the CRM records; defaults to ``web``.
        tables: per-table overrides, each a path, ``catalog:<table>`` or a DataFrame.
        checked: whether to validate each table against its declared schema on read.
    """

    web: str | None = None
    erp: str | None = None
    crm: str | None = None
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)
    checked: bool = False

    def find(self, table: str) -> str | DataFrame:
        if table in self.tables:
            return self.tables[table]
        root = (
            (table in ERP_TABLES and self.erp)
            or (table in CRM_TABLES and self.crm)
            or self.web
        )
        if root is None:
            raise InputError(f"no location is given for {table}")
        root = str(root)
        return (
            f"{root}.{table}"
            if root.startswith(CATALOG_PREFIX)
            else f"{root.rstrip('/')}/{table}.parquet"
        )


Source = str | os.PathLike | Locations


def _to_locations(source: Source) -> Locations:
    return source if isinstance(source, Locations) else Locations(str(source))


def with_table_overrides(source: Source, **tables: str | DataFrame) -> Locations:
    """Return a copy of ``source`` with the given per-table overrides."""
    return replace(
        _to_locations(source), tables={**_to_locations(source).tables, **tables}
    )


def _resolve_table(source: Source, table: str) -> str | DataFrame:
    resolved = _to_locations(source).find(table)
    return resolved if isinstance(resolved, DataFrame) else str(resolved)


def _open(
    spark: SparkSession, source: Source, table: str, reader: DataFrameReader
) -> DataFrame:
    resolved = _resolve_table(source, table)
    if isinstance(resolved, DataFrame):
        return resolved
    try:
        return (
            spark.table(resolved.removeprefix(CATALOG_PREFIX))
            if resolved.startswith(CATALOG_PREFIX)
            else reader.parquet(resolved)
        )
    except AnalysisException as error:
        raise InputError(
            f"{table} cannot be read from {resolved} ({error.getCondition()})"
        ) from error


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    if _to_locations(source).checked:
        check_tables(spark, source, [table])
    schema = SCHEMAS[table]
    df = _open(spark, source, table, spark.read.schema(schema))
    return df if df.columns == schema.names else df.select(schema.names)


def read_codes(spark: SparkSession, source: Source, kind: str) -> DataFrame:
    """Read one lookup table from ``setup_codes``, such as ``category`` or ``branch``."""
    return read_table(spark, source, "setup_codes").filter(col("kind") == kind)


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream. A streaming DataFrame is passed through."""
    resolved = _resolve_table(source, table)
    schema = SCHEMAS[table]
    if isinstance(resolved, DataFrame):
        if not resolved.isStreaming:
            raise InputError(f"{table} is given as a DataFrame that is not a stream")
        return resolved.select(schema.names)
    # A folder with no files yet has no schema to validate.
    if _to_locations(source).checked and (
        resolved.startswith(CATALOG_PREFIX) or StoragePath(spark, resolved).names()
    ):
        check_tables(spark, source, [table])
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files over a week older than the newest one, which would drop backfilled data.
    reader = reader.option("maxFileAge", "36500d")
    if resolved.startswith(CATALOG_PREFIX):
        return reader.table(resolved.removeprefix(CATALOG_PREFIX)).select(schema.names)
    if StoragePath(spark, resolved).is_file():
        # A file stream requires a folder or a glob, so wrap a single file in a glob that matches only it.
        folder, slash, name = resolved.rpartition("/")
        resolved = f"{folder}{slash}{{{name}}}"
    return reader.schema(schema).parquet(resolved)


def check_tables(spark: SparkSession, source: Source, tables: Iterable[str]) -> None:
    """Raise a single ``InputError`` listing any missing tables, missing columns and type mismatches.

    Reading with a declared schema silently fills missing columns with nulls, so jobs with downstream
    consumers should call this or use ``checked`` locations. Only metadata is read. Extra columns are allowed.
    """
    errors = [
        error for table in tables for error in _find_schema_errors(spark, source, table)
    ]
    if errors:
        raise InputError("; ".join(errors))


def _find_schema_errors(spark: SparkSession, source: Source, table: str) -> list[str]:
    try:
        actual_types = dict(_open(spark, source, table, spark.read).dtypes)
    except InputError as error:
        return [str(error)]
    expected_types = {
        column.name: column.dataType.simpleString() for column in SCHEMAS[table]
    }
    return [
        f"{table}.{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
