"""File readers and writers configured for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ordermill.sources.paths import StoragePath

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Escape quotes by doubling them, and preserve whitespace and embedded line breaks.
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_OPTIONS,
}

# CSV stores null as an empty field and an empty string as "". Spark reads both as null unless nullValue
# is overridden, so it is set to a sentinel of Unicode noncharacters that are never written.
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\ufdd0\ufdd1"},
}


class ControlTotalError(RuntimeError):
    """Raised when the control totals of the data written and the data read do not match."""


def check_format(file_format: str) -> str:
    if file_format not in WRITE_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {', '.join(WRITE_OPTIONS)}"
        )
    return file_format


def write_files(
    df: DataFrame,
    folder: str | StoragePath,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` to a folder that must not already exist and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
        list(partition_by)
    )
    writer.format(check_format(file_format)).options(**WRITE_OPTIONS[file_format]).save(
        str(folder)
    )
    return observation.get["rows"]


def read_files(
    spark: SparkSession,
    folders: Sequence[str | StoragePath],
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``folders`` with an explicit schema. Return an empty DataFrame if no folders are given."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.format(check_format(file_format)).schema(schema)
    return reader.options(**{**READ_OPTIONS[file_format], **options}).load(
        [str(path) for path in folders]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .limit(0)
        .select([lit(None).cast(c.dataType).alias(c.name) for c in schema])
    )
