r"""CSV with one record per line, so files are splittable and a malformed record does not affect others.

Within a value, a line feed is escaped as ``\n``, a carriage return as ``\r`` and a backslash as ``\\``. Quotes
are doubled, null is an empty field and an empty string is ``""``. Each file starts with a header row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, replace, split, when
from pyspark.sql.types import StringType, StructType

from ordermill.sources.formats import READ_OPTIONS, write_files
from ordermill.sources.paths import StoragePath

RAW_RECORD = "raw_record"

# Omitting these two options lets Spark split files across tasks and accept any line ending.
_SINGLE_LINE_OPTIONS = {
    name: value
    for name, value in READ_OPTIONS["csv"].items()
    if name not in ("multiLine", "lineSep")
}


def _replaced(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _escape(text: Column) -> Column:
    return _replaced(text, {"\\": r"\\", "\n": r"\n", "\r": r"\r"})


def _unescape(text: Column) -> Column:
    parts = split(text, r"\\\\")
    unescaped_parts = F.transform(
        parts, lambda part: _replaced(part, {r"\n": "\n", r"\r": "\r"})
    )
    return when(text.contains("\\"), array_join(unescaped_parts, "\\")).otherwise(text)


def _map_string_columns(
    schema: StructType, transform: Callable[[Column], Column]
) -> dict[str, Column]:
    return {
        column.name: transform(col(column.name))
        for column in schema
        if column.dataType == StringType()
    }


def write_line_csv(df: DataFrame, folder: str | StoragePath) -> int:
    """Write ``df`` to a folder that must not already exist and return the row count."""
    return write_files(
        df.withColumns(_map_string_columns(df.schema, _escape)), folder, "csv"
    )


def read_line_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one row per record. Records that do not match the schema keep their original line in ``raw_record``."""
    reader = spark.read.schema(StructType(list(schema)).add(RAW_RECORD, StringType()))
    records = reader.options(
        **_SINGLE_LINE_OPTIONS, columnNameOfCorruptRecord=RAW_RECORD
    ).csv(path)
    return records.withColumns(_map_string_columns(schema, _unescape))


def count_records(spark: SparkSession, path: str, column_names: Sequence[str]) -> int:
    """Count lines without the CSV parser, excluding blank lines and headers matching ``column_names``."""
    line = col("value")
    is_header = replace(line, lit('"')) == ",".join(column_names)
    return (
        spark.read.text(path).filter(line.rlike(r"[^\x00-\x20]") & ~is_header).count()
    )
