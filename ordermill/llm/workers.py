"""Distribute this package to executors and wrap Python functions as Arrow UDFs."""

from __future__ import annotations

import functools
import io
import uuid
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermill.sources.scratch import resolve_output_folder

PACKAGE_DIR = Path(__file__).resolve().parent.parent

# Processing a batch uses many times its size in memory, so stay well below Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

ColumnFunction = Callable[..., Column]

_shipped_to: set[SparkContext] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on Python workers and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    # A package loaded from an archive was submitted with --py-files and is already on the executors.
    if spark.sparkContext not in _shipped_to and PACKAGE_DIR.is_dir():
        spark.sparkContext.addPyFile(
            write_shared_file(spark, _library_archive(), ".zip")
        )
        _shipped_to.add(spark.sparkContext)


@functools.cache
def _library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def write_shared_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Write a uniquely named file to shared storage, so executors that start later can also fetch it."""
    path = resolve_output_folder(spark, None, "files") / f"{uuid.uuid4().hex}{suffix}"
    path.create(content)
    return path.qualified


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> ColumnFunction:
    """Create a UDF that calls ``func`` once per batch, with one Arrow array per argument."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> ColumnFunction:
    """Create a UDF that calls ``func`` once per row, intended for large rows such as documents.

    Rows are still transferred in Arrow batches, but are converted to Python values one at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @functools.wraps(func)
    def apply_per_row(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return make_batch_udf(spark, apply_per_row, return_type)
