"""Scratch storage shared by all executors."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.sources.paths import StoragePath

Output = str | os.PathLike | StoragePath | None


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="ordermill-")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


def resolve_output_folder(
    spark: SparkSession, output: Output, job_name: str
) -> StoragePath:
    """Return the job's output folder: ``output`` if given, otherwise a unique path in scratch storage."""
    if output is not None:
        return StoragePath(spark, output)
    return StoragePath(spark, get_shared_root(spark)) / f"{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also
    gives the optimizer accurate size statistics and enables column pruning. A task reads a whole row group
    at a time, so ``row_group_bytes`` limits its memory usage when rows are large.
    """
    folder = str(resolve_output_folder(rows.sparkSession, None, "step"))
    # By default, Parquet buffers 100 rows before its first size check.
    row_group_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size.row.check.min": 1,
    }
    rows.write.options(**(row_group_options if row_group_bytes else {})).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get
