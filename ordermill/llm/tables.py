"""Helpers for reading corpus tables and locating tokenizer files.

=============  ==================================================
documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic (0 or 1), for some documents
embeddings     vec_id, embedding (array of floats), label
pages          page_id, url, html
conversations  conv_id, turn (from 0), role, text
=============  ==================================================
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Folder = str | os.PathLike

ROW_GROUP_BYTES = 128 * 2**20
LEAST_TASK_BYTES = 2**20


def read_corpus(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which can be a single file or a directory.

    A single small file is repartitioned because it probably has one row group and would be processed by one core.
    """
    df = spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")
    if len(df.inputFiles()) == 1:
        (file_size,) = df.select("_metadata.file_size").first() or (0,)
        if 2 * LEAST_TASK_BYTES <= file_size <= ROW_GROUP_BYTES:
            return df.repartition(
                min(
                    file_size // LEAST_TASK_BYTES, spark.sparkContext.defaultParallelism
                )
            )
    return df


def tokenizer_file(name: str, folder: Folder | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs access."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
