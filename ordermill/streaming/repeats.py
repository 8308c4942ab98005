"""Streaming deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side first. In a stream, ``current_timestamp`` is the batch timestamp and is stable across
    retries, so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter(col("_is_new"))
        .drop("_is_new")
    )
