"""Join helpers for the two cases where Spark picks a poor join strategy.

All other joins are plain joins: Spark broadcasts a side that it measures as small, and otherwise
shuffles both sides and splits skewed partitions at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

BROADCAST_ROWS = 500_000


def reset_key_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Apply a no-op expression to ``key`` so that Spark no longer treats ``df`` as partitioned by it."""
    return df.withColumn(key, greatest(key, key))


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, keeping the join eligible for skew optimization.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle and
    no downstream step relies on its partitioning. A side that was just grouped or joined on the same key is
    not reshuffled, which would leave all rows of a hot key in one task. To prevent this, the partitioning
    is reset on both inputs and the output. A small lookup is still broadcast.
    """
    return reset_key_partitioning(
        reset_key_partitioning(df, key).join(
            reset_key_partitioning(lookup, key), key, how
        ),
        key,
    )


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates the size of a join as the product of its input sizes. Without the hint, it would shuffle
    an entire fact table to join it to a few thousand rows derived from two reference tables.
    """
    return broadcast(lookup) if lookup.count() <= max_rows else lookup
