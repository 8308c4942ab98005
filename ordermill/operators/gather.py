"""Co-locate rows by key so that several steps can reuse one shuffle and one sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, row_number


def split_hot_keys(
    df: DataFrame, *key_cols: str, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows, repartitioned by ``key_cols``, and hot-key rows, which are not shuffled.

    A key is hot if it has more rows than the average shuffle partition, so there are always fewer hot keys than
    partitions. Process hot-key rows with aggregations, which combine them and distribute the work. If there are
    no hot keys, the optimizer knows the second DataFrame is empty and prunes all operations on it.

    Keys are counted eagerly with a scan of the key columns. Pass ``counted`` to count a cheaper DataFrame instead,
    such as a join input; the counts only determine which output a key goes to. As in a shuffle, keys are compared
    by hash and null is treated as a regular key. ``df`` must be deterministic.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        (df if counted is None else counted)
        .groupBy(F.hash(*key_cols).alias("hash"))
        .count()
    )
    threshold = key_counts.select(F.sum("count") / num_partitions).scalar()
    is_hot = F.hash(*key_cols).isin(
        [row["hash"] for row in key_counts.filter(col("count") > threshold).collect()]
    )
    return df.filter(~is_hot).repartition(*key_cols), df.filter(is_hot)


def is_first_occurrence(window: WindowSpec) -> Column:
    """Flag exactly one row in each set of ties in the window ordering. Nulls compare as equal."""
    return row_number().over(window) == rank().over(window)
