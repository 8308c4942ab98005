"""Skew-tolerant window calculations for groups of any size.

A window partitioned by user sends all rows of the most active user to one task. These operators split a
large group into range buckets of consecutive rows, evaluate the window per bucket, and carry a partial
aggregate from each bucket to the next. The result is identical to that of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.dates import descending_timestamp_key

ROWS_PER_STRETCH = 20_000
BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 100_000


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function paired with a function that merges two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


def with_preceding_aggregate(
    rows: DataFrame,
    group: list[str],
    order: list[Column],
    value: Column,
    agg: MergeableAggregate,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which aggregates ``value`` with ``agg`` over the preceding rows in the same group.

    ``order`` is ascending with nulls first and should be unique within a group, since tied rows stay in
    the same bucket. The first row of each group gets null. Null is treated as a regular group key.
    ``rows`` is scanned three times, so it must be deterministic and should contain only the required columns.
    """
    keyed = rows.withColumns(
        {"_group": struct(*group), "_order": struct(*order), "_value": value}
    )
    bucketed = _with_range_bucket(keyed)

    def aggregate_preceding(
        column: str, partition_cols: list[str], order_col: str
    ) -> Column:
        # A leading hash lets the sort distinguish window partitions without comparing structs.
        window = Window.partitionBy(xxhash64(*partition_cols), *partition_cols).orderBy(
            order_col
        )
        return agg.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Only split groups carry a value between buckets, so there are at most two rows per boundary.
    prefix_aggs = (
        bucketed.filter(col("_is_cut"))
        .groupBy("_group", "_stretch")
        .agg(agg.aggregate("_value").alias("_value"))
        .select(
            "_group",
            "_stretch",
            aggregate_preceding("_value", ["_group"], "_stretch").alias("_carried"),
        )
    )
    return (
        bucketed.withColumn(
            "_within", aggregate_preceding("_value", ["_group", "_stretch"], "_order")
        )
        .join(broadcast(prefix_aggs), ["_group", "_stretch"], "left")
        .select(
            *rows.columns,
            agg.combine(col("_carried"), col("_within")).alias(output_col),
        )
    )


def _with_range_bucket(keyed: DataFrame) -> DataFrame:
    """Assign each row a bucket index: the number of its group's boundaries that precede it.

    Boundaries are rows sampled by a hash of their content, so each group gets boundaries in proportion to
    its size regardless of its value distribution, and a retried task picks the same ones. The boundary
    count is capped to limit the broadcast size. Their positions affect only load balancing.
    """
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_boundaries = min(BOUNDARIES_PER_PARTITION * num_partitions, MAX_BOUNDARIES)
    boundaries = (
        keyed.select("_group", "_order", xxhash64("_group", "_order").alias("_draw"))
        .filter(col("_draw") % ROWS_PER_STRETCH == 0)
        .orderBy("_draw", "_group", "_order")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(sort_array(collect_list("_order")).alias("_cuts"))
    )
    bucketed = keyed.join(broadcast(boundaries), "_group", "left").withColumn(
        "_stretch", lit(0)
    )
    # Unroll the binary search so it runs in generated code, which reads the boundaries without copying them.
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = get("_cuts", col("_stretch") + (2**bit - 1)) < col("_order")
        bucketed = bucketed.withColumn(
            "_stretch", col("_stretch") + when(is_past_boundary, 2**bit).otherwise(0)
        )
    bucketed = bucketed.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
    # The optimizer traces a join key through every projection, which takes exponential time.
    # Tracing stops at a generator, so this single-element explode acts as an optimization barrier.
    return bucketed.withColumn("_stretch", explode(array("_stretch")))


def with_row_number(
    rows: DataFrame, group: list[str], order: list[Column], output_col: str
) -> DataFrame:
    """Add a 64-bit ``row_number`` within each group, starting at 1."""
    counted = with_preceding_aggregate(rows, group, order, lit(1), SUM, output_col)
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_previous_row(
    rows: DataFrame, group: list[str], order: list[str], output_col: str
) -> DataFrame:
    """Add a struct of the previous row's ``order`` columns, equivalent to ``lag``."""
    return with_preceding_aggregate(
        rows, group, [col(column) for column in order], struct(*order), MAX, output_col
    )


def with_next_event(
    rows: DataFrame, events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add a struct of the first event with the same key at or after each row's time (a forward as-of join).

    Both DataFrames must have the ``key`` and ``time_col`` columns. Ties between events are broken by their
    remaining columns. A null key or time never matches. To avoid a per-key cross join, rows and events are
    unioned and ordered by descending time, and each row takes the minimum preceding event.
    """
    is_joinable = col(key).isNotNull() & col(time_col).isNotNull()
    payload_cols = [
        column for column in events.columns if column not in (key, time_col)
    ]
    timeline = rows.withColumn("_key", when(is_joinable, col(key))).unionByName(
        events.filter(is_joinable).select(
            col(key).alias("_key"),
            time_col,
            struct(time_col, *payload_cols).alias("_event"),
        ),
        allowMissingColumns=True,
    )
    order = [
        descending_timestamp_key(col(time_col)),
        col("_event").isNull(),
        xxhash64(*timeline.columns),
    ]
    aggregated = with_preceding_aggregate(
        timeline, ["_key"], order, col("_event"), MIN, output_col
    )
    return aggregated.filter(col("_event").isNull()).select(*rows.columns, output_col)
