"""A stored replica of the orders, updated from change batches that may arrive late or be replayed.

The table is range-partitioned by order ID, with each partition named after its lower bound. Oversized partitions
are split, so the partition count grows with the table and sizes stay bounded regardless of the ID distribution.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    from_json,
    get,
    lit,
    struct,
    when,
)

from ordermill.operators.ordered import with_row_number
from ordermill.sources.scratch import Output, materialize, resolve_output_folder
from ordermill.sources.stored import StoredTable

MIN_ORDER_ID = -(2**63)


def _find_range_start(lower_bounds: Collection[int]) -> Column:
    """Find the greatest lower bound less than or equal to ``order_id``, using binary search."""
    sorted_bounds = sorted({MIN_ORDER_ID, *lower_bounds})
    bounds_array = from_json(lit(str(sorted_bounds)), "array<long>")

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step) <= col("order_id"), index + step
        ).otherwise(index)

    steps = lit([2**bit for bit in reversed(range(len(sorted_bounds).bit_length()))])
    return get(bounds_array, aggregate(steps, lit(0), advance_index)).cast("string")


def _find_split_points(
    df: DataFrame, lower_bounds: Collection[int], rows_per_slice: int
) -> list[int]:
    """Return the order IDs that split ranges exceeding ``rows_per_slice`` into half-full ranges."""
    ids = df.select(_find_range_start(lower_bounds).alias("range"), "order_id")
    oversized_ranges = [
        row.range
        for row in ids.groupBy("range")
        .count()
        .filter(col("count") > rows_per_slice)
        .collect()
    ]
    if not oversized_ranges:
        return []
    ranked_ids = with_row_number(
        ids.filter(col("range").isin(oversized_ranges)).distinct(),
        ["range"],
        [col("order_id")],
        "place",
    )
    split_points = (
        ranked_ids.filter(col("place") % math.ceil(rows_per_slice / 2) == 0)
        .select("order_id")
        .dropna()
    )
    return [row.order_id for row in split_points.collect()]


def _get_latest_versions(changes: DataFrame) -> DataFrame:
    value_cols = [
        name for name in changes.columns if name not in ("order_id", "version")
    ]
    latest = changes.groupBy("order_id").agg(
        F.max(struct("version", *value_cols)).alias("latest")
    )
    return latest.select("order_id", "latest.*")


def merge_order_changes(
    spark: SparkSession,
    changes: DataFrame | str,
    *,
    output: Output = None,
    rows_per_slice: int = 100_000,
) -> DataFrame:
    """Upsert a change batch (a DataFrame or a Parquet path) into the stored orders and return the table.

    ``changes`` has ``order_id``, ``version`` and any other columns. Each order keeps all values of its
    highest version, including nulls, so the merge is idempotent and independent of batch order.
    Only affected partitions are rewritten. Each holds at most ``rows_per_slice`` orders,
    regardless of table size.
    """
    changes = (
        materialize(changes)
        if isinstance(changes, DataFrame)
        else spark.read.parquet(str(changes))
    )
    table = StoredTable(spark, resolve_output_folder(spark, output, "order-copy"))
    lower_bounds = [int(name) for name in table.slices]
    affected_partitions = (
        changes.agg(collect_set(_find_range_start(lower_bounds)).alias("touched"))
        .first()
        .touched
    )
    versions = (
        table.read(affected_partitions).unionByName(table.conform(changes))
        if table.exists
        else changes
    )
    draft = table.draft(
        _get_latest_versions(versions),
        _find_range_start(
            [*lower_bounds, *_find_split_points(versions, lower_bounds, rows_per_slice)]
        ),
    )
    return table.publish(draft, drop=affected_partitions).read()
