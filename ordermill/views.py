"""Register input tables and reports as temporary views for ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, explode

from ordermill.defaults import NOW
from ordermill.functions.dates import TimestampLike, to_moment
from ordermill.jobs import JOBS, get_as_of_arguments
from ordermill.sources.schemas import KEYS, SCHEMAS
from ordermill.sources.tables import Source, read_table

# Views that flatten array columns: view name -> (table, array column, element alias or None for structs).
ARRAY_VIEWS = {
    "order_addresses": ("web_orders", "addresses", None),
    "item_segments": ("cart_items", "segments", None),
    "item_instructions": ("cart_items", "instructions", None),
    "card_payments": ("sold_orders", "cards", None),
    "sample_order_lines": ("sample_orders", "details", None),
    "customer_ship_tos": ("customer_accounts", "ship_to_numbers", "ship_to_number"),
    "product_categories": ("products", "category_ids", "category_id"),
}
TABLE_VIEWS = (*SCHEMAS, *ARRAY_VIEWS)


def _explode_array_column(
    spark: SparkSession,
    source: Source,
    table: str,
    column: str,
    element_alias: str | None,
) -> DataFrame:
    """Return one row per non-null array element, with the key columns of its parent row."""
    exploded_df = read_table(spark, source, table).withColumn(
        "element", explode(array_compact(column))
    )
    return exploded_df.select(
        *KEYS[table],
        col("element").alias(element_alias) if element_alias else "element.*",
    )


def create_views(
    spark: SparkSession,
    source: Source,
    names: Iterable[str] = TABLE_VIEWS,
    now: TimestampLike = NOW,
) -> None:
    """Create a temp view for each named table, flattened array or report (run as of ``now`` with default parameters)."""
    for name in names:
        if name in SCHEMAS:
            df = read_table(spark, source, name)
        elif name in ARRAY_VIEWS:
            df = _explode_array_column(spark, source, *ARRAY_VIEWS[name])
        elif name in JOBS:
            df = JOBS[name](
                spark, source, **get_as_of_arguments(JOBS[name], to_moment(now))
            )
        else:
            raise ValueError(f"{name!r} is neither a table nor a report")
        df.createOrReplaceTempView(name)
