"""Feed of sample order lines for sales to follow up one day after the order is placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from ordermill.defaults import NOW
from ordermill.functions.dates import TimestampLike, days_before, timestamp_literal
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_table

FEED_START = "2018-02-16"
WAIT_DAYS = 1
SAMPLE_DOORS = "99-SDR"

OLDEST_FIRST = ["header_create_date", "order_id"]
ADDRESS_FIELDS = [
    "first_name",
    "last_name",
    "address",
    "apt_suite",
    "city",
    "state",
    "zip",
]


def read_samples_created_between(
    spark: SparkSession, source: Source, since: TimestampLike, before: TimestampLike
) -> DataFrame:
    """Read sample orders created between ``since`` (inclusive) and ``before`` (exclusive)."""
    create_date = col("create_date")
    return read_table(spark, source, "sample_orders").filter(
        (create_date >= timestamp_literal(since))
        & (create_date < timestamp_literal(before))
    )


def build_sample_lines(
    spark: SparkSession,
    source: Source,
    since: TimestampLike,
    before: TimestampLike,
    excluded_prefix: str | None = None,
) -> DataFrame:
    """Build unsorted feed rows for orders created between ``since`` (inclusive) and ``before`` (exclusive).

    Order totals are repeated on each line and still include any lines that were filtered out.
    """
    lines = (
        read_samples_created_between(spark, source, since, before)
        .withColumn("line", explode("details"))
        .filter(col("line").isNotNull())
    )
    if excluded_prefix is not None:
        lines = lines.filter(~col("line.sku").startswith(excluded_prefix))
    null_string = lit(None).cast("string")
    return lines.select(
        lit("Web").alias("source"),
        "line.id",
        "order_id",
        "line.line_number",
        "line.sku",
        null_string.alias("style"),
        null_string.alias("finish"),
        "line.part_category",
        "line.quantity",
        "line.price",
        "line.create_date",
        col("create_date").alias("header_create_date"),
        "update_date",
        col("order_id").alias("header_order_id"),
        "email",
        "phone",
        "alt_phone",
        *[
            f"{address_type}_{field}"
            for address_type in ("bill", "ship")
            for field in ADDRESS_FIELDS
        ],
        "total_price",
        "tax",
        "freight_cost",
        "discount_total",
    )


def due_sample_lines(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = FEED_START,
    now: TimestampLike = NOW,
    excluded_prefix: str | None = None,
) -> DataFrame:
    """Return feed rows for orders created on or after ``since`` that are more than a day old, oldest first."""
    lines = build_sample_lines(
        spark, source, since, days_before(now, WAIT_DAYS), excluded_prefix
    )
    return lines.orderBy(OLDEST_FIRST)


def sample_order_feed(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = FEED_START,
    now: TimestampLike = NOW,
    excluded_prefix: str | None = None,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the due sample lines with contact, billing, shipping and total columns, then read them back.

    Setting ``excluded_prefix`` filters out SKUs with that prefix, as well as lines with a null SKU.
    """
    feed = due_sample_lines(
        spark, source, since=since, now=now, excluded_prefix=excluded_prefix
    )
    return (
        Export(spark, output, "sample-feed")
        .replace(feed, file_format)
        .orderBy(OLDEST_FIRST)
    )


def sample_feed_excluding_skus(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = FEED_START,
    now: TimestampLike = NOW,
    excluded_prefix: str = SAMPLE_DOORS,
) -> DataFrame:
    """Return the sample feed rows, excluding SKUs that start with ``excluded_prefix`` (sample doors by default)."""
    return due_sample_lines(
        spark, source, since=since, now=now, excluded_prefix=excluded_prefix
    )
