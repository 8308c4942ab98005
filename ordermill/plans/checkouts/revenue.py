"""Daily web revenue and related data quality checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from ordermill.defaults import NOW
from ordermill.functions.dates import TimestampLike, days_before, timestamp_literal
from ordermill.functions.money import CHARGES, checkout_total, total_of_sums
from ordermill.operators.ordered import with_previous_row
from ordermill.sources.tables import Source, read_table


def order_day() -> Column:
    """Return the calendar date of a checkout."""
    return col("create_date").cast("date").alias("order_day")


def read_checkouts_since(
    spark: SparkSession, source: Source, since: TimestampLike
) -> DataFrame:
    """Read the checkouts created at or after ``since``."""
    return read_table(spark, source, "sold_orders").filter(
        col("create_date") >= timestamp_literal(since)
    )


def daily_web_order_total(
    spark: SparkSession,
    source: Source,
    *,
    now: TimestampLike = NOW,
    days: int = 1,
    null_as_zero: bool = False,
) -> DataFrame:
    """Sum web revenue per calendar day over a lookback of ``days`` 24-hour periods, newest first.

    The oldest day is partial, and checkouts dated after ``now`` are included. A day's total is null if any
    of the eight amount columns is entirely null that day, unless ``null_as_zero`` is set.
    """
    return (
        read_checkouts_since(spark, source, days_before(now, days))
        .groupBy(order_day())
        .agg(total_of_sums(null_as_zero=null_as_zero).alias("web_order_daily_total"))
        .orderBy(desc("order_day"))
    )


def order_total_definitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue under all three definitions in use, to explain discrepancies between reports.

    ``incomplete`` counts the checkouts with a null amount, which ``total_of_rows`` excludes entirely.
    """
    return (
        read_table(spark, source, "sold_orders")
        .withColumn("total", checkout_total())
        .groupBy(order_day())
        .agg(
            count("*").alias("checkouts"),
            count_if(col("total").isNull()).alias("incomplete"),
            F.sum("total").alias("total_of_rows"),
            total_of_sums().alias("total_of_sums"),
            total_of_sums(CHARGES).alias("six_term_total"),
        )
    )


def duplicate_checkouts(
    spark: SparkSession, source: Source, *, within_seconds: int = 300
) -> DataFrame:
    """Find likely duplicate submissions of the same cart, which inflate revenue.

    A checkout is flagged if the user's previous checkout at the same price is at most ``within_seconds`` earlier.
    """
    partition_keys = ["user_id", "total_price"]
    sort_keys = ["create_date", "sold_order_id"]
    checkouts = (
        read_table(spark, source, "sold_orders")
        .select(*partition_keys, *sort_keys)
        .dropna()
    )
    return (
        with_previous_row(checkouts, partition_keys, sort_keys, "previous")
        .filter(
            col("create_date") - col("previous.create_date")
            <= timedelta(seconds=within_seconds)
        )
        .select(
            "sold_order_id",
            col("previous.sold_order_id").alias("previous_sold_order_id"),
            *partition_keys,
            "create_date",
        )
    )
