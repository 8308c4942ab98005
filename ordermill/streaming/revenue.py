"""Streaming web revenue aggregates. State holds one row per day or hour rather than per checkout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, sequence, window, year

from ordermill.functions.money import (
    ALL_TERMS,
    checkout_total,
    sum_amount,
    total_of_sums,
)
from ordermill.plans.checkouts.revenue import order_day
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source, stream_table
from ordermill.streaming.runner import (
    FILES_PER_BATCH,
    StreamRun,
    make_additive_merge,
    make_upsert_merge,
    get_small_state_settings,
)

ONE_HOUR = timedelta(hours=1)


def _stream_dated_checkouts(
    spark: SparkSession, source: Source, files_per_batch: int
) -> DataFrame:
    return stream_table(spark, source, "sold_orders", files_per_batch).filter(
        col("create_date").isNotNull()
    )


def stream_daily_web_order_total(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the checkout count and web revenue for each calendar day."""
    daily_totals_df = (
        _stream_dated_checkouts(spark, source, files_per_batch)
        .groupBy(order_day())
        .agg(
            count("*").alias("checkouts"),
            total_of_sums().alias("web_order_daily_total"),
        )
    )
    run = StreamRun(
        spark,
        resolve_output_folder(spark, output, "daily-totals"),
        every,
        get_small_state_settings(),
    )
    return run.merge_into_table(
        daily_totals_df, year("order_day"), make_upsert_merge(["order_day"])
    )


def _compute_window_increments(checkouts_df: DataFrame, hours: int) -> DataFrame:
    """Compute a batch's increments per sliding window. Pre-aggregates by hour to avoid exploding every checkout."""
    hourly_df = checkouts_df.groupBy(window("create_date", "1 hour").alias("hour")).agg(
        count("*").alias("checkouts"), sum_amount(checkout_total()).alias("revenue")
    )
    last_start = col("hour.start")
    window_starts = sequence(
        last_start - (hours - 1) * ONE_HOUR, last_start, lit(ONE_HOUR)
    )
    return hourly_df.withColumn("window_start", explode(window_starts)).select(
        "window_start",
        (col("window_start") + hours * ONE_HOUR).alias("window_end"),
        "checkouts",
        "revenue",
    )


def stream_rolling_order_total(
    spark: SparkSession,
    source: Source,
    *,
    hours: int = 24,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the checkout count and revenue for windows of length ``hours`` that slide hourly."""
    return StreamRun(
        spark,
        resolve_output_folder(spark, output, "rolling-totals"),
        every,
        get_small_state_settings(),
    ).merge_into_table(
        _stream_dated_checkouts(spark, source, files_per_batch).select(
            "create_date", *ALL_TERMS
        ),
        year("window_start"),
        make_additive_merge(["window_start", "window_end"]),
        summarize=lambda batch_df: _compute_window_increments(batch_df, hours),
    )
