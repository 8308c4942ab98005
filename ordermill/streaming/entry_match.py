"""Match the checkout stream against the stream of entered orders.

Spark's built-in stream-stream join is unsuitable: it needs a watermark to emit unmatched checkouts, which
drops late records, and it keeps all orders for a checkout in one task's state. Instead, earlier records
are partitioned by creation date, and each batch is joined only to the partitions that could contain a match.
Each batch's input records and matches are committed together in a dedicated folder.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, when

from ordermill.sources.formats import read_files, write_files
from ordermill.sources.outbox import Outbox
from ordermill.sources.paths import StoragePath
from ordermill.sources.schemas import AMOUNT, LONG, TIMESTAMP_NTZ, make_struct
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source, stream_table
from ordermill.streaming.runner import (
    FILES_PER_BATCH,
    StreamRun,
    format_batch_name,
    is_delivered,
)

ARRIVAL_SCHEMA = make_struct(
    sold_order_id=LONG, create_date=TIMESTAMP_NTZ, order_id=LONG, order_total=AMOUNT
)
MATCH_SCHEMA = make_struct(
    sold_order_id=LONG,
    order_id=LONG,
    sold_create_date=TIMESTAMP_NTZ,
    order_create_date=TIMESTAMP_NTZ,
    order_total=AMOUNT,
)


def _select_checkouts(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(col("order_id").isNull()).select(
        "sold_order_id", col("create_date").alias("sold_create_date")
    )


def _pairs(
    checkout_arrivals: DataFrame, order_arrivals: DataFrame, allowed: timedelta
) -> DataFrame:
    orders = order_arrivals.filter(col("order_id").isNotNull()).withColumnRenamed(
        "create_date", "order_create_date"
    )
    delay = col("order_create_date") - col("sold_create_date")
    return orders.join(_select_checkouts(checkout_arrivals), "sold_order_id").filter(
        delay.between(timedelta(0), allowed)
    )


def _partition_batch_by_day(
    spark: SparkSession, batch: StoragePath, days: StoragePath
) -> None:
    """Copy a committed batch's input records to ``<day>/<batch>``. On retry, days already copied are skipped."""
    arrivals = read_files(spark, [batch / "arrivals"], ARRIVAL_SCHEMA).withColumn(
        "day", col("create_date").cast("date")
    )
    staging_path = days / "_packing" / uuid.uuid4().hex
    write_files(arrivals.hint("rebalance", "day"), staging_path, partition_by=["day"])
    for day in staging_path.names():
        if not (days / day / batch.name).exists():
            (staging_path / day).move_to(days / day / batch.name)


def _filed_near(new: DataFrame, days: StoragePath, allowed: timedelta) -> DataFrame:
    """Read earlier records from the date partitions that could contain a match for a record in ``new``."""
    create_date = col("create_date")
    window_start = when(col("order_id").isNull(), create_date).otherwise(
        create_date - allowed
    )
    window_days = explode(
        sequence(window_start.cast("date"), (window_start + allowed).cast("date"))
    )
    candidate_days = (
        new.select(window_days.alias("day"))
        .distinct()
        .select(col("day").cast("string"))
        .collect()
    )
    folders = [
        folder for row in candidate_days if (folder := days / f"day={row.day}").exists()
    ]
    return read_files(
        new.sparkSession, folders, ARRIVAL_SCHEMA, recursiveFileLookup="true"
    )


def _store_batch(
    batch: DataFrame,
    batch_id: int,
    results: Outbox,
    days: StoragePath,
    allowed: timedelta,
) -> None:
    """Commit a batch with its new matches. Partitioning it by date is deferred until the next batch."""
    if is_delivered(results, batch_id):
        return
    spark = batch.sparkSession
    staging_path = results.packing / uuid.uuid4().hex
    arrival_count = write_files(batch, staging_path / "arrivals")
    new_df = read_files(spark, [staging_path / "arrivals"], ARRIVAL_SCHEMA)
    matches = _pairs(new_df, new_df, allowed)
    if batch_id > 0:
        _partition_batch_by_day(
            spark, results.folder / format_batch_name(batch_id - 1), days
        )
        history_df = _filed_near(new_df, days, allowed)
        matches = matches.unionByName(_pairs(new_df, history_df, allowed)).unionByName(
            _pairs(history_df, new_df, allowed)
        )
    results.send(
        staging_path,
        format_batch_name(batch_id),
        arrivals=arrival_count,
        matches=write_files(matches, staging_path / "matches"),
    )


def read_entry_matches(spark: SparkSession, folder: str | StoragePath) -> DataFrame:
    """Read the current results of the entry match job writing to ``folder``. The job may still be running.

    Returns one row per match with the outcome ``entered``, and one row with the outcome ``not_entered``
    for each checkout that is still unmatched.
    """
    results_path = StoragePath(spark, folder) / "result"
    batches = [results_path / name for name in results_path.names()]
    arrivals = read_files(
        spark, [batch / "arrivals" for batch in batches], ARRIVAL_SCHEMA
    )
    matches = read_files(spark, [batch / "matches" for batch in batches], MATCH_SCHEMA)
    outcome = when(col("order_id").isNull(), "not_entered").otherwise("entered")
    # Avoid an outer join: Spark cannot split skewed partitions on its nullable side, where a hot key would be.
    unmatched_checkouts = _select_checkouts(arrivals).join(
        matches.select("sold_order_id").distinct(), "sold_order_id", "left_anti"
    )
    return matches.unionByName(
        unmatched_checkouts, allowMissingColumns=True
    ).withColumn("outcome", outcome)


def stream_checkout_entry_match(
    spark: SparkSession,
    source: Source,
    *,
    within_hours: int = 24,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Match checkouts to the orders entered for them within ``within_hours``, regardless of arrival order.

    Returns the result of ``read_entry_matches`` once the run has ended.
    """
    match_columns = ["sold_order_id", "create_date"]
    max_delay = timedelta(hours=within_hours)
    checkouts = stream_table(spark, source, "sold_orders", files_per_batch).select(
        match_columns
    )
    orders = stream_table(spark, source, "web_orders", files_per_batch).select(
        ARRIVAL_SCHEMA.names
    )
    arrivals = checkouts.unionByName(orders, allowMissingColumns=True).dropna(
        subset=match_columns
    )
    folder = resolve_output_folder(spark, output, "entry-match")
    write_batch = partial(
        _store_batch,
        results=Outbox(spark, folder / "result"),
        days=folder / "days",
        allowed=max_delay,
    )
    StreamRun(spark, folder, every).for_each_batch(arrivals, write_batch)
    return read_entry_matches(spark, folder)
