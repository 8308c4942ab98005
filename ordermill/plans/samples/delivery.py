"""Incremental delivery of the sample feed, so that sales receives each line exactly once.

Each run writes its own folder, with a receipt that records the creation-time watermark. Orders can
arrive long after they were created, so each run also checks for late-arriving orders that are older
than the watermark and have not been delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill.defaults import NOW
from ordermill.functions.dates import TimestampLike, days_before, coerce_date, to_moment
from ordermill.plans.samples.feed import (
    FEED_START,
    WAIT_DAYS,
    build_sample_lines,
    read_samples_created_between,
)
from ordermill.sources.outbox import Outbox
from ordermill.sources.schemas import LONG, make_struct
from ordermill.sources.scratch import Output, materialize, resolve_output_folder
from ordermill.sources.tables import Source, with_table_overrides

WEEKLY_RUNS = tuple(days_before(NOW, days) for days in (21, 14, 7, 0))
DELIVERY_COLUMNS = [
    "run_date",
    "order_id",
    "header_create_date",
    "email",
    "id",
    "line_number",
    "sku",
    "quantity",
    "price",
]


def _get_delivery_watermark(outbox: Outbox) -> datetime | None:
    runs = outbox.delivered()
    return to_moment(outbox.receipt(runs[-1])["delivered_before"]) if runs else None


def _get_undelivered_lines(
    spark: SparkSession,
    source: Source,
    outbox: Outbox,
    since: TimestampLike,
    now: TimestampLike,
) -> DataFrame:
    """Return the due lines of undelivered orders. Previous deliveries are matched on order id only."""
    cutoff = days_before(now, WAIT_DAYS)
    due_orders = read_samples_created_between(spark, source, since, cutoff)
    delivered_ids = outbox.read(make_struct(order_id=LONG)).distinct()
    # Materialize the ids so Spark knows this side is small and can avoid shuffling full order rows in the join.
    pending_ids = materialize(
        due_orders.select("order_id").join(delivered_ids, "order_id", "left_anti")
    )
    pending_source = with_table_overrides(
        source, sample_orders=due_orders.join(pending_ids, "order_id", "left_semi")
    )
    return build_sample_lines(spark, pending_source, since, cutoff).withColumn(
        "run_date", lit(coerce_date(now))
    )


def deliver_new_samples(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = FEED_START,
    now: TimestampLike = NOW,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Deliver the due sample lines that no earlier run has delivered, and return all deliveries so far.

    The run is a no-op unless ``now`` is later than that of the last completed run. Late-arriving orders
    are delivered by the next run, regardless of the delay.
    """
    outbox = Outbox(
        spark, resolve_output_folder(spark, output, "sample-deliveries"), file_format
    )
    watermark = _get_delivery_watermark(outbox)
    cutoff = days_before(now, WAIT_DAYS)
    lines = _get_undelivered_lines(spark, source, outbox, since, now)
    if watermark is None or cutoff > watermark:
        staging_path, row_count = outbox.pack(lines)
        run_name = f"run={to_moment(now):%Y%m%dT%H%M%S.%f}"
        outbox.send(
            staging_path, run_name, rows=row_count, delivered_before=cutoff.isoformat()
        )
    return outbox.read(lines.schema)


def sample_feed_incremental(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = FEED_START,
    runs: Sequence[TimestampLike] = WEEKLY_RUNS,
    stopped_run: int = 3,
    output: Output = None,
) -> DataFrame:
    """Simulate failure recovery over a series of feed runs, and return the delivered lines with their run date.

    Run number ``stopped_run`` (1-based) is aborted after staging its files and then retried.
    """
    if not runs:
        raise ValueError("give the moment of at least one run")
    outbox = Outbox(spark, resolve_output_folder(spark, output, "sample-deliveries"))
    for run_number, run_time in enumerate(runs, start=1):
        if run_number == stopped_run:
            outbox.pack(_get_undelivered_lines(spark, source, outbox, since, run_time))
        delivered_lines = deliver_new_samples(
            spark, source, since=since, now=run_time, output=outbox.folder
        )
    return delivered_lines.select(DELIVERY_COLUMNS)
