"""Run the daily reports as a single restartable job."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ordermill.defaults import NOW
from ordermill.functions.dates import TimestampLike, timestamp_literal, to_moment
from ordermill.plans.checkouts.revenue import daily_web_order_total
from ordermill.plans.checkouts.trade import recent_pro_orders
from ordermill.plans.fulfilment.labels import label_orders
from ordermill.plans.samples.feed import due_sample_lines
from ordermill.sources.outbox import Outbox
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source, check_tables

log = logging.getLogger(__name__)

DAILY_REPORTS = {
    "daily_web_order_total": daily_web_order_total,
    "recent_pro_orders": recent_pro_orders,
    "label_orders": label_orders,
    "sample_order_feed": due_sample_lines,
}
DAILY_INPUTS = ["sold_orders", "customer_accounts", "web_orders", "sample_orders"]


def daily_report_run(
    spark: SparkSession,
    source: Source,
    *,
    now: TimestampLike = NOW,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the daily reports as of ``now`` and return the stored row count of each.

    Input schemas are validated before anything is written. The reports then run concurrently, and a
    failure in one does not block the others. Each is published atomically to
    ``<output>/<timestamp>/<report>``, and a rerun for the same timestamp skips those already published.
    """
    check_tables(spark, source, DAILY_INPUTS)
    folder = resolve_output_folder(spark, output, "daily-reports") / to_moment(
        now
    ).isoformat().replace(":", "")
    outbox = Outbox(spark, folder, file_format)
    published_reports = outbox.delivered()

    def run_report(name: str) -> DataFrame:
        report_df = DAILY_REPORTS[name](spark, source, now=now)
        if name in published_reports:
            log.info(
                "%s is already in %s with %d rows",
                name,
                folder,
                outbox.receipt(name)["rows"],
            )
        else:
            staged_report, row_count = outbox.pack(report_df)
            outbox.send(staged_report, name, rows=row_count)
        return outbox.read(report_df.schema, [name]).agg(
            lit(name).alias("report"),
            timestamp_literal(now).alias("as_of"),
            count("*").alias("row_count"),
        )

    with ThreadPoolExecutor(len(DAILY_REPORTS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_report), name)
            for name in DAILY_REPORTS
        ]
    return reduce(DataFrame.unionByName, (future.result() for future in futures))
