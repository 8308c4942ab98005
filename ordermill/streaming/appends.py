"""Append-only streams: the bookings ledger and the account managers' checkout list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.codes import TRADE_CUSTOMER
from ordermill.functions.money import checkout_total
from ordermill.plans.bookings.ledger import ENTRY_COLUMNS, build_ledger_entries
from ordermill.plans.checkouts.trade import read_customers_by_type
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source, stream_table
from ordermill.streaming.repeats import deduplicate_stream
from ordermill.streaming.runner import (
    FILES_PER_BATCH,
    StreamRun,
    get_large_state_settings,
)


def stream_booked_ledger(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append deduplicated bookings and reversals to the ledger as ERP lines arrive.

    A duplicate line may arrive at any time, so the state store retains every entry and is kept on disk.
    Each batch adds one folder of plain files to ``<output>/result`` without modifying existing folders.
    """
    lines = stream_table(spark, source, "sales_details", files_per_batch)
    run = StreamRun(
        spark,
        resolve_output_folder(spark, output, "ledger-stream"),
        every,
        get_large_state_settings(spark),
    )
    return run.append_batches(
        deduplicate_stream(build_ledger_entries(lines).select(ENTRY_COLUMNS))
    )


def stream_pro_orders(
    spark: SparkSession,
    source: Source,
    *,
    customer_type: str = TRADE_CUSTOMER,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append trade customer checkouts as they arrive, enriched with the customer's account manager."""
    trade_checkouts = (
        stream_table(spark, source, "sold_orders", files_per_batch)
        .join(read_customers_by_type(spark, source, customer_type), "customer_number")
        .select(
            "sold_order_id",
            "order_name",
            "customer_number",
            "user_id",
            "create_date",
            checkout_total().alias("sold_order_total"),
            "account_manager",
            "account_manager_name",
        )
    )
    return StreamRun(
        spark, resolve_output_folder(spark, output, "trade-checkouts"), every
    ).append_to_files(trade_checkouts)
