"""Resend selected orders to the ERP."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ordermill.functions.codes import APPROVED
from ordermill.functions.money import or_zero
from ordermill.operators.joins import skew_join
from ordermill.plans.fulfilment.feed import (
    FEED_INPUTS,
    OrderIds,
    get_requested_order_ids,
)
from ordermill.plans.fulfilment.transfer import (
    is_staged,
    transfer_approved_orders,
    read_pending_rows,
)
from ordermill.sources.export import Export
from ordermill.sources.outbox import check_name
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import InputError, Source, check_tables, read_table


def find_orders_missing_in_erp(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of web orders that have an ERP order number but no matching lines in the ERP."""
    erp_order_numbers = (
        read_table(spark, source, "sales_details").select("order_number").distinct()
    )
    numbered_orders = read_table(spark, source, "web_orders").filter(
        col("order_number").isNotNull()
    )
    return skew_join(
        numbered_orders, erp_order_numbers, "order_number", "left_anti"
    ).select("order_id")


def resend_orders(
    spark: SparkSession,
    source: Source,
    *,
    order_ids: OrderIds,
    request: str,
    output: Output = None,
    file_format: str = "parquet",
    parts: int = 4,
    max_parts: int | None = None,
    comments_on_main_lines: bool = False,
    route_carriers: bool = False,
) -> DataFrame:
    """Resend the feed for the given orders and reconcile each order against the delivered files.

    ``request`` identifies the request, e.g. by ticket number. Each request is a separate transfer in
    ``<output>/resend-<request>``, so earlier deliveries are unaffected. A new name sends the current state of the
    orders, even if they were sent before. Reusing a name resumes that request idempotently; it is rejected if the
    options differ or ids are added.

    The outcome is unknown (no such order), not_approved, no_lines (no eligible lines) or resent, as of the time
    the request was staged. If ``max_parts`` stops a run early, pending orders have the outcome waiting.
    """
    check_tables(spark, source, FEED_INPUTS)
    folder = (
        resolve_output_folder(spark, output, "resent-orders")
        / f"resend-{check_name(request)}"
    )
    options = {
        "comments_on_main_lines": comments_on_main_lines,
        "route_carriers": route_carriers,
    }
    request_df = get_requested_order_ids(spark, order_ids).withColumns(
        {name: lit(value) for name, value in options.items()}
    )
    request_export = Export(spark, folder / "_request")
    if not is_staged(folder):
        is_approved = col("order_status").eqNullSafe(APPROVED).alias("is_approved")
        orders = read_table(spark, source, "web_orders").select("order_id", is_approved)
        request_export.replace(request_df.join(orders, "order_id", "left"))
    elif not request_df.subtract(
        request_export.read().select(request_df.columns)
    ).isEmpty():
        raise InputError(
            f"the request {request} was made for other orders or options; give this one a new name"
        )

    requested_orders = request_export.read()
    delivered_totals = transfer_approved_orders(
        spark,
        source,
        order_ids=requested_orders,
        output=folder,
        file_format=file_format,
        parts=parts,
        max_parts=max_parts,
        **options,
    )
    pending_orders = (
        read_pending_rows(spark, folder)
        .select("order_id", lit(True).alias("is_waiting"))
        .distinct()
    )
    outcome = (
        when(col("cart_lines").isNotNull(), "resent")
        .when(col("is_waiting"), "waiting")
        .when(col("is_approved"), "no_lines")
        .when(~col("is_approved"), "not_approved")
        .otherwise("unknown")
    )
    total_columns = [or_zero(name).alias(name) for name in ("cart_lines", "pieces")]
    reconciled = requested_orders.join(pending_orders, "order_id", "left").join(
        delivered_totals, "order_id", "left"
    )
    return reconciled.select("order_id", outcome.alias("outcome"), *total_columns)
