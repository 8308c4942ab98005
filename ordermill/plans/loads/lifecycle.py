"""Order lifecycle table: one record per entered order, with its milestones from first sample to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, datediff, lit, when

from ordermill.operators.joins import skew_join
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_table

# Stages before order entry, as timestamp column -> (order's foreign key, referenced table, referenced key).
PRE_ENTRY_STAGES = {
    "sampled_at": ("sample_order_id", "sample_orders", "order_id"),
    "quoted_at": ("quote_id", "quote_headers", "order_id"),
    "checked_out_at": ("sold_order_id", "sold_orders", "sold_order_id"),
}

# An order reaches a stage once the date column is populated on all of its non-cancelled ERP lines.
FULFILMENT_STAGES = {
    "shipped": "ship_date",
    "invoiced": "invoice_date",
    "delivered": "delivery_date",
}


def _get_erp_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booking time, stage timestamps and current stage of each web order that has ERP lines."""
    is_not_cancelled = col("cancel_date").isNull()
    stage_timestamps = {
        stage: when(
            count_if(is_not_cancelled & col(date_col).isNull()) == 0,
            F.max(when(is_not_cancelled, col(date_col))),
        )
        for stage, date_col in FULFILMENT_STAGES.items()
    }
    stages_desc = [
        when(stage_timestamps[stage].isNotNull(), stage)
        for stage in reversed(FULFILMENT_STAGES)
    ]
    return (
        read_table(spark, source, "sales_details")
        .filter(col("web_order_number").isNotNull())
        .groupBy(col("web_order_number").alias("order_id"))
        .agg(
            F.min("order_date").alias("booked_at"),
            *[
                timestamp.alias(f"{stage}_at")
                for stage, timestamp in stage_timestamps.items()
            ],
            coalesce(
                *stages_desc,
                when(bool_or(is_not_cancelled), "open").otherwise("cancelled"),
            ).alias("stage"),
        )
    )


def order_lifecycle_load(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each entered order's milestone timestamps, from sample to delivery, and its current stage.

    The other tables are aggregated to one row per join key first, so duplicates cannot cause join fan-out.
    The stage is not_booked for an order without ERP lines, and cancelled if all its lines are cancelled.
    """
    orders = read_table(spark, source, "web_orders").join(
        _get_erp_progress(spark, source), "order_id", "left"
    )
    for timestamp_col, (join_key, table, table_key) in PRE_ENTRY_STAGES.items():
        milestones = (
            read_table(spark, source, table)
            .groupBy(col(table_key).alias(join_key))
            .agg(F.min("create_date").alias(timestamp_col))
        )
        orders = skew_join(orders, milestones, join_key, "left")
    records = orders.select(
        "order_id",
        "order_status",
        *PRE_ENTRY_STAGES,
        col("create_date").alias("entered_at"),
        col("date_entered").alias("submitted_at"),
        "booked_at",
        *[f"{stage}_at" for stage in FULFILMENT_STAGES],
        coalesce("stage", lit("not_booked")).alias("stage"),
        datediff("delivered_at", "create_date").alias("days_to_deliver"),
    )
    return Export(spark, output, "order-lifecycle").replace(records, file_format)
