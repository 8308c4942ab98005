"""Reports that track the launch of a range of door styles.

The same style id is stored as ``179`` on a checkout and as ``STYLE179`` on an entered order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from ordermill.functions.codes import is_not_deleted
from ordermill.functions.money import checkout_total, or_zero, sum_amount
from ordermill.plans.checkouts.listings import IDENTIFYING_COLUMNS
from ordermill.sources.schemas import WEB_ORDERS, get_flat_columns
from ordermill.sources.tables import Source, read_table

NEW_STYLES = tuple(range(179, 199))


def _has_style(column: str, styles: Collection[int], prefix: str = "") -> Column:
    return col(column).isin([f"{prefix}{style}" for style in styles])


def style_sold_orders(
    spark: SparkSession,
    source: Source,
    *,
    styles: Collection[int] = NEW_STYLES,
    null_as_zero: bool = False,
) -> DataFrame:
    """Return all checkouts of the new styles, with their totals."""
    return (
        read_table(spark, source, "sold_orders")
        .filter(_has_style("style_id", styles))
        .select(
            *IDENTIFYING_COLUMNS,
            checkout_total(null_as_zero=null_as_zero).alias("sold_order_total"),
        )
    )


def style_entered_orders(
    spark: SparkSession, source: Source, *, styles: Collection[int] = NEW_STYLES
) -> DataFrame:
    """Return all entered orders of the new styles, regardless of status, sorted by order id."""
    return (
        read_table(spark, source, "web_orders")
        .filter(_has_style("style_id", styles, "STYLE"))
        .select(get_flat_columns(WEB_ORDERS))
        .orderBy("order_id")
    )


def style_orders_combined(
    spark: SparkSession,
    source: Source,
    *,
    styles: Collection[int] = NEW_STYLES,
    strict_status: bool = False,
) -> DataFrame:
    """Return entered orders with checkout and account manager, where the order or its checkout has a new style.

    A deleted order is included if its checkout has a new style, unless ``strict_status`` is set.
    """
    checkouts = read_table(spark, source, "sold_orders").select(
        "sold_order_id",
        col("style_id").alias("sold_style_id"),
        col("create_date").alias("web_sold_order_create_date"),
        col("customer_number").alias("sold_to"),
    )
    customers = read_table(spark, source, "customer_accounts").select(
        "customer_number", "account_manager", "account_manager_name"
    )
    # Join the two narrow tables first, so the wide orders table is shuffled only once.
    checkouts_with_manager = checkouts.join(
        customers, col("sold_to") == col("customer_number"), "left"
    )
    checkout_matches = _has_style("sold_style_id", styles)
    order_matches = _has_style("style_id", styles, "STYLE")
    is_active = is_not_deleted("order_status")
    return (
        read_table(spark, source, "web_orders")
        .join(checkouts_with_manager, "sold_order_id", "left")
        .filter(
            (checkout_matches | order_matches) & is_active
            if strict_status
            else checkout_matches | (order_matches & is_active)
        )
        .select(
            col("order_number").alias("erp_order_number"),
            col("order_id").alias("wid_number"),
            "user_id",
            "order_status",
            "order_total",
            "po_number",
            "order_group_id",
            "comments",
            "approver_number",
            "release_date",
            "erp_call",
            "rma_claim",
            "cabinet_order_id",
            "branch_number",
            "customer_name",
            "style_id",
            "cabinet_count",
            "cubic_total",
            "sold_order_id",
            "quote_id",
            "opportunity_id",
            "opportunity_name",
            col("extension_create_date").alias("order_entry_create_date"),
            "order_type",
            "is_unassigned",
            "weight",
            "web_sold_order_create_date",
            *customers.columns,
        )
        .orderBy("wid_number")
    )


def style_launch_weekly(
    spark: SparkSession, source: Source, *, styles: Collection[int] = NEW_STYLES
) -> DataFrame:
    """Compute the new styles' share of checkouts and cumulative revenue for every week of the fiscal calendar."""
    is_new_style = _has_style("style_id", styles)
    daily_totals = (
        read_table(spark, source, "sold_orders")
        .groupBy(col("create_date").cast("date").alias("fiscal_date"))
        .agg(
            count("*").alias("checkouts"),
            count_if(is_new_style).alias("style_checkouts"),
            F.sum(when(is_new_style, checkout_total())).alias("style_revenue"),
        )
    )
    weekly_totals = (
        read_table(spark, source, "fiscal_calendar")
        .join(daily_totals, "fiscal_date", "left")
        .groupBy("week_seq")
        .agg(
            or_zero(F.sum("checkouts")).alias("checkouts"),
            or_zero(F.sum("style_checkouts")).alias("style_checkouts"),
            sum_amount("style_revenue").alias("style_revenue"),
        )
    )
    # An unpartitioned window is safe here: its input is one row per week, regardless of checkout volume.
    cumulative_window = Window.orderBy("week_seq")
    return weekly_totals.select(
        "week_seq",
        "checkouts",
        "style_checkouts",
        try_divide("style_checkouts", "checkouts").alias("style_share"),
        "style_revenue",
        F.sum("style_revenue").over(cumulative_window).alias("running_revenue"),
    )
