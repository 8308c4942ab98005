"""Detect order lines dropped between the web shop and the ERP.

An order has three totals: the web shop total, the total of the lines submitted to the ERP, and the total of
the lines currently in the ERP. Lines are always aggregated before they are joined to orders, so neither
very large orders nor duplicate order numbers cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, lit, row_number, when

from ordermill.functions.codes import NOT_SUBMITTED
from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.functions.money import TOTAL_TYPE, or_zero, sum_hundredths
from ordermill.operators.gather import split_hot_keys, is_first_occurrence
from ordermill.operators.joins import skew_join
from ordermill.sources.tables import Source, read_table

ENTERED_SINCE = "2017-11-15"
QUANTITY_COLUMNS = ("submitted_quantity", "erp_quantity")


def _read_orders_entered_since(
    spark: SparkSession, source: Source, since: TimestampLike
) -> DataFrame:
    orders = read_table(spark, source, "web_orders")
    return orders.filter(
        col("order_number").isNotNull()
        & (col("date_entered") >= timestamp_literal(since))
    )


def _get_submitted_totals(
    spark: SparkSession, source: Source, truncate: bool = False
) -> DataFrame:
    return (
        read_table(spark, source, "cart_items")
        .filter(col("document_number").isNotNull())
        .groupBy(col("document_number").alias("order_number"))
        .agg(
            sum_hundredths(col("extended_price"), truncate=truncate).alias(
                "submitted_total"
            )
        )
    )


def _get_current_erp_totals(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "sales_details")
        .filter(col("cancel_date").isNull())
        .groupBy("order_number")
        .agg(F.sum("sales").cast(TOTAL_TYPE).alias("current_total"))
    )


def web_order_totals(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2017-11-20",
    excluded_statuses: Collection[str] = NOT_SUBMITTED,
) -> DataFrame:
    """Return the web shop totals of active orders updated on or after ``since``."""
    return (
        read_table(spark, source, "web_orders")
        .filter(
            (col("update_date") >= timestamp_literal(since))
            & ~col("order_status").isin(*excluded_statuses)
        )
        .select(
            "order_number", "order_id", "update_date", "order_total", "order_status"
        )
    )


def submitted_order_totals(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = ENTERED_SINCE,
    truncate: bool = False,
) -> DataFrame:
    """Return each order's total as submitted to the ERP. ``truncate`` truncates each line to whole currency units."""
    orders = _read_orders_entered_since(spark, source, since).select(
        "order_number", "order_id", "date_entered"
    )
    return skew_join(
        orders, _get_submitted_totals(spark, source, truncate), "order_number"
    )


def current_order_totals(
    spark: SparkSession, source: Source, *, since: TimestampLike = ENTERED_SINCE
) -> DataFrame:
    """Return each web order's current ERP total, excluding cancelled lines."""
    orders = _read_orders_entered_since(spark, source, since).select(
        "order_number", "order_id", "date_entered"
    )
    return skew_join(orders, _get_current_erp_totals(spark, source), "order_number")


def dropped_line_orders(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = ENTERED_SINCE,
    excluded_statuses: Collection[str] = NOT_SUBMITTED,
) -> DataFrame:
    """Return orders whose three totals do not match, with the stage of the first mismatch: submission or erp."""
    orders = (
        _read_orders_entered_since(spark, source, since)
        .filter(~col("order_status").isin(*excluded_statuses))
        .select("order_id", "order_number", col("order_total").alias("web_total"))
    )
    totals = _get_submitted_totals(spark, source).join(
        _get_current_erp_totals(spark, source), "order_number", "full"
    )
    stage = when(~equal_null("web_total", "submitted_total"), "submission").when(
        ~equal_null("submitted_total", "current_total"), "erp"
    )
    return (
        skew_join(orders, totals, "order_number", "left")
        .select(
            *orders.columns,
            "submitted_total",
            "current_total",
            stage.alias("stage"),
            (or_zero("current_total") - or_zero("web_total")).alias("difference"),
        )
        .filter(col("stage").isNotNull())
    )


def _sum_items_by_sorting(lines: DataFrame) -> DataFrame:
    """Sum submitted and ERP quantities per item of each submitted order, given lines partitioned by order.

    Lines with a null submitted quantity come from the ERP and are deduplicated. All windows share one sort,
    whereas each ``groupBy`` would add two hash tables to the same task.
    """
    sort_cols = ["submitted_quantity", "line_number", "quantity"]
    order_window = Window.partitionBy("order_number").orderBy("item", *sort_cols)
    item_window = Window.partitionBy("order_number", "item").orderBy(sort_cols)
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    is_distinct_erp_line = col("submitted_quantity").isNull() & is_first_occurrence(
        order_window
    )
    return (
        lines.withColumns(
            {
                "erp_quantity": when(is_distinct_erp_line, or_zero("quantity")),
                "was_sent": count("submitted_quantity").over(
                    order_window.rowsBetween(*unbounded_frame)
                )
                > 0,
            }
        )
        .filter("was_sent")
        .select(
            "order_number",
            "item",
            *[
                F.sum(column)
                .over(item_window.rowsBetween(*unbounded_frame))
                .alias(column)
                for column in QUANTITY_COLUMNS
            ],
            row_number().over(item_window).alias("place"),
        )
        .filter(col("place") == 1)
        .drop("place")
    )


def _sum_items_by_grouping(lines: DataFrame) -> DataFrame:
    """Sum quantities per item for orders too large for one task, submitted or not. Requires two shuffles."""
    erp_quantity = when(col("submitted_quantity").isNull(), or_zero("quantity"))
    return (
        lines.groupBy(
            "order_number",
            "item",
            "line_number",
            "quantity",
            erp_quantity.alias("erp_quantity"),
        )
        .agg(F.sum("submitted_quantity").alias("submitted_quantity"))
        .groupBy("order_number", "item")
        .agg(*[F.sum(column).alias(column) for column in QUANTITY_COLUMNS])
    )


def dropped_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items of submitted orders that were dropped, added or changed in quantity in the ERP."""
    cart_items = read_table(spark, source, "cart_items").select(
        col("document_number").alias("order_number"), "product_number", "quantity"
    )
    products = read_table(spark, source, "products")
    submitted_lines = cart_items.join(products, "product_number").select(
        "order_number",
        col("product_code").alias("item"),
        or_zero("quantity").alias("submitted_quantity"),
    )
    erp_lines = read_table(spark, source, "sales_details").select(
        "order_number", "line_number", "item", "quantity"
    )
    submitted_orders = cart_items.select("order_number").distinct()
    lines = (
        submitted_lines.unionByName(erp_lines, allowMissingColumns=True)
        .filter(col("item").isNotNull())
        # A sentinel row with a null item marks an order as submitted even if none of its products has a code.
        .unionByName(
            submitted_orders.withColumn("submitted_quantity", lit(0)),
            allowMissingColumns=True,
        )
        .filter(col("order_number").isNotNull())
    )
    order_numbers = (
        cart_items.select("order_number")
        .union(erp_lines.select("order_number"))
        .filter(col("order_number").isNotNull())
    )
    partitioned_lines, hot_key_lines = split_hot_keys(
        lines, "order_number", counted=order_numbers
    )
    finding = (
        when(col("erp_quantity").isNull(), "dropped")
        .when(col("submitted_quantity").isNull(), "added")
        .when(col("submitted_quantity") != col("erp_quantity"), "changed")
    )
    findings = (
        _sum_items_by_sorting(partitioned_lines)
        .unionByName(_sum_items_by_grouping(hot_key_lines))
        .withColumn("finding", finding)
        .filter(col("item").isNotNull() & col("finding").isNotNull())
    )
    return skew_join(findings, submitted_orders, "order_number")
