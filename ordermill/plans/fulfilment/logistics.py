"""Shipping reports for logistics, built from ERP and web shop data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, every, when

from ordermill.functions.codes import (
    matches_id_filter,
    is_accessory,
    is_not_deleted,
    line_role,
)
from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.functions.money import or_zero, sum_amount
from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.sources.tables import Source, read_table

REQUESTED_SINCE = "2018-03-01"
SHIPPING_BRANCHES = (5000, 5200)

# Item code prefixes that identify services in each system. Services are not shipped.
ERP_SERVICE_PREFIX = "SV"
WEB_SERVICE_PREFIX = "SV0"

# The columns of the planning sheet, in the order that logistics expects.
PLANNING_COLUMNS = [
    "branch",
    "order_number",
    "line_number",
    "is_open",
    "order_status_code",
    "sales",
    "sales_shippable",
    "comm_cost",
    "cost",
    "original_cost",
    "discount",
    "item",
    "item_desc",
    "item_desc2",
    "quantity",
    "ship_date",
    "promise_date",
    "request_date",
    "order_date",
    "invoice_date",
    "customer_number",
    "customer_name",
    "ship_to",
    "sales_rep",
    "sales_rep_name",
    "warehouse",
    "erp_order_type",
    "last_status_code",
    "line_type",
    "term",
    "ship_number",
    "serial_number",
    "customer_po",
    "cancel_date",
    "unit_volume",
    "unit_volume_of_measure",
    "delivery_date",
    "work_order_type",
    "work_order_number",
    "wo_finish",
    "wo_species",
    "wo_style",
    "web_order_number",
]

PIECE_COUNTS = {
    "cabinets": "parentline",
    "accessories": "accessory",
    "other_pieces": "other",
}


def open_logistics_lines(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = REQUESTED_SINCE,
    branches: Collection[int] = SHIPPING_BRANCHES,
    order_numbers: Collection[int] | None = None,
) -> DataFrame:
    """Return open, non-service ERP lines requested on or after ``since``, for all orders or the given ones."""
    return (
        read_table(spark, source, "sales_details")
        .filter(
            (col("is_open") == 1) & (col("request_date") >= timestamp_literal(since))
        )
        .filter(
            matches_id_filter("branch", branches)
            & matches_id_filter("order_number", order_numbers)
        )
        .filter(~col("item").startswith(ERP_SERVICE_PREFIX))
        .select(PLANNING_COLUMNS)
    )


def _read_live_items(spark: SparkSession, source: Source) -> DataFrame:
    items = read_table(spark, source, "cart_items").filter(
        is_not_deleted("cart_item_status")
    )
    return items.join(read_table(spark, source, "products"), "product_number")


def _count_pieces_to_ship(spark: SparkSession, source: Source) -> DataFrame:
    return (
        _read_live_items(spark, source)
        .withColumn("item_types", line_role())
        .filter(
            (col("item_types") != "components")
            & ~col("product_code").startswith(WEB_SERVICE_PREFIX)
        )
    )


def _read_live_orders(
    spark: SparkSession, source: Source, order_numbers: Collection[int] | None
) -> DataFrame:
    return (
        read_table(spark, source, "web_orders")
        .filter(
            is_not_deleted("order_status")
            & matches_id_filter("order_number", order_numbers)
        )
        .select("order_id", "order_number")
    )


def order_cart_items(
    spark: SparkSession, source: Source, *, order_numbers: Collection[int] | None = None
) -> DataFrame:
    """Return the non-deleted lines of orders with an ERP number, with product details, excluding accessories."""
    return (
        _read_live_items(spark, source)
        .filter(~is_accessory("product_code"))
        .join(_read_live_orders(spark, source, order_numbers), "order_id")
        .select(
            "order_id",
            "order_number",
            "cart_item_id",
            "product_number",
            "quantity",
            "cart_item_status",
            "system_number",
            "create_date",
            "work_order_type",
            "product_code",
            "model_number",
            "description",
        )
    )


def lineup_item_types(
    spark: SparkSession, source: Source, *, order_numbers: Collection[int] | None = None
) -> DataFrame:
    """Return shippable lines classified as parentline, accessory or other, excluding components and services."""
    return (
        _count_pieces_to_ship(spark, source)
        .join(_read_live_orders(spark, source, order_numbers), "order_id")
        .select(
            col("order_id").alias("web_order_id"),
            col("order_number").alias("erp_order_id"),
            "quantity",
            "cart_item_status",
            "system_number",
            "work_order_type",
            "model_number",
            "description",
            "item_types",
        )
    )


def shipping_lineup(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = REQUESTED_SINCE,
    branches: Collection[int] = SHIPPING_BRANCHES,
) -> DataFrame:
    """Return each open ERP order's volume and earliest request date, with its piece counts from the web shop.

    If the two systems' tables are stored separately, pass ``Locations(web=..., erp=...)`` as the source.
    """
    open_orders = (
        open_logistics_lines(spark, source, since=since, branches=branches)
        .groupBy("order_number")
        .agg(
            count("*").alias("open_lines"),
            F.min("request_date").alias("first_request_date"),
            sum_amount(col("quantity") * col("unit_volume")).alias("volume"),
        )
    )
    piece_counts = (
        _count_pieces_to_ship(spark, source)
        .groupBy("order_id")
        .agg(
            *[
                F.sum(when(col("item_types") == item_type, col("quantity"))).alias(name)
                for name, item_type in PIECE_COUNTS.items()
            ]
        )
        .join(_read_live_orders(spark, source, None), "order_id")
        .groupBy("order_number")
        .agg(*[F.sum(name).alias(name) for name in PIECE_COUNTS])
    )
    return open_orders.join(piece_counts, "order_number", "left").withColumns(
        {name: or_zero(name) for name in PIECE_COUNTS}
    )


def shipping_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders shipped in full by their promise date, per branch and fiscal month of that date.

    Cancelled and service lines are excluded. Each order uses the latest promise date of its lines and, once all
    of them have shipped, the latest ship date. ``mean_days_late`` is averaged over late orders only.
    """
    orders = (
        read_table(spark, source, "sales_details")
        .filter(
            col("cancel_date").isNull() & ~col("item").startswith(ERP_SERVICE_PREFIX)
        )
        .groupBy("order_number", "branch")
        .agg(
            F.max("promise_date").alias("promised"),
            when(every(col("ship_date").isNotNull()), F.max("ship_date")).alias(
                "shipped"
            ),
        )
    )
    days_late = datediff("shipped", "promised")
    return (
        with_fiscal_periods(
            orders, read_table(spark, source, "fiscal_calendar"), "promised"
        )
        .groupBy(*FISCAL_MONTH_COLUMNS, "branch")
        .agg(
            count("*").alias("promised_orders"),
            count_if(days_late <= 0).alias("on_time"),
            count_if(days_late > 0).alias("late"),
            count_if(days_late.isNull()).alias("unshipped"),
            avg(when(days_late > 0, days_late)).alias("mean_days_late"),
        )
    )
