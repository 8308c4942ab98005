"""Recently updated open orders that need new labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.defaults import NOW
from ordermill.functions.codes import OPEN_IN_ERP
from ordermill.functions.dates import TimestampLike, days_before, timestamp_literal
from ordermill.sources.tables import Source, read_table

ORDER_COLUMNS = [
    "order_number",
    "order_id",
    "update_date",
    "order_total",
    "order_status",
]
EXTENSION_COLUMNS = [
    "cabinet_order_id",
    "branch_number",
    "cabinet_count",
    "extension_create_date",
    "order_type",
]


def _read_orders_updated_since(
    spark: SparkSession, source: Source, since: TimestampLike, status: str
) -> DataFrame:
    orders = read_table(spark, source, "web_orders")
    return orders.filter(
        (col("order_status") == status)
        & (col("update_date") >= timestamp_literal(since))
    )


def orders_updated_since(
    spark: SparkSession,
    source: Source,
    *,
    now: TimestampLike = NOW,
    status: str = OPEN_IN_ERP,
) -> DataFrame:
    """Return the totals of open orders updated at or after ``now``."""
    return _read_orders_updated_since(spark, source, now, status).select(ORDER_COLUMNS)


def label_orders(
    spark: SparkSession,
    source: Source,
    *,
    now: TimestampLike = NOW,
    days: int = 1,
    status: str = OPEN_IN_ERP,
) -> DataFrame:
    """Return open orders updated in the last ``days`` * 24 hours, with the cabinet counts for labels."""
    updated_orders = _read_orders_updated_since(
        spark, source, days_before(now, days), status
    )
    return updated_orders.select(*ORDER_COLUMNS, *EXTENSION_COLUMNS)
