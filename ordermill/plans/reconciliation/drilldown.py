"""Drill down from a customer or user to their entered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.functions.codes import matches_id_filter
from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.sources.schemas import WEB_ORDERS, get_flat_columns
from ordermill.sources.tables import Source, read_table

USER_COLUMNS = [
    "customer_number",
    "user_name",
    "first_name",
    "last_name",
    "phone_number",
]


def _read_orders_with_user(
    spark: SparkSession, source: Source, since: TimestampLike
) -> DataFrame:
    return (
        read_table(spark, source, "web_orders")
        .filter(col("create_date") >= timestamp_literal(since))
        .join(read_table(spark, source, "site_users"), "user_id", "left")
        .select(*get_flat_columns(WEB_ORDERS), *USER_COLUMNS)
    )


def orders_by_customer(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2017-12-01",
    customer_number: int | None = None,
) -> DataFrame:
    """Return entered orders with user details, optionally filtered to one customer's users."""
    return _read_orders_with_user(spark, source, since).filter(
        matches_id_filter("customer_number", customer_number)
    )


def orders_by_user(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2017-12-27",
    user_id: int | None = None,
) -> DataFrame:
    """Return entered orders, optionally filtered to one user. Orders whose user no longer exists are kept."""
    return _read_orders_with_user(spark, source, since).filter(
        matches_id_filter("user_id", user_id)
    )
