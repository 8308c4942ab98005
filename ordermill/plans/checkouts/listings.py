"""Checkout and customer listings for operational queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, desc, explode_outer, when

from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.operators.top import get_top_n_rows
from ordermill.plans.checkouts.revenue import read_checkouts_since
from ordermill.sources.schemas import CUSTOMER_ACCOUNTS, SOLD_ORDERS, get_flat_columns
from ordermill.sources.tables import Source, read_table

PHONE_PAYMENT = "By Phone"

HEADER_COLUMNS = get_flat_columns(SOLD_ORDERS)
IDENTIFYING_COLUMNS = [
    "sold_order_id",
    "order_type",
    "order_number",
    "order_name",
    "customer_number",
    "user_id",
    "create_date",
]


def sold_orders_since(
    spark: SparkSession, source: Source, *, since: TimestampLike = "12/31/2017"
) -> DataFrame:
    """Return checkouts created at or after ``since``, sorted by id descending."""
    return (
        read_checkouts_since(spark, source, since)
        .select(HEADER_COLUMNS)
        .orderBy(desc("sold_order_id"))
    )


def non_phone_sold_orders(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2017-12-31",
    until: TimestampLike = "2018-01-31",
    phone_payment: str = PHONE_PAYMENT,
) -> DataFrame:
    """Return checkouts in a date range, excluding phone payments and null payment options.

    ``until`` is an inclusive timestamp, so a date without a time ends the range at the start of that day.
    """
    return (
        read_checkouts_since(spark, source, since)
        .filter(
            (col("create_date") <= timestamp_literal(until))
            & (col("payment_option") != phone_payment)
        )
        .select(HEADER_COLUMNS)
    )


def sold_orders_with_card(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2017-11-01",
    user_id: int | None = None,
) -> DataFrame:
    """Explode checkouts into one row per card payment; a checkout without any keeps one row."""
    checkouts = read_checkouts_since(spark, source, since)
    if user_id is not None:
        checkouts = checkouts.filter(col("user_id") == user_id)
    return checkouts.withColumn("card", explode_outer(array_compact("cards"))).select(
        *HEADER_COLUMNS,
        when(col("card").isNotNull(), col("sold_order_id")).alias("card_order_id"),
        "card.card_token",
        "card.card_amount",
    )


def sold_orders_with_customer(
    spark: SparkSession, source: Source, *, since: TimestampLike = "2017-12-31"
) -> DataFrame:
    """Return checkouts with their price components, user and that user's customer, sorted by id descending.

    The customer is joined through the site user and may differ from the one on the checkout itself.
    """
    checkouts = read_checkouts_since(spark, source, since)
    users = read_table(spark, source, "site_users").select(
        "user_id", "user_name", col("customer_number").alias("user_customer_number")
    )
    customers = (
        read_table(spark, source, "customer_accounts")
        .select(get_flat_columns(CUSTOMER_ACCOUNTS))
        .withColumnRenamed("customer_number", "user_customer_number")
    )
    return (
        checkouts.join(users.join(customers, "user_customer_number"), "user_id")
        .select(
            "sold_order_id",
            "order_type",
            "order_name",
            "customer_number",
            "total_price",
            "adjust_amount",
            "shipping_surcharge",
            "delivery_charge",
            "discount_amount",
            "create_date",
            "user_name",
            *customers.columns,
        )
        .orderBy(desc("sold_order_id"))
    )


def sold_order_preview(
    spark: SparkSession, source: Source, *, rows: int = 1000
) -> DataFrame:
    """Return the checkout headers with the lowest ids as a deterministic preview."""
    headers = read_table(spark, source, "sold_orders").select(HEADER_COLUMNS)
    return get_top_n_rows(headers, ["sold_order_id"], rows)


def typed_customers(
    spark: SparkSession, source: Source, *, rows: int = 100
) -> DataFrame:
    """Return the lowest-numbered customers with a non-null type as a deterministic preview."""
    customers = read_table(spark, source, "customer_accounts").filter(
        col("customer_type").isNotNull()
    )
    return get_top_n_rows(
        customers.select(get_flat_columns(CUSTOMER_ACCOUNTS)), ["customer_number"], rows
    )
