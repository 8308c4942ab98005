"""Checkouts and saved quotes in the common cart schema used by the shop's account page."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, when

from ordermill.functions.codes import matches_id_filter
from ordermill.functions.dates import descending_timestamp_key
from ordermill.functions.money import or_zero
from ordermill.operators.ordered import with_row_number
from ordermill.sources.tables import Source, read_table

# The cart type displayed for each order type and quote type. Unlisted types map to null.
ORDER_CART_TYPES = {"website": "order", "2020": "2020order"}
QUOTE_CART_TYPES = {"SQ": "quote", "2020SQ": "2020quote"}

CART_COLUMNS = [
    "freight",
    "csr",
    "acd",
    "customer_number",
    "adjust_amount",
    "quote_id",
    "login_user_id",
    "quote_name",
    "item_total",
    "style_id",
    "promotion_discount",
    "cart_type",
    "create_date",
    "update_date",
]


def _map_cart_type(type_column: str, cart_types: Mapping[str, str]) -> Column:
    return coalesce(
        *[
            when(col(type_column) == code, cart_type)
            for code, cart_type in cart_types.items()
        ]
    )


def _read_order_carts(
    spark: SparkSession, source: Source, user_id: int | None
) -> DataFrame:
    return (
        read_table(spark, source, "sold_orders")
        .filter(matches_id_filter("user_id", user_id))
        .withColumns(
            {
                "quote_id": col("sold_order_id"),
                "login_user_id": col("user_id"),
                "quote_name": col("order_name"),
                "item_total": col("total_price"),
                "freight": col("shipping_surcharge"),
                "promotion_discount": col("discount"),
                "cart_type": _map_cart_type("order_type", ORDER_CART_TYPES),
            }
        )
    )


def _read_quote_carts(
    spark: SparkSession, source: Source, user_id: int | None
) -> DataFrame:
    return (
        read_table(spark, source, "quote_headers")
        .filter(matches_id_filter("user_id", user_id))
        .withColumns(
            {
                "quote_id": col("order_id"),
                "login_user_id": col("user_id"),
                "item_total": col("total_price"),
                "freight": col("freight_cost"),
                "promotion_discount": col("multiplier"),
                "cart_type": _map_cart_type("quote_type", QUOTE_CART_TYPES),
            }
        )
    )


def user_orders(
    spark: SparkSession,
    source: Source,
    *,
    transaction_id: str = "T1",
    user_id: int | None = None,
) -> DataFrame:
    """Return checkouts as carts, optionally filtered to one user. ``quote_id`` holds the checkout's own id."""
    return (
        _read_order_carts(spark, source, user_id)
        .select(
            lit(transaction_id).alias("transaction_id"),
            *CART_COLUMNS,
            "delivery_charge",
            "tax",
            or_zero("total_price_discounted").alias("item_total_discounted"),
            or_zero("adjust_amount_discounted").alias("adjust_amount_discounted"),
            or_zero("special_promotion_value").alias("special_promotion"),
            or_zero("total_coupon_discounted").alias("coupon_discounted"),
        )
        .orderBy("login_user_id", "quote_id")
    )


def user_quotes(
    spark: SparkSession,
    source: Source,
    *,
    transaction_id: str = "T1",
    user_id: int | None = None,
) -> DataFrame:
    """Return saved quotes as carts, optionally filtered to one user. An id saved under two types appears twice."""
    return (
        _read_quote_carts(spark, source, user_id)
        .orderBy("login_user_id", "quote_id", "quote_type")
        .select(
            lit(transaction_id).alias("transaction_id"),
            *CART_COLUMNS,
            or_zero("special_promotion_value").alias("special_promotion"),
        )
    )


def cart_history(
    spark: SparkSession, source: Source, *, user_id: int | None = None
) -> DataFrame:
    """Union checkouts and saved quotes and number them per user, newest first with null dates last."""
    display_columns = [
        "quote_id",
        "cart_type",
        "quote_name",
        "item_total",
        "create_date",
    ]
    orders = _read_order_carts(spark, source, user_id).select(
        "login_user_id", *display_columns
    )
    quotes = _read_quote_carts(spark, source, user_id).select(
        "login_user_id", *display_columns, "quote_type"
    )
    carts = orders.withColumn("source", lit("order")).unionByName(
        quotes.withColumn("source", lit("quote")), allowMissingColumns=True
    )
    sort_keys = [
        col("create_date").isNull(),
        descending_timestamp_key(col("create_date")),
        col("source") == "quote",
        bitwise_not("quote_id"),
        col("quote_type"),
    ]
    return with_row_number(
        carts, ["login_user_id"], sort_keys, "history_position"
    ).select("login_user_id", "history_position", "source", *display_columns)
