"""ERP eligibility rules and rejection reasons for the lines of approved orders.

The feed and the exception report share the same rules, so every non-deleted line of an approved
order appears in exactly one of them.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, array_min, coalesce, col, lit, when

from ordermill.functions.codes import APPROVED, DELETED
from ordermill.operators.joins import skew_join
from ordermill.sources.tables import Source, read_codes, read_table


def _build_eligibility_rules() -> dict[str, Column]:
    """Return the predicates a line must satisfy, keyed by rejection reason, in reporting priority order."""
    return {
        "line_status": col("cart_item_status") == APPROVED,
        "no_product": col("has_product"),
        "no_user": col("has_user"),
        "no_customer": col("has_customer"),
        "site_customer": col("is_site").isNull(),
        "no_branch": col("has_branch"),
        "no_ship_to": col("default_ship_to").isNotNull(),
        "no_address": col("has_address"),
        "no_shipping_option": col("has_shipping"),
    }


def _flag(name: str) -> Column:
    return lit(True).alias(name)


def _read_approved_orders(
    spark: SparkSession, source: Source, shipping_kind: str
) -> DataFrame:
    shipping = read_codes(spark, source, shipping_kind).select(
        col("code_number").alias("shipping_service_id"),
        "service_code",
        "residential_service_code",
        "carrier_id",
        "carrier_name",
        _flag("has_shipping"),
    )
    return (
        read_table(spark, source, "web_orders")
        .filter(col("order_status") == APPROVED)
        .withColumnRenamed("create_date", "order_create_date")
        .withColumn("has_address", array_contains("addresses.address_is_ship_to", 1))
        .drop("user_id", "branch_number")
        .join(shipping, "shipping_service_id", "left")
    )


def _read_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user with their customer's branch, warehouse and default ship-to."""
    customer_number = col("customer_number")
    default_ship_to = when(
        array_contains("ship_to_numbers", customer_number), customer_number
    ).otherwise(array_min("ship_to_numbers"))
    branches = read_codes(spark, source, "branch").select(
        col("code_number").alias("branch_number"), "warehouse", _flag("has_branch")
    )
    sites = read_codes(spark, source, "site").select(
        col("base_customer_number").alias("customer_number"), _flag("is_site")
    )
    customers = (
        read_table(spark, source, "customer_accounts")
        .select(
            "customer_number",
            "branch_number",
            "is_credit_restricted",
            default_ship_to.alias("default_ship_to"),
            _flag("has_customer"),
        )
        .join(branches, "branch_number", "left")
    )
    # A plain join's partitioning would be reused below, so a skewed customer's users could not be split.
    customers = skew_join(customers, sites.distinct(), "customer_number", "left")
    users = read_table(spark, source, "site_users").select("*", _flag("has_user"))
    return users.join(customers, "customer_number", "left")


def _with_product_and_buyer(
    spark: SparkSession, source: Source, lines: DataFrame
) -> DataFrame:
    """Add product and buyer columns. The buyer is the line's user, who may differ from the order's user."""
    products = read_table(spark, source, "products").select(
        "product_number", "product_code", _flag("has_product")
    )
    return lines.join(products, "product_number", "left").join(
        _read_buyers(spark, source), "user_id", "left"
    )


def get_eligible_lines(
    spark: SparkSession, source: Source, shipping_kind: str = "shipping_option"
) -> DataFrame:
    """Return one row per cart item that passes all eligibility rules, with order, product and buyer columns.

    ``shipping_kind`` is the setup table in which the order's shipping service must be listed.
    """
    # Spark converts the outer joins to inner joins and pushes the eligibility predicates down to the scans.
    # Join the orders last so that their long notes are not shuffled again with every line.
    lines = _with_product_and_buyer(
        spark, source, read_table(spark, source, "cart_items")
    )
    return lines.join(
        _read_approved_orders(spark, source, shipping_kind), "order_id"
    ).filter(reduce(operator.and_, _build_eligibility_rules().values()))


def approved_order_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines of approved orders that the ERP feed silently drops, with the first rejection reason."""
    lines = (
        read_table(spark, source, "cart_items")
        .filter(~col("cart_item_status").eqNullSafe(DELETED))
        .join(_read_approved_orders(spark, source, "shipping_option"), "order_id")
    )
    reason = coalesce(
        *[
            when(~rule.eqNullSafe(True), name)
            for name, rule in _build_eligibility_rules().items()
        ]
    )
    return (
        _with_product_and_buyer(spark, source, lines)
        .select(
            "cart_item_id",
            "order_id",
            "quantity",
            "quoted_price",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )
