"""Reconcile checkout revenue against entered orders and card payments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    lit,
    trunc,
    when,
)

from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.functions.money import (
    CHARGES,
    INCENTIVES,
    TOTAL_TYPE,
    checkout_total,
    or_zero,
    sum_amount,
)
from ordermill.sources.tables import Source, read_table


def order_total_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = "2018-01-21",
    branch: int = 5200,
    excluded_type: str = "XX",
) -> DataFrame:
    """Return each entered order's total with its checkout total before coupons and promotions.

    Orders with no matching checkout are kept. Each part of a split order shows the full checkout total.
    """
    orders = (
        read_table(spark, source, "web_orders")
        .filter(col("create_date") >= timestamp_literal(since))
        .filter((col("branch_number") == branch) & (col("order_type") != excluded_type))
        .select(
            col("create_date").alias("web_order_cr_date"),
            "sold_order_id",
            col("order_id").alias("web_order_id"),
            col("order_number").alias("erp_order_id"),
            "branch_number",
            "order_type",
            col("order_total").alias("web_order_total"),
            "sample_order_id",
            "order_status",
        )
    )
    checkouts = read_table(spark, source, "sold_orders").select(
        col("create_date").alias("sold_order_cr_date"),
        col("sold_order_id").alias("matched_sold_order_id"),
        checkout_total(CHARGES).alias("sold_order_total"),
    )
    return orders.join(
        checkouts, col("sold_order_id") == col("matched_sold_order_id"), "left"
    )


def revenue_gap_by_cause(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the total gap between entered-order and checkout revenue by checkout month and cause.

    Each checkout id on either side counts as one case. The cause is no_checkout, not_entered, equal,
    coupon_or_promotion (coupon plus promotion exactly equals the gap) or other. Null amounts count as 0.
    """
    entered_totals = (
        read_table(spark, source, "web_orders")
        .filter(col("sold_order_id").isNotNull())
        .groupBy("sold_order_id")
        .agg(sum_amount("order_total").alias("web"))
    )
    checkouts = read_table(spark, source, "sold_orders").select(
        "sold_order_id",
        trunc("create_date", "month").alias("checkout_month"),
        checkout_total(CHARGES, null_as_zero=True).alias("sold"),
        checkout_total(INCENTIVES, null_as_zero=True).alias("incentives"),
    )
    gap = or_zero("web") - or_zero("sold")
    cause = (
        when(col("sold").isNull(), "no_checkout")
        .when(col("web").isNull(), "not_entered")
        .when(gap == 0, "equal")
        .when(gap == col("incentives"), "coupon_or_promotion")
        .otherwise("other")
    )
    return (
        checkouts.join(entered_totals, "sold_order_id", "full")
        .groupBy("checkout_month", cause.alias("cause"))
        .agg(
            count("*").alias("cases"),
            sum_amount("web").alias("web_total"),
            sum_amount("sold").alias("sold_total"),
            sum_amount(gap).alias("gap"),
        )
    )


def card_payment_gaps(
    spark: SparkSession, source: Source, *, tolerated_cents: int = 1
) -> DataFrame:
    """Return card checkouts whose payments do not sum to the checkout total, with the likely cause.

    ``finding`` is repeated_payment if the deduplicated payments match the total, otherwise overpaid or
    underpaid. Null amounts count as 0. The default tolerance allows a one-cent rounding error on split payments.
    """

    def sum_card_amounts(cards: Column) -> Column:
        return aggregate(
            cards,
            lit(0).cast(TOTAL_TYPE),
            lambda acc, card: acc + or_zero(card.card_amount),
        )

    amount_due = col("sold_order_total")
    amount_paid = col("card_total")
    tolerance = Decimal(tolerated_cents) / 100
    finding = (
        when(
            F.abs(sum_card_amounts(array_distinct("cards")) - amount_due) <= tolerance,
            "repeated_payment",
        )
        .when(amount_paid > amount_due, "overpaid")
        .otherwise("underpaid")
    )
    return (
        read_table(spark, source, "sold_orders")
        .withColumns(
            {
                "payments": array_size(array_compact("cards")),
                "sold_order_total": checkout_total(null_as_zero=True),
                "card_total": sum_card_amounts(col("cards")),
            }
        )
        .filter((col("payments") > 0) & (F.abs(amount_paid - amount_due) > tolerance))
        .select(
            "sold_order_id",
            "create_date",
            "payments",
            amount_due,
            amount_paid,
            (amount_paid - amount_due).alias("gap"),
            finding.alias("finding"),
        )
    )
