"""Checkouts of trade customers, for account managers and the referral programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, row_number

from ordermill.defaults import NOW
from ordermill.functions.codes import TRADE_CUSTOMER
from ordermill.functions.dates import TimestampLike, days_before
from ordermill.functions.money import checkout_total, sum_amount
from ordermill.operators.fiscal import with_fiscal_periods
from ordermill.plans.checkouts.listings import IDENTIFYING_COLUMNS
from ordermill.plans.checkouts.revenue import read_checkouts_since
from ordermill.sources.tables import Source, read_table

PROGRAMME_START = "2016-01-03"


def read_customers_by_type(
    spark: SparkSession, source: Source, customer_type: str
) -> DataFrame:
    return read_table(spark, source, "customer_accounts").filter(
        col("customer_type") == customer_type
    )


def recent_pro_orders(
    spark: SparkSession,
    source: Source,
    *,
    now: TimestampLike = NOW,
    days: int = 1,
    customer_type: str = TRADE_CUSTOMER,
    null_as_zero: bool = False,
) -> DataFrame:
    """Return trade customers' checkouts over a lookback of ``days`` 24-hour periods, with their totals."""
    total = checkout_total(null_as_zero=null_as_zero).alias("sold_order_total")
    return (
        read_checkouts_since(spark, source, days_before(now, days))
        .join(read_customers_by_type(spark, source, customer_type), "customer_number")
        .select(*IDENTIFYING_COLUMNS, total, "customer_type")
    )


def referral_orders(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = PROGRAMME_START,
    customer_type: str = TRADE_CUSTOMER,
    null_as_zero: bool = False,
) -> DataFrame:
    """Return trade customers' checkouts during the referral programme with quote, style and total, oldest first."""
    total = checkout_total(null_as_zero=null_as_zero).alias("sold_order_total")
    return (
        read_checkouts_since(spark, source, since)
        .join(
            read_customers_by_type(spark, source, customer_type),
            "customer_number",
            "left_semi",
        )
        .select(
            "sold_order_id",
            "quote_id",
            "order_type",
            "order_name",
            "customer_number",
            "user_id",
            "create_date",
            "style_id",
            total,
        )
        .orderBy("create_date", "sold_order_id")
    )


def top_referral_customers(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike = PROGRAMME_START,
    customer_type: str = TRADE_CUSTOMER,
    top: int = 100,
) -> DataFrame:
    """Return the top trade customers by checkout revenue per fiscal year; ties go to the lower customer number."""
    calendar = read_table(spark, source, "fiscal_calendar")
    yearly_totals = (
        with_fiscal_periods(
            read_checkouts_since(spark, source, since), calendar, "create_date"
        )
        .groupBy("fiscal_year", "customer_number")
        .agg(
            count("*").alias("checkouts"), sum_amount(checkout_total()).alias("revenue")
        )
    )
    # Spark applies the rank limit per task before the shuffle, so no task receives all of a year's customers.
    rank_window = Window.partitionBy("fiscal_year").orderBy(
        desc("revenue"), "customer_number"
    )
    return (
        yearly_totals.join(
            read_customers_by_type(spark, source, customer_type), "customer_number"
        )
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top)
        .select(
            "fiscal_year",
            "customer_number",
            "revenue_rank",
            "account_manager",
            "checkouts",
            "revenue",
        )
    )
