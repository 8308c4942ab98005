"""Per-customer summary of purchase history and activity status for account managers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    to_date,
    when,
)

from ordermill.defaults import TODAY
from ordermill.functions.dates import TimestampLike, timestamp_literal, coerce_date
from ordermill.functions.money import TOTAL_TYPE, or_zero
from ordermill.operators.gather import split_hot_keys, is_first_occurrence
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_table


def _deduplicate_lines_and_orders(lines: DataFrame) -> DataFrame:
    """Return the date and sales of each distinct line, with each order number appearing once per customer.

    This lets orders be counted in the same aggregation as the sums, avoiding the extra shuffle of a distinct count.
    """
    order_key = ["order_number", "customer_number"]
    regular_lines, hot_key_lines = split_hot_keys(lines, *order_key)
    window = Window.partitionBy(order_key).orderBy("line_number", "order_date", "sales")
    flagged_lines = regular_lines.select(
        "customer_number",
        "order_date",
        "sales",
        when(row_number().over(window) == 1, col("order_number")).alias("order_number"),
        is_first_occurrence(window).alias("is_first"),
    )
    return (
        flagged_lines.filter("is_first")
        .drop("is_first")
        .unionByName(
            hot_key_lines.distinct().select("customer_number", "order_date", "sales"),
            allowMissingColumns=True,
        )
        .unionByName(
            hot_key_lines.select(order_key).distinct(), allowMissingColumns=True
        )
    )


def _aggregate_erp_sales(
    spark: SparkSession, source: Source, today: date, period: timedelta
) -> DataFrame:
    """Aggregate non-cancelled ERP lines per customer, counting duplicate lines once."""
    order_date = col("order_date")
    sales = col("sales")
    is_recent = order_date >= timestamp_literal(today - period)
    activity_status = (
        when(bool_and(is_recent), "new")
        .when(bool_or(is_recent), "active")
        .otherwise("lapsed")
    )
    lines = (
        read_table(spark, source, "sales_details")
        .filter(col("cancel_date").isNull() & (order_date < timestamp_literal(today)))
        .select("customer_number", "order_number", "line_number", order_date, sales)
    )
    return (
        _deduplicate_lines_and_orders(lines)
        .groupBy("customer_number")
        .agg(
            count("order_number").alias("erp_orders"),
            to_date(F.min(order_date)).alias("first_order_day"),
            to_date(F.max(order_date)).alias("last_order_day"),
            F.sum(sales).alias("lifetime_sales"),
            F.sum(when(is_recent, sales)).alias("recent_sales"),
            F.sum(
                when(
                    ~is_recent & (order_date >= timestamp_literal(today - 2 * period)),
                    sales,
                )
            ).alias("prior_sales"),
            activity_status.alias("standing"),
        )
    )


def customer_summary_load(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    weeks: int = 52,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export each customer's quotes, checkouts and ERP sales through yesterday, with their activity status.

    Recent sales cover the last ``weeks`` weeks, and prior sales the preceding period of equal length. Cancelled
    lines are excluded and credits are included. ``standing`` is new if all of a customer's orders are recent,
    active if some are, lapsed if none are, and no_orders if they have no orders. Each row is attributed by its own
    ``customer_number``; rows without a date or a known customer are excluded. Each table is aggregated to one row
    per customer before the join.
    """
    as_of_date = coerce_date(today)
    quotes, checkouts = (
        read_table(spark, source, table)
        .filter(col("create_date") < timestamp_literal(as_of_date))
        .groupBy("customer_number")
        for table in ("quote_headers", "sold_orders")
    )
    summary = (
        read_table(spark, source, "customer_accounts")
        .join(
            quotes.agg(count_distinct("order_id").alias("quotes")),
            "customer_number",
            "left",
        )
        .join(checkouts.agg(count("*").alias("checkouts")), "customer_number", "left")
        .join(
            _aggregate_erp_sales(spark, source, as_of_date, timedelta(weeks=weeks)),
            "customer_number",
            "left",
        )
        .select(
            "customer_number",
            "customer_type",
            "account_manager",
            *[
                or_zero(name).alias(name)
                for name in ("quotes", "checkouts", "erp_orders")
            ],
            "first_order_day",
            "last_order_day",
            *[
                or_zero(name).cast(TOTAL_TYPE).alias(name)
                for name in ("lifetime_sales", "recent_sales", "prior_sales")
            ],
            coalesce("standing", lit("no_orders")).alias("standing"),
        )
    )
    return Export(spark, output, "customer-summary").replace(summary, file_format)
