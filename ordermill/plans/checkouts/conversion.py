"""Quote-to-checkout conversion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, percentile, trunc, when

from ordermill.operators.ordered import with_next_event
from ordermill.sources.tables import Source, read_table


def quote_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the quote conversion rate and median days to checkout, by month and quote type.

    A quote converts at the first checkout that references it and is not older than the quote.
    """
    quotes = (
        read_table(spark, source, "quote_headers")
        .filter(col("create_date").isNotNull())
        .select(col("order_id").alias("quote_id"), "quote_type", "create_date")
    )
    checkouts = read_table(spark, source, "sold_orders").select(
        "quote_id", "create_date", "sold_order_id"
    )
    # The median is exact, but is computed from a histogram of days to checkout rather than individual quotes.
    days_histogram = (
        with_next_event(quotes, checkouts, "quote_id", "create_date", "checkout")
        .groupBy(
            trunc("create_date", "month").alias("quote_month"),
            "quote_type",
            datediff("checkout.create_date", "create_date").alias("days"),
        )
        .count()
    )
    quote_count = F.sum("count")
    converted_count = F.sum(when(col("days").isNotNull(), col("count")).otherwise(0))
    return days_histogram.groupBy("quote_month", "quote_type").agg(
        quote_count.alias("quotes"),
        converted_count.alias("converted"),
        (converted_count / quote_count).alias("conversion_rate"),
        percentile("days", 0.5, col("count")).alias("median_days"),
    )
