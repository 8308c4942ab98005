"""Predict the cancellation probability of booked ERP lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when

from ordermill.functions.dates import TimestampLike, timestamp_literal
from ordermill.plans.models.scoring import log_bucket, with_probability
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table

LINE_KEY = ["order_number", "line_number"]
CATEGORICAL_FEATURES = ["credit_hold", "order_method", "term", "branch", "line_type"]


def line_cancellation_model(
    spark: SparkSession, source: Source, *, cutoff: TimestampLike = "2017-10-01"
) -> DataFrame:
    """Train on lines booked before ``cutoff`` and score those booked on or after it.

    Features come only from each line's earliest row, as of booking: credit hold, order method, payment term,
    branch, line type and lead time to the promised date. ``cancelled`` is the label observed so far.
    """
    lead_time_bucket = log_bucket(datediff("promise_date", "order_date")).alias("wait")
    booking_features = when(
        col("order_date").isNotNull(),
        struct("order_date", *CATEGORICAL_FEATURES, lead_time_bucket),
    )
    lines = materialize(
        read_table(spark, source, "sales_details")
        .groupBy(LINE_KEY)
        .agg(
            F.min(booking_features).alias("first"),
            F.max(col("cancel_date").isNotNull().cast("int")).alias("cancelled"),
        )
        .select(*LINE_KEY, "cancelled", "first.*")
    )
    in_scoring_set = col("order_date") >= timestamp_literal(cutoff)
    return with_probability(
        lines.filter(in_scoring_set),
        lines.filter(~in_scoring_set),
        "cancelled",
        CATEGORICAL_FEATURES,
        ["wait"],
        "cancel_probability",
    ).select(*LINE_KEY, "cancelled", "cancel_probability")
