"""Anomaly detection for discrepancies between checkout, entered and booked revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from ordermill.functions.money import checkout_total, sum_amount
from ordermill.plans.checkouts.revenue import order_day
from ordermill.sources.tables import Source, read_table

# Maps each order processing step to its (upstream, downstream) revenue columns.
STAGE_TRANSITIONS = {"entry": ("checkout", "entered"), "booking": ("entered", "booked")}

MIN_HISTORY_DAYS = 21
DRIFT_DAYS = 7

# 90% of a normal distribution lies within 1.645 standard deviations of the mean. A lower quantile
# would estimate zero dispersion for a shop whose systems match exactly on most days.
DISPERSION_QUANTILE = 0.9
DISPERSION_Z_SCORE = 1.645
# Lower bound on dispersion as a fraction of the day's revenue, however stable the history is.
MIN_DISPERSION = 0.02


def compute_revenue_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily revenue at each stage: ``checkout``, ``entered`` in the web shop and ``booked`` in the ERP.

    At every stage, an order is attributed to its checkout date, falling back to its entry date, so
    latency between the systems does not appear as a discrepancy. ERP lines are deduplicated, and
    lines that were later cancelled still count as booked.
    """
    checkouts = read_table(spark, source, "sold_orders").select(
        "sold_order_id",
        order_day(),
        checkout_total(null_as_zero=True).alias("checkout"),
    )
    booked = (
        read_table(spark, source, "sales_details")
        .filter(col("web_order_number").isNotNull())
        .select(
            col("web_order_number").alias("order_id"),
            "order_number",
            "line_number",
            "sales",
        )
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("sales").alias("booked"))
    )
    orders = (
        read_table(spark, source, "web_orders")
        .join(booked, "order_id", "left")
        .join(checkouts.drop("checkout"), "sold_order_id", "left")
        .select(
            coalesce("order_day", col("create_date").cast("date")).alias("order_day"),
            col("order_total").alias("entered"),
            "booked",
        )
    )
    return (
        checkouts.unionByName(orders, allowMissingColumns=True)
        .filter(col("order_day").isNotNull())
        .groupBy("order_day")
        .agg(
            *[
                sum_amount(stage).alias(stage)
                for stage in ("checkout", "entered", "booked")
            ]
        )
    )


def revenue_anomaly_alerts(
    spark: SparkSession,
    source: Source,
    *,
    history_days: int = 182,
    threshold: float = 4.0,
) -> DataFrame:
    """Flag days on which entered or booked revenue deviates from its baseline ratio to the previous stage.

    Returns one row per day and ``step``: entry compares entered with checkout revenue, and booking compares
    booked with entered revenue. ``usual_ratio`` and the baseline dispersion are rolling quantiles over the
    preceding ``history_days``, which avoids look-ahead bias and keeps the baseline robust to past incidents.
    ``score`` is the day's residual (``gap``) divided by that dispersion. ``drift_score`` combines the scores of
    the last seven days to detect a sustained deviation too small to flag on any single day. ``alert`` is true
    when either exceeds ``threshold`` in absolute value. The first six weeks are a warm-up period with no scores.
    """
    step_structs = [
        struct(
            lit(step).alias("step"),
            col(upstream).alias("base_revenue"),
            col(downstream).alias("revenue"),
        )
        for step, (upstream, downstream) in STAGE_TRANSITIONS.items()
    ]
    # Each window partition has only one row per day, regardless of order volume.
    step_window = Window.partitionBy("step").orderBy("day_number")
    history_window = step_window.rangeBetween(-history_days, -1)
    week_window = step_window.rangeBetween(1 - DRIFT_DAYS, 0)

    def rolling_quantile(value: Column, quantile: float) -> Column:
        history = sort_array(collect_list(value).over(history_window))
        return when(
            size(history) >= MIN_HISTORY_DAYS,
            get(history, (size(history) * quantile).cast("int")),
        )

    base_revenue = col("base_revenue").cast("double")
    revenue = col("revenue").cast("double")
    expected = col("expected_revenue")
    residual = col("gap")
    score = col("score")
    # The dispersion of a sum of orders scales with the square root of the sum.
    magnitude = greatest(F.abs(expected), F.abs(revenue))
    dispersion = greatest(
        col("unit_gap") / DISPERSION_Z_SCORE * sqrt(magnitude),
        MIN_DISPERSION * magnitude,
    )
    # Clip each day's contribution to drift at the threshold, so one spike does not trigger a week of alerts.
    clipped_score = signum(score) * least(F.abs(score), lit(threshold))
    return (
        compute_revenue_by_stage(spark, source)
        .select(
            "order_day",
            inline(array(*step_structs)),
            unix_date("order_day").alias("day_number"),
        )
        .withColumn(
            "weekly_ratio",
            try_divide(
                F.sum(revenue).over(week_window), F.sum(base_revenue).over(week_window)
            ),
        )
        .withColumn("usual_ratio", rolling_quantile(col("weekly_ratio"), 0.5))
        .withColumn("expected_revenue", base_revenue * col("usual_ratio"))
        .withColumn("gap", revenue - expected)
        .withColumn(
            "unit_gap",
            rolling_quantile(
                try_divide(F.abs(residual), sqrt(magnitude)), DISPERSION_QUANTILE
            ),
        )
        .withColumn(
            "score", when(col("unit_gap").isNotNull(), try_divide(residual, dispersion))
        )
        .withColumn(
            "drift_score", F.sum(clipped_score).over(week_window) / DRIFT_DAYS**0.5
        )
        .withColumn(
            "alert",
            (greatest(F.abs(score), F.abs("drift_score")) > threshold).eqNullSafe(True),
        )
        .drop("day_number", "weekly_ratio", "unit_gap")
    )
