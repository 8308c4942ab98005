"""Daily web revenue forecast, used as a baseline for the actual daily total."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    lit,
    month,
    percentile,
    try_divide,
    when,
)

from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.functions.money import checkout_total, or_zero
from ordermill.plans.checkouts.revenue import read_checkouts_since, order_day
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source


def _build_feature_vector(
    day: Column, origin: date, peak_months: Collection[int], peak_days: Collection[int]
) -> Column:
    trend_years = datediff(day, lit(origin)) / 365
    is_peak = month(day).isin(list(peak_months)) & dayofmonth(day).isin(list(peak_days))
    weekday_indicators = [F.weekday(day) == weekday for weekday in range(1, 7)]
    return array_to_vector(
        array(
            *[
                feature.cast("double")
                for feature in (trend_years, is_peak, *weekday_indicators)
            ]
        )
    )


def daily_revenue_forecast(
    spark: SparkSession,
    source: Source,
    *,
    learn_since: TimestampLike = "2015-10-01",
    first_day: TimestampLike = "2018-02-15",
    days: int = 28,
    peak_months: Collection[int] = (3, 6, 9, 12),
    peak_days: Collection[int] = (20, 21, 22),
) -> DataFrame:
    """Forecast revenue for ``days`` days from ``first_day``, training only on checkouts before that day.

    Revenue is modelled as checkout count times checkout value. The count is stable and is fitted with a
    Poisson regression on trend, weekday and sales peaks. The value is sensitive to outlier orders, so it
    is estimated as the weighted median of the historical daily mean checkout value.

    Promotions run on the ``peak_days`` of the ``peak_months``. Their uplift is estimated from the data.
    """
    train_start = coerce_date(learn_since)
    forecast_start = coerce_date(first_day)
    forecast_end = forecast_start + timedelta(days=days)
    daily_totals = (
        read_checkouts_since(spark, source, train_start)
        .filter(col("create_date") < forecast_end)
        .groupBy(order_day())
        .agg(
            count("*").alias("checkouts"),
            F.sum(checkout_total(null_as_zero=True)).alias("revenue"),
        )
    )
    date_spine = spark.range(0, (forecast_end - train_start).days, 1, 1).select(
        date_add(lit(train_start), col("id").cast("int")).alias("order_day")
    )
    is_training_day = col("order_day") < forecast_start
    mean_checkout_value = try_divide(col("actual_revenue").cast("double"), "checkouts")
    daily_series, metrics = materialize_with_metrics(
        date_spine.join(daily_totals, "order_day", "left").select(
            "order_day",
            or_zero("checkouts").alias("checkouts"),
            or_zero("revenue").alias("actual_revenue"),
        ),
        # Weight each day by its checkout count, which favours recent, high-volume days.
        value=percentile(
            when(is_training_day, mean_checkout_value), 0.5, col("checkouts")
        ),
        checkouts=F.sum(when(is_training_day, col("checkouts"))),
    )
    daily_series = daily_series.withColumn(
        "features",
        _build_feature_vector(col("order_day"), forecast_start, peak_months, peak_days),
    )
    forecast_df = daily_series.filter(~is_training_day)
    forecast_revenue = lit(0.0)
    if (metrics["value"] or 0) > 0:
        # Regularization avoids overfitting a steep trend to a few checkouts, and weakens as the data grows.
        reg_param = 1 / metrics["checkouts"]
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="checkouts", regParam=reg_param
        )
        forecast_df = regression.fit(daily_series.filter(is_training_day)).transform(
            forecast_df
        )
        forecast_revenue = col("prediction") * metrics["value"]
    return forecast_df.select(
        "order_day", "actual_revenue", forecast_revenue.alias("forecast_revenue")
    )
