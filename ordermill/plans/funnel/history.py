"""Month-to-date funnel metrics as of each day in the fiscal calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, unix_date, when

from ordermill.functions.money import or_zero
from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.plans.funnel import measures
from ordermill.sources.tables import Source, read_table


def mtd_funnel_history(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill month-to-date sessions, leads, designed and sold opportunities for all days in one run.

    Each id is attributed to its first qualifying day in the month. This turns the running distinct count into
    a running sum over the month, and avoids duplicating each record for every as-of date that includes it.
    """
    calendar = read_table(spark, source, "fiscal_calendar")
    stage_measures = measures.get_main_stage_measures()
    business_day_measures = [
        name for name, measure in stage_measures.items() if measure.by_business_day
    ]
    sort_key = when(
        col("measure").isin(business_day_measures), col("business_day_of_month")
    ).otherwise(unix_date("fiscal_date"))
    contributions = measures.build_contributions(
        read_table(spark, source, "funnel_facts"), stage_measures
    )
    daily_totals = (
        with_fiscal_periods(contributions, calendar, "day")
        .groupBy(
            "measure",
            "member",
            *FISCAL_MONTH_COLUMNS,
            when(col("member").isNull(), col("day")),
        )
        .agg(
            min_by("day", sort_key).alias("fiscal_date"),
            F.sum("amount").alias("amount"),
        )
        .groupBy("fiscal_date")
        .agg(
            *[
                F.sum(
                    when(col("measure") == name, measures.contribution_weight())
                ).alias(name)
                for name in stage_measures
            ]
        )
    )
    month_window = Window.partitionBy(FISCAL_MONTH_COLUMNS)
    prior_days_window = month_window.orderBy("fiscal_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    business_day_window = month_window.orderBy("business_day_of_month")
    return calendar.join(daily_totals, "fiscal_date", "left").select(
        col("fiscal_date").alias("as_of_date"),
        *[
            or_zero(
                F.sum(name).over(
                    business_day_window
                    if name in business_day_measures
                    else prior_days_window
                )
            ).alias(name)
            for name in stage_measures
        ],
    )
