"""Fiscal month-to-date funnel measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from ordermill.defaults import TODAY
from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.operators.fiscal import (
    get_month_to_date_periods,
    get_year_over_year_dates,
)
from ordermill.plans.funnel import measures
from ordermill.plans.funnel.measures import MIN_SALE, Measure
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_codes, read_table


def _compute_measures(
    spark: SparkSession, source: Source, requested: Mapping[str, Measure]
) -> DataFrame:
    """Return a single row with one column per requested measure."""
    needs_designers = any(measure.by_designer for measure in requested.values())
    designers = (
        read_codes(spark, source, "designer_creator") if needs_designers else None
    )
    contributions = measures.build_contributions(
        read_table(spark, source, "funnel_facts"), requested, designers
    )
    return measures.aggregate_contributions(contributions, requested)


def _compute_month_to_date(
    spark: SparkSession, source: Source, today: TimestampLike, **requested: Measure
) -> DataFrame:
    month = get_month_to_date_periods(
        read_table(spark, source, "fiscal_calendar"), {"today": coerce_date(today)}
    )["today"]
    return _compute_measures(
        spark,
        source,
        {name: measure.within(month) for name, measure in requested.items()},
    )


def _get_assigned_measures() -> dict[str, Measure]:
    return {
        "by_assignment": measures.assigned_to_designer(),
        "by_creation": measures.created_by_designer(),
    }


def _sum_assigned() -> Column:
    return (col("by_assignment") + col("by_creation")).alias("assigned")


def mtd_sessions(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Sum web sessions in the fiscal month through yesterday."""
    return _compute_month_to_date(spark, source, today, sessions=measures.sessions())


def mtd_leads(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Count contacts created in the fiscal month through yesterday, including inactive ones."""
    return _compute_month_to_date(spark, source, today, leads=measures.leads())


def mtd_assigned_opportunities(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Count opportunities assigned to or created by designers in the fiscal month through yesterday.

    The two counts are summed, so an opportunity in both groups is counted twice.
    """
    return _compute_month_to_date(
        spark, source, today, **_get_assigned_measures()
    ).select("*", _sum_assigned())


def mtd_designed_opportunities(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Count opportunities whose first design was sent in the fiscal month through yesterday."""
    return _compute_month_to_date(spark, source, today, designed=measures.designed())


def mtd_sold_opportunities(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    min_amount: int = MIN_SALE,
) -> DataFrame:
    """Count sold opportunities by ERP order date in the fiscal month through today's business day."""
    return _compute_month_to_date(spark, source, today, sold=measures.sold(min_amount))


def mtd_sold_by_checkout_date(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    min_amount: int = MIN_SALE,
) -> DataFrame:
    """Count sold opportunities in the fiscal month to date, by checkout date instead of ERP order date."""
    return _compute_month_to_date(
        spark, source, today, sold=measures.sold(min_amount, "sold_order_date")
    )


def build_funnel_summary(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Compute all month-to-date measures in a single scan, with one row each for this year and last year."""
    months = get_month_to_date_periods(
        read_table(spark, source, "fiscal_calendar"), get_year_over_year_dates(today)
    )
    base_measures = {**measures.get_main_stage_measures(), **_get_assigned_measures()}
    period_measures = {
        f"{period}_{name}": measure.within(month)
        for period, month in months.items()
        for name, measure in base_measures.items()
    }
    period_structs = [
        struct(
            lit(period).alias("period"),
            *[col(f"{period}_{name}").alias(name) for name in base_measures],
        )
        for period in months
    ]
    return (
        _compute_measures(spark, source, period_measures)
        .select(inline(array(*period_structs)))
        .select("period", "sessions", "leads", _sum_assigned(), "designed", "sold")
    )


def mtd_funnel_report(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export and return the daily funnel report, from sessions to sold opportunities, for this year and last year."""
    return Export(spark, output, "funnel-sheet").replace(
        build_funnel_summary(spark, source, today=today), file_format
    )
