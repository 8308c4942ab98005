"""Funnel metrics by marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.plans.funnel import measures
from ordermill.sources.tables import Source, read_table


def channel_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions, leads, designed and sold opportunities and lead conversion rate per fiscal month and channel.

    Each record is attributed to its own channel, and ids are deduplicated per month and channel. Sales have no
    channel, so they are attributed to the earliest channel recorded for their opportunity (first touch).
    """
    facts = read_table(spark, source, "funnel_facts")
    stage_measures = measures.get_main_stage_measures()
    first_record = F.min(
        struct(col("created_date").isNull(), "created_date", "channel")
    )
    first_touch_channels = (
        facts.filter((col("kind") == "opportunity") & col("channel").isNotNull())
        .groupBy(col("opportunity_id").alias("member"))
        .agg(first_record.channel.alias("channel"))
    )
    sales = (
        measures.build_contributions(facts, {"sold": stage_measures["sold"]})
        .distinct()
        .join(first_touch_channels, "member", "left")
    )
    presale_measures = {
        name: measure for name, measure in stage_measures.items() if name != "sold"
    }
    contributions = measures.build_contributions(
        facts, presale_measures, keep=["channel"]
    ).unionByName(sales)
    contributions_with_periods = with_fiscal_periods(
        contributions, read_table(spark, source, "fiscal_calendar"), "day"
    )
    metrics = measures.aggregate_contributions(
        contributions_with_periods, stage_measures, [*FISCAL_MONTH_COLUMNS, "channel"]
    )
    return metrics.withColumn("sold_per_lead", try_divide("sold", "leads"))
