"""Approximate distinct funnel counts for any period, from stored daily sketches.

Exact daily distinct counts are not additive, because a contact may appear on several days. HyperLogLog sketches
are mergeable, so a month or a year needs only a few kilobytes per day instead of the raw records.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from ordermill.defaults import TODAY
from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.plans.funnel import measures
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import Source, read_table

# A sketch of 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_KEY = ["measure", "day", *FISCAL_MONTH_COLUMNS]


def build_daily_sketches(
    spark: SparkSession, source: Source, since: TimestampLike | None = None
) -> DataFrame:
    """Build one HLL sketch of leads and one of designed opportunities per day, with its fiscal month."""
    selected_measures = {"leads": measures.leads(), "designed": measures.designed()}
    if since is not None:
        selected_measures = {
            name: measure.since(since) for name, measure in selected_measures.items()
        }
    records = measures.build_contributions(
        read_table(spark, source, "funnel_facts"), selected_measures
    )
    return (
        with_fiscal_periods(
            records, read_table(spark, source, "fiscal_calendar"), "day"
        ).groupBy(SKETCH_KEY)
        # Hash the ids first, since the sketch would otherwise ignore an empty id.
        .agg(hll_sketch_agg(xxhash64("member"), SKETCH_BITS).alias("sketch"))
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per fiscal month and year from daily sketches. Yearly rows have a null month."""
    month_keys = ["measure", *FISCAL_MONTH_COLUMNS]
    return sketches.groupingSets([month_keys, month_keys[:-1]], *month_keys).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    )


def _merge_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy(SKETCH_KEY)
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def _get_sketch_watermark(table: StoredTable) -> date | None:
    """Return the date before which the sketches are complete: the earlier of the last run and last record dates."""
    last_record_date = (
        table.read().agg(F.max("day")).first()[0]
        if "run_on" in table.progress
        else None
    )
    return last_record_date and min(
        last_record_date, coerce_date(table.progress["run_on"])
    )


def approx_funnel_counts(
    spark: SparkSession,
    source: Source,
    *,
    since: TimestampLike | None = None,
    today: TimestampLike = TODAY,
    output: Output = None,
) -> DataFrame:
    """Store the daily sketches and estimate leads and designed opportunities per month and year from them.

    With ``since``, records from that date on are merged incrementally into the stored sketches. The merge is
    idempotent, so successive runs may overlap to pick up late-arriving records. To avoid gaps, a run starts at
    the watermark if that is earlier than ``since``, and does a full refresh if no sketches are stored.
    """
    table = StoredTable(spark, resolve_output_folder(spark, output, "funnel-sketches"))
    partition_key = col("fiscal_year")
    progress = {"run_on": coerce_date(today).isoformat()}
    if since is not None and (watermark := _get_sketch_watermark(table)):
        table.merge(
            build_daily_sketches(spark, source, min(coerce_date(since), watermark)),
            partition_key,
            _merge_sketches,
            progress,
        )
    else:
        table.publish(
            table.draft(build_daily_sketches(spark, source), partition_key),
            drop=table.slices,
            progress=progress,
        )
    return estimate_period_counts(table.read())
