"""Funnel counts per fiscal month, updated incrementally as web and CRM records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.plans.funnel import measures
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.tables import Source, read_table, stream_table
from ordermill.streaming.repeats import deduplicate_stream
from ordermill.streaming.runner import (
    FILES_PER_BATCH,
    StreamRun,
    make_additive_merge,
    get_large_state_settings,
)


def stream_funnel_counts(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of sessions, leads, and designed and sold opportunities per fiscal month.

    Distinct counts are exact: IDs are deduplicated within each month and then counted. The state store
    holds one row per ID, distributed across tasks and kept on disk, rather than one growing set per month.
    """
    group_keys = [*FISCAL_MONTH_COLUMNS, "measure"]
    facts = stream_table(spark, source, "funnel_facts", files_per_batch)
    contributions = with_fiscal_periods(
        measures.build_contributions(facts, measures.get_main_stage_measures()),
        read_table(spark, source, "fiscal_calendar"),
        "day",
    ).select(*group_keys, "member", "amount")
    is_distinct_count = col("member").isNotNull()
    run = StreamRun(
        spark,
        resolve_output_folder(spark, output, "funnel-counts"),
        every,
        get_large_state_settings(spark),
    )
    return run.merge_into_table(
        deduplicate_stream(contributions.filter(is_distinct_count)).unionByName(
            contributions.filter(~is_distinct_count)
        ),
        col("fiscal_year"),
        make_additive_merge(group_keys),
        summarize=lambda batch: batch.groupBy(group_keys).agg(
            F.sum(measures.contribution_weight()).alias("total")
        ),
    )
