"""Checkout value quantiles and frequent items, estimated with sketches to avoid full sorts and exact counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from ordermill.functions.money import checkout_total
from ordermill.operators.fiscal import with_fiscal_periods
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Spark's quantile sketch stores doubles, which lose precision from this amount up. A second pass restores it.
EXACT_DOUBLE_LIMIT = 10**11

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
SKETCH_ERROR_FACTOR = 3.5
MERGE_GROUPS = 512


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 checkout totals per fiscal year and customer type.

    Each quantile is the total of an actual checkout whose rank is off by at most ``rank_error`` times the
    group size. Checkouts with a null amount have a null total and are excluded.
    """
    checkouts = read_table(spark, source, "sold_orders").select(
        "customer_number", "create_date", checkout_total().alias("total")
    )
    totals = (
        with_fiscal_periods(
            checkouts, read_table(spark, source, "fiscal_calendar"), "create_date"
        )
        .filter(col("total").isNotNull())
        .join(read_table(spark, source, "customer_accounts"), "customer_number", "left")
        .select(struct("fiscal_year", "customer_type").alias("group"), "total")
    )
    quantiles = percentile_approx(
        "total", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    summary, metrics = materialize_with_metrics(
        totals.groupBy("group").agg(
            count("*").alias("checkouts"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        ),
        largest=F.max(greatest(*map(F.abs, QUANTILES))),
    )
    if (metrics["largest"] or 0) >= EXACT_DOUBLE_LIMIT:
        total = col("total")
        decimal_quantiles = [
            F.min(when(total.cast("double") == col(name), total)).alias(name)
            for name in QUANTILES
        ]
        summary = (
            skew_join(totals, summary, "group")
            .groupBy("group", "checkouts")
            .agg(*decimal_quantiles)
        )
    return summary.select("group.*", "checkouts", *QUANTILES)


def approx_frequent_items(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.003,
    error: float = 0.0005,
) -> DataFrame:
    """Find the items that appear on at least ``min_share`` of all ERP lines, with estimated line counts.

    An estimate is off by at most ``error`` times the total line count. There are no false negatives, and no item
    with a share below ``min_share - 2 * error`` is reported. Memory use does not grow with item cardinality.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be positive and less than half of min_share")
    num_counters = lit(math.ceil(SKETCH_ERROR_FACTOR / error))

    def call_approx_top_k(step: str, column: str) -> Column:
        return call_function(f"approx_top_k_{step}", column, num_counters)

    # Merge the per-task sketches in two stages, so no single task has to merge all of them.
    return (
        read_table(spark, source, "sales_details")
        .filter(col("item").isNotNull())
        .select("item")
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            call_approx_top_k("accumulate", "item").alias("sketch"),
            count("*").alias("lines"),
        )
        # Without a grouping key, an empty partition would emit an empty sketch, which makes Spark fail.
        .groupBy(lit("all"))
        .agg(
            call_approx_top_k("combine", "sketch").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
        .select(
            inline(call_approx_top_k("estimate", "sketch")).alias(
                "item", "estimated_lines"
            ),
            "total_lines",
        )
        .filter(col("estimated_lines") >= (min_share - error) * col("total_lines"))
    )
