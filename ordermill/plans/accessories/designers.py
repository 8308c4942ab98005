"""Accessory sales per designer. Each ERP line is attributed to its customer's designer."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from ordermill.defaults import TODAY
from ordermill.functions.codes import is_accessory
from ordermill.functions.dates import TimestampLike, coerce_date
from ordermill.operators.fiscal import (
    FISCAL_MONTH_COLUMNS,
    ONE_DAY,
    get_fiscal_day,
    with_fiscal_periods,
)
from ordermill.sources.tables import Source, read_table

DESIGNER_COLUMNS = ["designer_location", "designer_name"]

# Item codes of the accessories included in the scorecard.
SCORED_ITEMS = (
    "0-WTCD-15",
    "0-WTCD-18",
    "0-WTCD-21",
    "0-WTCD-24",
    "0-CT15",
    "0-CT18",
    "0-CT21",
    "0-CT24",
    "0-UT15",
    "0-UT18",
    "0-UT21",
    "0-UT24",
    "0-KB15",
    "0-KB18",
    "0-KB21",
    "0-KB24",
    "0-WBT15",
    "0-WBT18",
    "0-TO18",
    "0-TO21",
    "0-TO24",
    "0-TO27",
    "0-TO30",
    "0-TO33",
    "0-TO36",
    "0-SBL-30",
    "0-SBL-33",
    "0-SBL-36",
    "0-TBR-C",
    "0-PWB-C",
)


def _read_designers(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "customer_accounts")
        .filter(col("designer_location").isNotNull())
        .select("customer_number", *DESIGNER_COLUMNS)
    )


def _build_fiscal_period_filters(
    prefix: str, week: int | None, month: int | None, year: int | None
) -> dict[str, Column]:
    in_year = col("fiscal_year") == lit(year)
    return {
        f"{prefix}_week": col("week_seq") == lit(week),
        f"{prefix}_month": in_year & (col("fiscal_month") == lit(month)),
        f"{prefix}_year": in_year,
    }


def accessories_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    items: Collection[str] = SCORED_ITEMS,
    pinned_week: int = 363,
    pinned_month: int = 12,
    pinned_year: int = 2017,
    pinned_since: TimestampLike = "2017-12-10",
    designers: int = 500,
) -> DataFrame:
    """Count accessory lines sold per designer in four pinned periods and four periods relative to ``today``.

    Lines are counted by effective date, including cancelled lines, and periods are not capped at today.
    Periods with no sales are null, and designers with no sales in any period are excluded. The result is
    sorted by location and name and limited to ``designers`` rows.
    """
    calendar = read_table(spark, source, "fiscal_calendar")
    current = get_fiscal_day(calendar, today)
    period_filters = {
        **_build_fiscal_period_filters(
            "pinned", pinned_week, pinned_month, pinned_year
        ),
        "pinned_since": col("fiscal_date") >= coerce_date(pinned_since),
        **_build_fiscal_period_filters(
            "this", current["week_seq"], current["fiscal_month"], current["fiscal_year"]
        ),
        "since_yesterday": col("fiscal_date") >= coerce_date(today) - ONE_DAY,
    }
    report_days = calendar.filter(greatest(*period_filters.values()))
    start_date = report_days.agg(F.min("fiscal_date")).first()[0]
    lines = read_table(spark, source, "sales_details").filter(
        col("item").isin(list(items)) & (col("effective_date") >= lit(start_date))
    )
    return (
        with_fiscal_periods(lines, report_days, "effective_date")
        # Pre-aggregate to one row per customer so that large customers do not skew the join.
        .groupBy("customer_number")
        .agg(
            *[
                F.sum(when(in_period, 1)).alias(name)
                for name, in_period in period_filters.items()
            ]
        )
        .join(_read_designers(spark, source), "customer_number")
        .groupBy(DESIGNER_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in period_filters])
        .orderBy([asc_nulls_last(name) for name in DESIGNER_COLUMNS])
        .limit(designers)
    )


def accessory_attach_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each designer's orders that include an accessory, per fiscal month."""
    active_lines = read_table(spark, source, "sales_details").filter(
        col("cancel_date").isNull()
    )
    group_cols = [*DESIGNER_COLUMNS, *FISCAL_MONTH_COLUMNS]
    order_count = count("*")
    accessory_order_count = count_if("has_accessory")
    return (
        with_fiscal_periods(
            active_lines, read_table(spark, source, "fiscal_calendar"), "effective_date"
        )
        .groupBy("customer_number", "order_number", *FISCAL_MONTH_COLUMNS)
        .agg(bool_or(is_accessory("item")).alias("has_accessory"))
        .join(_read_designers(spark, source), "customer_number")
        # Count each order once, even if its lines reference several customers of the same designer.
        .groupBy(*group_cols, "order_number")
        .agg(bool_or("has_accessory").alias("has_accessory"))
        .groupBy(group_cols)
        .agg(
            order_count.alias("order_count"),
            accessory_order_count.alias("accessory_orders"),
            (accessory_order_count / order_count).alias("attach_rate"),
        )
    )
