"""Bookings, shipments and backlog over the fiscal calendar.

The ERP sends some lines twice, so each report first deduplicates lines on the columns it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_sub,
    explode,
    greatest,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ordermill.defaults import TODAY
from ordermill.functions.dates import TimestampLike
from ordermill.functions.money import TOTAL_TYPE, or_zero, sum_amount
from ordermill.operators.fiscal import (
    get_month_to_date_periods,
    build_date_filter,
    get_year_over_year_dates,
    with_fiscal_periods,
)
from ordermill.plans.bookings.ledger import build_ledger_entries
from ordermill.sources.tables import Source, read_table

BOOKING_COLUMNS = [
    "order_number",
    "line_number",
    "branch",
    "sales",
    "order_date",
    "cancel_date",
]


def net_bookings_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, cancellations and net bookings by fiscal year, month and branch, with subtotals.

    ``level`` is branch, month, year or all, and distinguishes subtotals from rows with a null branch.
    """
    lines = (
        read_table(spark, source, "sales_details").select(BOOKING_COLUMNS).distinct()
    )
    calendar = read_table(spark, source, "fiscal_calendar")
    group_keys = ["fiscal_year", "fiscal_month", "branch"]
    level = lit(["branch", "month", "year", "all"])[bit_count(grouping_id())]
    return (
        with_fiscal_periods(build_ledger_entries(lines), calendar, "entry_date")
        # Pre-aggregate to the finest grain, since a rollup replicates its input once per level.
        .groupBy(*group_keys, "is_reversal")
        .agg(F.sum("sales").alias("sales"))
        .rollup(group_keys)
        .agg(
            level.alias("level"),
            sum_amount(when(~col("is_reversal"), col("sales"))).alias("booked_sales"),
            sum_amount(when(col("is_reversal"), -col("sales"))).alias("reversed_sales"),
            sum_amount("sales").alias("net_sales"),
        )
        .select("level", *group_keys, "booked_sales", "reversed_sales", "net_sales")
    )


def mtd_erp_orders_and_shipments(
    spark: SparkSession, source: Source, *, today: TimestampLike = TODAY
) -> DataFrame:
    """Return net bookings and shipped sales per branch for the fiscal month through yesterday, this year and last."""
    months = get_month_to_date_periods(
        read_table(spark, source, "fiscal_calendar"), get_year_over_year_dates(today)
    )
    days = {day for month in months.values() for day in month.before_today}
    lines = (
        read_table(spark, source, "sales_details")
        .filter(
            build_date_filter("order_date", days)
            | build_date_filter("cancel_date", days)
            | build_date_filter("ship_date", days)
        )
        .select(*BOOKING_COLUMNS, "ship_date")
        .distinct()
    )

    def get_period_label(date_column: str) -> Column:
        return coalesce(
            *[
                when(build_date_filter(date_column, m.before_today), name)
                for name, m in months.items()
            ]
        )

    # A non-cancelled line has exactly one ledger entry, so that entry can also represent its shipment.
    period_by_event = create_map(
        lit("booked"),
        get_period_label("entry_date"),
        lit("shipped"),
        when(col("cancel_date").isNull(), get_period_label("ship_date")),
    )
    return (
        build_ledger_entries(lines)
        .select("branch", "sales", explode(period_by_event).alias("event", "period"))
        .filter(col("period").isNotNull())
        .groupBy("period", "branch")
        .agg(
            *[
                sum_amount(when(col("event") == event, col("sales"))).alias(
                    f"{event}_sales"
                )
                for event in ("booked", "shipped")
            ]
        )
    )


def daily_open_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the backlog of booked but unshipped lines per branch for every calendar day.

    A line is open from its order date through the day before it ships or is cancelled. To avoid a range
    join, each line emits a positive delta when it opens and a negative delta when it closes, and the
    backlog is the running sum of these deltas.
    """
    calendar = read_table(spark, source, "fiscal_calendar").select("fiscal_date")
    bounds = calendar.agg(F.min("fiscal_date"), F.max("fiscal_date")).first()
    first_day, last_day = (lit(day).cast("date") for day in bounds)

    def build_delta(day: Column, sign: int) -> Column:
        # Clamp dates to the calendar range, so its length bounds the number of rows per branch.
        clamped_day = greatest(first_day, least(day, date_add(last_day, 1)))
        return struct(clamped_day.alias("day"), lit(sign).alias("lines"))

    open_date = col("order_date").cast("date")
    close_date = least("ship_date", "cancel_date").cast("date")
    close_date = when(close_date < open_date, open_date).otherwise(close_date)
    deltas = (
        read_table(spark, source, "sales_details")
        .filter(col("order_date").isNotNull() & col("branch").isNotNull())
        .select(*BOOKING_COLUMNS, "ship_date")
        .distinct()
        .groupBy("branch", open_date.alias("opened"), close_date.alias("closed"))
        .agg(count("*").alias("count"), or_zero(F.sum("sales")).alias("sales"))
        # The zero delta makes every branch's series start on the first calendar day.
        .select(
            "*",
            inline(
                array(
                    build_delta(first_day, 0),
                    build_delta(col("opened"), 1),
                    build_delta(col("closed"), -1),
                )
            ),
        )
        .groupBy("branch", "day")
        .agg(
            F.sum(col("lines") * col("count")).alias("lines"),
            F.sum(col("lines") * col("sales")).alias("sales"),
        )
    )
    branch_window = Window.partitionBy("branch").orderBy("day")
    backlog_intervals = deltas.filter(col("day") <= last_day).select(
        "branch",
        "day",
        coalesce(date_sub(lead("day").over(branch_window), 1), last_day).alias(
            "holds_until"
        ),
        F.sum("lines").over(branch_window).alias("open_lines"),
        F.sum("sales").over(branch_window).cast(TOTAL_TYPE).alias("open_sales"),
    )
    return backlog_intervals.select(
        explode(sequence("day", "holds_until")).alias("fiscal_date"),
        "branch",
        "open_lines",
        "open_sales",
    ).join(calendar, "fiscal_date", "left_semi")
