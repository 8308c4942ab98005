"""Monthly statement of invoiced sales and margin per sales rep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ordermill.defaults import TODAY
from ordermill.functions.dates import TimestampLike, timestamp_literal, coerce_date
from ordermill.functions.money import or_zero, sum_amount
from ordermill.operators.fiscal import FISCAL_MONTH_COLUMNS, with_fiscal_periods
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_table

INVOICED_LINE_COLUMNS = [
    "order_number",
    "line_number",
    "sales_rep",
    "invoice_date",
    "sales",
    "cost",
    "comm_cost",
]


def invoiced_margin_statement(
    spark: SparkSession,
    source: Source,
    *,
    today: TimestampLike = TODAY,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export invoiced sales and margins per completed fiscal month and sales rep, with year-to-date totals.

    Includes non-cancelled lines that count for revenue, deduplicated because the ERP may resend them. Null
    amounts count as 0, and ``incomplete_lines`` counts the affected lines. Lines without a rep form one group.
    """
    calendar = read_table(spark, source, "fiscal_calendar")
    completed_months = calendar.join(
        calendar.filter(col("fiscal_date") >= coerce_date(today)),
        FISCAL_MONTH_COLUMNS,
        "left_anti",
    )
    lines = (
        read_table(spark, source, "sales_details")
        .filter((col("counts_for_revenue") == 1) & col("cancel_date").isNull())
        .filter(col("invoice_date") < timestamp_literal(coerce_date(today)))
        .select(INVOICED_LINE_COLUMNS)
        .distinct()
    )
    is_incomplete = (
        col("sales").isNull() | col("cost").isNull() | col("comm_cost").isNull()
    )
    ytd_window = Window.partitionBy("fiscal_year", "sales_rep").orderBy("fiscal_month")
    statement = (
        with_fiscal_periods(lines, completed_months, "invoice_date")
        .groupBy(*FISCAL_MONTH_COLUMNS, "sales_rep")
        .agg(
            count("*").alias("invoiced_lines"),
            count_if(is_incomplete).alias("incomplete_lines"),
            sum_amount("sales").alias("invoiced_sales"),
            sum_amount(or_zero("sales") - or_zero("cost")).alias("margin"),
            sum_amount(or_zero("sales") - or_zero("comm_cost")).alias(
                "commission_margin"
            ),
        )
        .withColumns(
            {
                "ytd_sales": F.sum("invoiced_sales").over(ytd_window),
                "ytd_margin": F.sum("margin").over(ytd_window),
            }
        )
    )
    return Export(spark, output, "margin-statement").replace(statement, file_format)
