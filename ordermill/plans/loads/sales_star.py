"""Sales fact table for the scorecards: ERP lines enriched with customer, product and fiscal attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ordermill.operators.fiscal import build_date_filter, with_fiscal_periods
from ordermill.operators.joins import skew_join
from ordermill.sources.formats import ControlTotalError
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import Source, read_table

UNDATED_PARTITION = "undated"


def sales_facts(spark: SparkSession, source: Source, lines: DataFrame) -> DataFrame:
    """Join dimension attributes to ERP lines. Unmatched keys yield nulls; no line is dropped or duplicated."""
    # Product codes are not unique; keep the lowest product number per code.
    products = (
        read_table(spark, source, "products")
        .groupBy(col("product_code").alias("item"))
        .agg(F.min(struct("product_number", "product_type")).alias("product"))
    )
    lines_with_periods = with_fiscal_periods(
        lines, read_table(spark, source, "fiscal_calendar"), "effective_date", "left"
    )
    lines_with_customers = lines_with_periods.join(
        read_table(spark, source, "customer_accounts"), "customer_number", "left"
    )
    return skew_join(lines_with_customers, products, "item", "left").select(
        "order_number",
        "line_number",
        "branch",
        "customer_number",
        "item",
        "quantity",
        "sales",
        "cost",
        "effective_date",
        "fiscal_year",
        "fiscal_month",
        "week_seq",
        "customer_type",
        "designer_location",
        "designer_name",
        "product.*",
    )


def _month_key(year: int | Column, month: int | Column) -> int | Column:
    return year * 100 + month


def _month_partition() -> Column:
    return coalesce(
        _month_key(col("fiscal_year"), col("fiscal_month")).cast("string"),
        lit(UNDATED_PARTITION),
    )


def _check_totals(lines: DataFrame, written: DataFrame) -> None:
    expected, actual = (
        tuple(df.agg(count("*"), F.sum("sales")).first()) for df in (lines, written)
    )
    if actual != expected:
        raise ControlTotalError(
            f"the source has (rows, sales) {expected}, but {actual} were written"
        )


def sales_star_load(
    spark: SparkSession,
    source: Source,
    *,
    month: tuple[int, int] | None = None,
    output: Output = None,
) -> DataFrame:
    """Load the sales fact table in full or for one ``month`` (fiscal year, month), and return the whole table.

    The new files replace the old only if their row count and total sales match the source. If the ERP and
    web shop tables are stored in separate locations, pass ``Locations(web=..., erp=...)`` as the source.
    """
    table = StoredTable(spark, resolve_output_folder(spark, output, "sales-star"))
    lines = read_table(spark, source, "sales_details")
    replaced_partitions = table.slices
    if month is not None:
        fiscal_year, fiscal_month = month
        days = read_table(spark, source, "fiscal_calendar").filter(
            (col("fiscal_year") == fiscal_year) & (col("fiscal_month") == fiscal_month)
        )
        lines = lines.filter(
            build_date_filter(
                "effective_date", (day.fiscal_date for day in days.collect())
            )
        )
        replaced_partitions = [str(_month_key(fiscal_year, fiscal_month))]
    draft = table.draft(sales_facts(spark, source, lines), _month_partition())
    _check_totals(lines, table.read_draft(draft))
    return table.publish(draft, drop=replaced_partitions).read()


def read_sales_month(
    table: StoredTable, fiscal_year: int, fiscal_month: int
) -> DataFrame:
    """Read one monthly partition of the stored fact table without listing files in other partitions."""
    return table.read([str(_month_key(fiscal_year, fiscal_month))])
