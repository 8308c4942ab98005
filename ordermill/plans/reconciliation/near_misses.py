"""Detect and normalize non-canonical codes that the reports' exact-match filters miss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from ordermill.functions.codes import (
    APPROVED,
    DELETED,
    NOT_SUBMITTED,
    OPEN_IN_ERP,
    TRADE_CUSTOMER,
)
from ordermill.functions.text import normalize_code
from ordermill.plans.checkouts.carts import ORDER_CART_TYPES, QUOTE_CART_TYPES
from ordermill.plans.checkouts.listings import PHONE_PAYMENT
from ordermill.plans.funnel.measures import NO_OWNER, VOID_STATUSES
from ordermill.sources.tables import Source, read_table, with_table_overrides

# Maps each column that reports filter on to the canonical codes they expect.
EXPECTED_CODES = {
    "web_orders.order_status": (APPROVED, OPEN_IN_ERP, *NOT_SUBMITTED),
    "cart_items.cart_item_status": (APPROVED, DELETED),
    "sold_orders.order_type": tuple(ORDER_CART_TYPES),
    "sold_orders.payment_option": (PHONE_PAYMENT,),
    "quote_headers.quote_type": tuple(QUOTE_CART_TYPES),
    "customer_accounts.customer_type": (TRADE_CUSTOMER,),
    "funnel_facts.status": VOID_STATUSES,
    "funnel_facts.designer_owner": (NO_OWNER,),
}


def _match_canonical_code(column: str, codes: tuple[str, ...]) -> Column:
    """Return the code that matches ``column`` ignoring case and surrounding spaces, or null if none does."""
    return coalesce(
        *[when(normalize_code(col(column)) == code.upper(), code) for code in codes]
    )


def near_miss_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows whose code differs from an expected code only in case or surrounding spaces.

    Reports compare codes exactly, while a source database may not. The two would give different results
    for these rows, which should be corrected at the source.
    """
    code_count_dfs = []
    for field, codes in EXPECTED_CODES.items():
        table, column = field.split(".")
        code_count_dfs.append(
            read_table(spark, source, table)
            .groupBy(col(column).alias("found"))
            .agg(count("*").alias("row_count"))
            .select(
                lit(field).alias("field"),
                _match_canonical_code("found", codes).alias("expected"),
                "found",
                "row_count",
            )
        )
    # Referencing row_count blocks pushdown below the aggregation, so the filter runs per distinct value, not per row.
    is_near_miss = when(col("row_count") > 0, col("found") != col("expected"))
    return reduce(DataFrame.unionByName, code_count_dfs).filter(is_near_miss)


def with_corrected_codes(spark: SparkSession, source: Source) -> Source:
    """Return a source for batch jobs with near-miss codes replaced by their canonical values.

    This prevents predicate pushdown to the file scan for filters on these columns.
    """
    for field, codes in EXPECTED_CODES.items():
        table, column = field.split(".")
        corrected_df = read_table(spark, source, table).withColumn(
            column, coalesce(_match_canonical_code(column, codes), column)
        )
        source = with_table_overrides(source, **{table: corrected_df})
    return source
