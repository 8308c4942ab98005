"""Visibility grants, which give an employee access to an account manager's customers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct
from pyspark.sql.types import ArrayType

from ordermill.functions.money import or_zero, sum_amount
from ordermill.sources.export import Export
from ordermill.sources.schemas import LONG, STRING, make_struct
from ordermill.sources.scratch import Output, resolve_output_folder
from ordermill.sources.stored import StoredTable
from ordermill.sources.tables import InputError, Source, read_codes, read_table

Grant = tuple[str, int, str]

GRANT_SCHEMA = make_struct(
    erp_user=STRING, account_manager=LONG, visibility_type=STRING
)
FULL_VISIBILITY = "all"


def read_grants(spark: SparkSession, source: Source) -> DataFrame:
    return read_codes(spark, source, "visibility").select(GRANT_SCHEMA.names)


def append_grants(
    spark: SparkSession,
    source: Source,
    *,
    grants: Collection[Grant] | DataFrame,
    output: Output = None,
) -> DataFrame:
    """Append (employee, account manager, visibility type) grants to the stored grant table and return it.

    If the table does not exist, it is initialised from the source's grants, which are never modified.
    DataFrame columns are matched by name. Grants are not deduplicated. To use the table in the reports
    below, pass its folder as ``grant_table``.
    """
    if not isinstance(grants, DataFrame):
        grant_array = array(
            *[struct(*map(lit, grant)).cast(GRANT_SCHEMA) for grant in grants]
        )
        grants = spark.tvf.inline(grant_array.cast(ArrayType(GRANT_SCHEMA)))
    table = StoredTable(spark, resolve_output_folder(spark, output, "grants"))
    if not table.exists:
        table.replace(read_grants(spark, source))
    return table.append(grants).read()


def _read_full_grants(
    spark: SparkSession, source: Source, grant_table: Output
) -> DataFrame:
    """Read the distinct full-visibility grants from ``grant_table``, or from the source if it is None."""
    if grant_table is None:
        grants = read_grants(spark, source)
    elif (table := StoredTable(spark, grant_table)).exists:
        grants = table.read()
    else:
        raise InputError(f"no grants are stored in {grant_table}")
    return grants.filter(
        (col("visibility_type") == FULL_VISIBILITY) & col("erp_user").isNotNull()
    ).distinct()


def publish_access_list(
    spark: SparkSession,
    source: Source,
    *,
    grant_table: Output = None,
    output: Output = None,
) -> DataFrame:
    """Export the checkouts each employee can access under the current grants, overwriting the previous list.

    Runs are numbered from 1. ``first_run`` is the run since which an (employee, checkout) pair has been listed.
    """
    key_cols = ["erp_user", "sold_order_id"]
    export = Export(spark, output, "access-list")
    access = (
        read_table(spark, source, "sold_orders")
        .join(read_table(spark, source, "customer_accounts"), "customer_number")
        .join(_read_full_grants(spark, source, grant_table), "account_manager")
        .select(
            *key_cols,
            "customer_number",
            "account_manager",
            "create_date",
            "total_price",
        )
    )
    first_run = lit(export.runs + 1)
    if export.runs:
        access = access.join(
            export.read().select(*key_cols, "first_run"), key_cols, "left"
        )
        first_run = coalesce("first_run", first_run)
    return export.replace(access.withColumn("first_run", first_run))


def visible_order_totals(
    spark: SparkSession, source: Source, *, grant_table: Output = None
) -> DataFrame:
    """Return the customer and checkout totals each employee can access through full-visibility grants.

    Totals are pre-aggregated per account manager before the join to grants, which avoids duplicating
    each checkout for every employee with access to it.
    """
    per_customer = (
        read_table(spark, source, "sold_orders")
        .groupBy("customer_number")
        .agg(count("*").alias("checkouts"), F.sum("total_price").alias("total_price"))
    )
    per_manager = (
        read_table(spark, source, "customer_accounts")
        .join(per_customer, "customer_number", "left")
        .groupBy("account_manager")
        .agg(
            count("*").alias("customers"),
            F.sum("checkouts").alias("checkouts"),
            F.sum("total_price").alias("total_price"),
        )
    )
    return (
        _read_full_grants(spark, source, grant_table)
        .join(per_manager, "account_manager", "left")
        .groupBy("erp_user")
        .agg(
            or_zero(F.sum("customers")).alias("customers"),
            or_zero(F.sum("checkouts")).alias("checkouts"),
            sum_amount("total_price").alias("total_price"),
        )
    )
