"""Simple extracts for other teams. Each overwrites ``<output>/current`` and returns the data read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.plans.checkouts.listings import HEADER_COLUMNS
from ordermill.sources.export import Export
from ordermill.sources.scratch import Output
from ordermill.sources.tables import Source, read_table


def _export(df: DataFrame, output: Output, file_format: str) -> DataFrame:
    return Export(df.sparkSession, output, "extract").replace(df, file_format)


def order_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the main columns of all entered orders."""
    orders = read_table(spark, source, "web_orders").select(
        "order_id",
        "user_id",
        "order_status",
        "order_total",
        "po_number",
        "order_number",
        "order_group_id",
        "comments",
        "create_date",
        "update_date",
        "approver_number",
        "home_delivery",
        "release_date",
        "erp_call",
        "rma_claim",
    )
    return _export(orders, output, file_format)


def order_extension_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the records that link entered orders to checkouts, quotes, samples and opportunities."""
    extensions = (
        read_table(spark, source, "web_orders")
        .filter(col("cabinet_order_id").isNotNull())
        .select(
            "cabinet_order_id",
            "branch_number",
            "customer_name",
            "style_id",
            "cabinet_count",
            "cubic_total",
            "sold_order_id",
            "quote_id",
            "opportunity_id",
            "opportunity_name",
            col("extension_create_date").alias("create_date"),
            "guid",
            "order_type",
            "is_unassigned",
            "weight",
            "sample_order_id",
        )
    )
    return _export(extensions, output, file_format)


def sold_order_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export all checkout headers."""
    return _export(
        read_table(spark, source, "sold_orders").select(HEADER_COLUMNS),
        output,
        file_format,
    )


def product_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export product numbers, codes, models and descriptions for logistics."""
    products = read_table(spark, source, "products").select(
        "product_number", "product_code", "model_number", "description"
    )
    return _export(products, output, file_format)
