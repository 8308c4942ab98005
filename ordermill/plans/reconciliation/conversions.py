"""Reconcile CRM conversions, the source of the sold-opportunity metrics, against web shop checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, to_date, when

from ordermill.functions.money import checkout_total, sum_amount
from ordermill.sources.tables import Source, read_table


def _read_web_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per opportunity and checkout linked by an entered order, even if the order was split."""
    checkouts = read_table(spark, source, "sold_orders").select(
        "sold_order_id",
        to_date("create_date").alias("checkout_day"),
        checkout_total(null_as_zero=True).alias("amount"),
    )
    opportunity_checkouts = (
        read_table(spark, source, "web_orders")
        .select("opportunity_id", "sold_order_id")
        .dropna()
        .distinct()
    )
    return opportunity_checkouts.join(checkouts, "sold_order_id").select(
        "opportunity_id", "checkout_day", "amount"
    )


def _read_crm_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Read CRM conversions, deduplicating on opportunity, both dates and amount because they have no id."""
    return (
        read_table(spark, source, "funnel_facts")
        .filter((col("kind") == "conversion") & col("opportunity_id").isNotNull())
        .selectExpr(
            "opportunity_id",
            "sold_order_date AS checkout_day",
            "checkout_amount AS amount",
            "erp_order_date",
        )
        .distinct()
        .drop("erp_order_date")
    )


def crm_conversion_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare checkout counts and amounts per opportunity and day between the web shop and the CRM.

    ``gap`` is the web amount minus the CRM amount. ``outcome`` is the first match among not_in_crm, not_on_web,
    count_differs, amount_differs and equal. All order statuses are included, null amounts count as 0, and null
    checkout dates are grouped together. Use ``Locations(crm=...)`` to read the CRM from a separate location.
    """
    on_web, amount = col("on_web"), col("amount")
    outcome = (
        when(col("crm_conversions") == 0, "not_in_crm")
        .when(col("web_conversions") == 0, "not_on_web")
        .when(col("web_conversions") != col("crm_conversions"), "count_differs")
        .when(col("gap") != 0, "amount_differs")
        .otherwise("equal")
    )
    return (
        _read_web_conversions(spark, source)
        .withColumn("on_web", lit(True))
        .unionByName(
            _read_crm_conversions(spark, source).withColumn("on_web", lit(False))
        )
        .groupBy("opportunity_id", "checkout_day")
        .agg(
            count_if(on_web).alias("web_conversions"),
            count_if(~on_web).alias("crm_conversions"),
            sum_amount(when(on_web, amount)).alias("web_amount"),
            sum_amount(when(~on_web, amount)).alias("crm_amount"),
            sum_amount(when(on_web, amount).otherwise(-amount)).alias("gap"),
        )
        .withColumn("outcome", outcome)
    )
