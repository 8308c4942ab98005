"""Total cost of a sale, including all its replacement orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordermill.functions.money import sum_amount
from ordermill.operators.graph import resolve_roots
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, read_table


def replacement_order_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every ERP order to the root of its replacement chain, with the order count and cost per root.

    An order's parent is the lowest original order number on its lines, if that order exists. Orders in or
    descending from a cycle have a null root and null family totals.
    """
    active_cost = when(col("cancel_date").isNull(), col("cost")).alias("cost")
    orders = materialize(
        read_table(spark, source, "sales_details")
        .groupBy("order_number", "line_number", active_cost)
        .agg(F.min("original_order_number").alias("parent"))
        .groupBy(col("order_number").alias("node"))
        .agg(F.min("parent").alias("parent"), F.sum("cost").alias("cost"))
    )
    # Resolve roots only for replacements, which are a small share of all orders.
    edges = orders.join(
        orders.select(col("node").alias("parent")), "parent", "left_semi"
    )
    replacement_roots = resolve_roots(edges).withColumn("is_replacement", lit(True))
    orders_with_roots = orders.join(replacement_roots, "node", "left").select(
        col("node").alias("order_number"),
        when(col("is_replacement"), col("root"))
        .otherwise(col("node"))
        .alias("root_order_number"),
        when(col("is_replacement"), col("depth"))
        .otherwise(0)
        .cast("int")
        .alias("depth"),
        "cost",
    )
    family_totals = orders_with_roots.groupBy("root_order_number").agg(
        count("*").alias("family_orders"), sum_amount("cost").alias("family_cost")
    )
    return skew_join(
        orders_with_roots, family_totals, "root_order_number", "left"
    ).select(
        "order_number", "root_order_number", "depth", "family_orders", "family_cost"
    )
