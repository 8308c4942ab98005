"""Market basket analysis of cabinets and accessories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from ordermill.functions.codes import is_accessory, is_not_deleted, line_role
from ordermill.sources.scratch import materialize_with_metrics
from ordermill.sources.tables import Source, read_table


def accessory_affinity(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the accessories most often ordered with each cabinet model, as recommendations for designers.

    ``confidence`` is the share of the model's orders that include the accessory. ``lift`` is the confidence
    divided by the accessory's share of all orders.

    To avoid a self-join on order lines, each order is aggregated to a set of models and a set of
    accessories, both bounded by the catalogue size regardless of order size. Pairs are counted map-side
    as they are generated, so only counts per model and accessory are shuffled.
    """
    model = when(line_role() == "parentline", col("model_number"))
    accessory = when(is_accessory("product_code"), col("product_code"))
    baskets = (
        read_table(spark, source, "cart_items")
        .filter(col("order_id").isNotNull() & is_not_deleted("cart_item_status"))
        .join(read_table(spark, source, "products"), "product_number")
        .groupBy("order_id")
        .agg(
            collect_set(model).alias("models"),
            sort_array(collect_set(accessory)).alias("accessories"),
        )
    )
    # Also count every order under a null model and a null accessory to get subtotals, as in a cube.
    any_model = col("model_number").isNull()
    any_accessory = col("accessory_code").isNull()
    counts, metrics = materialize_with_metrics(
        baskets.withColumn(
            "model_number", explode(array_append("models", lit(None).cast("string")))
        )
        .withColumn(
            "accessory_code",
            explode(array_append("accessories", lit(None).cast("string"))),
        )
        .groupBy("model_number", "accessory_code")
        .count(),
        orders=F.sum(when(any_model & any_accessory, col("count"))),
    )
    pair_counts = counts.filter(~any_model & ~any_accessory).withColumnRenamed(
        "count", "both_orders"
    )
    model_orders = counts.filter(any_accessory).select(
        "model_number", col("count").alias("model_orders")
    )
    accessory_orders = counts.filter(any_model).select(
        "accessory_code", col("count").alias("accessory_orders")
    )
    rank_window = Window.partitionBy("model_number").orderBy(
        desc("both_orders"), "accessory_code"
    )
    confidence = col("both_orders") / col("model_orders")
    return (
        pair_counts.withColumn("affinity_rank", row_number().over(rank_window))
        .filter(col("affinity_rank") <= top)
        .join(model_orders, "model_number")
        .join(accessory_orders, "accessory_code")
        .select(
            "model_number",
            "accessory_code",
            "affinity_rank",
            "both_orders",
            confidence.alias("confidence"),
            (confidence * lit(metrics["orders"]) / col("accessory_orders")).alias(
                "lift"
            ),
        )
    )
