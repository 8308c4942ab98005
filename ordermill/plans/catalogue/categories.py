"""Reports on the category tree, which in practice contains missing parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from ordermill.functions.codes import is_not_deleted
from ordermill.functions.money import or_zero, sum_amount
from ordermill.operators.graph import ancestors, resolve_roots
from ordermill.sources.tables import Source, read_codes, read_table

NO_PARENT = 0


def read_categories(spark: SparkSession, source: Source) -> DataFrame:
    return read_codes(spark, source, "category").select(
        col("code_number").alias("category_id"),
        "category_code",
        "category_type_code",
        "parent_category_id",
    )


def _get_parent_links(categories: DataFrame) -> DataFrame:
    return categories.filter(col("parent_category_id") != NO_PARENT).select(
        col("category_id").alias("node"), col("parent_category_id").alias("parent")
    )


def category_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every category to its root, and flag the parent links that would break the quote import.

    ``state`` is rooted, broken (the ancestor chain ends at a null or unknown parent) or cycle (the chain loops).
    """
    categories = read_categories(spark, source)
    roots = categories.filter(col("parent_category_id") == NO_PARENT).select(
        col("category_id").alias("root_id"), col("category_code").alias("root_code")
    )
    has_parent = col("node").isNotNull()
    is_rooted = col("root_id").isNotNull()
    candidate_root = when(has_parent, col("root")).otherwise(col("category_id"))
    return (
        categories.join(
            resolve_roots(_get_parent_links(categories)),
            col("category_id") == col("node"),
            "left",
        )
        .join(roots, candidate_root == col("root_id"), "left")
        .select(
            "category_id",
            "category_code",
            when(is_rooted, "rooted")
            .when(candidate_root.isNull(), "cycle")
            .otherwise("broken")
            .alias("state"),
            "root_id",
            "root_code",
            when(is_rooted, or_zero("depth")).cast("int").alias("depth"),
        )
    )


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ordered lines, quantities and amounts for every category, including its descendants.

    A line counts once per category, even if its product reaches that category by several paths. Lines are
    pre-aggregated per product, so only catalogue rows, never individual lines, fan out over the tree.
    """
    categories = read_categories(spark, source)
    direct_links = read_table(spark, source, "products").select(
        "product_number", explode("category_ids").alias("node")
    )
    ancestor_links = direct_links.join(
        ancestors(_get_parent_links(categories)), "node"
    ).select("product_number", "ancestor")
    memberships = (
        direct_links.union(ancestor_links)
        .toDF("product_number", "category_id")
        .distinct()
    )
    product_totals = (
        read_table(spark, source, "cart_items")
        .filter(is_not_deleted("cart_item_status"))
        .groupBy("product_number")
        .agg(
            count("*").alias("cart_lines"),
            F.sum("quantity").alias("pieces"),
            F.sum(col("quantity") * col("quoted_price")).alias("quoted_amount"),
        )
    )
    return (
        categories.join(
            memberships.join(product_totals, "product_number"), "category_id", "left"
        )
        .groupBy("category_id")
        .agg(
            or_zero(F.sum("cart_lines")).alias("cart_lines"),
            or_zero(F.sum("pieces")).alias("pieces"),
            sum_amount("quoted_amount").alias("quoted_amount"),
        )
    )
